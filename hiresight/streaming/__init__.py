"""Incremental jobs on Structured Streaming over landing folders of Parquet files."""
