"""Streaming readers for the landing tables.

A landing table is a folder that receives new Parquet files; a single Parquet
file is also accepted (read through a glob that matches exactly that file,
since the file source lists folders).
"""

from __future__ import annotations

import glob as globlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hiresight.plans.store import path_exists


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file source can list: folders as they are, one file as a glob."""
    if path_exists(spark, path) and _is_file(spark, path):
        head, last = path[:-1], path[-1]
        return globlib.escape(head) + f"[{last}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files landing at ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))
