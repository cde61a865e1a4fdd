"""Extract job cards from result pages as they land in the page store.

Stateless: every stored result-page row (not the probe, with markup) yields
its cards, kept apart by ``page_id`` so a page fetched twice gives its cards
twice. The Parquet file sink commits each micro-batch exactly once through its
metadata log, and the checkpoint lets a restarted run resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.functions.urls import url_path
from hiresight.operators.pages import cards_of_pages
from hiresight.schemas import CRAWL_PAGE_SCHEMA
from hiresight.streaming.sources import read_stream

CARD_COLUMNS = ["page_id", "page_url", "card_ord", "job_title", "job_location", "company",
                "posted_text", "job_url"]


def run_card_extraction(spark: SparkSession, pages_path: str, card_table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every page that has landed, then return the card table."""
    pages = read_stream(spark, pages_path, CRAWL_PAGE_SCHEMA, max_files_per_trigger)
    results = pages.where((url_path(F.col("url")) == "/jobs") &
                          ~F.col("url").contains("&start=1000") &
                          F.col("html").isNotNull() & (F.col("html") != ""))
    cards = cards_of_pages(results).select(*CARD_COLUMNS)
    query = (cards.writeStream.format("parquet").option("path", card_table)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(card_table)
