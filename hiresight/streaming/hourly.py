"""Distinct cards fetched per country and hour, from the card feed as it lands.

A card is (page_url, card_ord, fetched_at); copies delivered again, however late,
are dropped against the cards that earlier micro-batches stored for the same days.
Each micro-batch adds its new cards' counts per country and UTC hour in its own
part; the result is their sum. A replayed batch rewrites its own part, so a restart
neither loses nor double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.functions.dates import utc_date, utc_hour
from hiresight.functions.dims import collect_bounded, literal_map
from hiresight.functions.urls import url_host
from hiresight.plans.store import read_written, write_part
from hiresight.schemas import JOB_CARD_SCHEMA
from hiresight.streaming.seen import drop_seen, store_seen
from hiresight.streaming.sources import read_stream

CARD = ["page_url", "card_ord", "fetched_at"]


def run_hourly_counts(spark: SparkSession, cards_path: str, sites: DataFrame, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every card that has landed; return distinct cards per country and hour."""
    root = root.rstrip("/")
    increments_path = f"{root}/hourly_increments"
    hosts = literal_map([(r["host"], r["country"])
                         for r in collect_bounded(sites.select("host", "country"))])
    cards = read_stream(spark, cards_path, JOB_CARD_SCHEMA, max_files_per_trigger)
    located = (cards.withColumn("country", F.element_at(hosts, url_host(F.col("page_url"))))
               .where(F.col("country").isNotNull()))

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.withColumn("day", utc_date(F.col("fetched_at"))).dropDuplicates(CARD)
        new = drop_seen(first, "day", CARD, f"{root}/seen_cards", batch_id).persist()
        counts = (new.groupBy("country", utc_hour(F.col("fetched_at")).alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("batch_id", F.lit(batch_id)))
        write_part(counts, increments_path, "batch_id", batch_id)
        store_seen(new, "day", CARD, f"{root}/seen_cards", batch_id)
        new.unpersist()

    query = (located.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    like = spark.createDataFrame([], "country string, window_start timestamp, n long, batch_id long")
    return (read_written(spark, increments_path, like)
            .groupBy("country", "window_start").agg(F.sum("n").cast("bigint").alias("n")))
