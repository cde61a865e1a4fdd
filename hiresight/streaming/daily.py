"""The daily load, run incrementally over the card feed as it lands.

A card's load date is the UTC day it was fetched. Cards equal on search,
title, location, company, description and URL count once per load date, however
late a copy or the original arrives: each micro-batch keeps the first card per
key and drops keys that earlier batches stored for the same dates. The batch then
goes through validation with quarantine, fresh tags, ids after the table's
largest, one audit row, and per-day skill count increments. The audit carries the
largest id and the row count forward, so no batch reads the table again. Every
write replaces the batch's own part, so a batch replayed after a failure rewrites
exactly what it wrote before; the checkpoint makes a restart resume without loss
or repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.functions.dates import utc_date
from hiresight.functions.skills import with_fresh_tags
from hiresight.functions.urls import page_offset
from hiresight.operators.cards import LOAD_KEYS, first_per_key, validate
from hiresight.operators.ids import with_consecutive_ids
from hiresight.operators.searches import map_cards_to_searches
from hiresight.operators.selection import key_digest
from hiresight.plans.loads import Dimensions
from hiresight.plans.store import PostingStore, read_written, write_part
from hiresight.schemas import JOB_CARD_SCHEMA, POSTING_COLUMNS
from hiresight.streaming.seen import drop_seen, store_seen
from hiresight.streaming.sources import read_stream

AUDIT = ("batch_id long, cards bigint, rejected bigint, rows_before bigint, rows_after bigint, "
         "added bigint, last_id bigint")


@dataclass
class StreamTables:
    """Where the incremental daily load keeps its tables and checkpoint."""
    root: str

    @property
    def postings(self) -> str:
        return f"{self.root}/postings"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def audit(self) -> str:
        return f"{self.root}/load_audit"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen_cards"

    @property
    def skill_counts(self) -> str:
        return f"{self.root}/skill_count_increments"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _batch_writer(dims: Dimensions, tables: StreamTables):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load_id = f"stream-{batch_id:012d}"
        store = PostingStore(spark, tables.postings).create_if_absent()
        first = first_per_key(batch, LOAD_KEYS, ["fetched_at", "page_url", "card_ord"], ["load_date"])
        new = drop_seen(first, "load_date", ["card_key"], tables.seen, batch_id)
        checked = validate(new).persist()
        accepted = checked.where("accepted").withColumn("date_posted", F.col("load_date"))
        tagged = with_fresh_tags(accepted, dims.search_terms, dims.lexicon)
        audits = read_written(spark, tables.audit, spark.createDataFrame([], AUDIT))
        last = audits.where(F.col("batch_id") < batch_id).agg(F.max("last_id"), F.max("rows_after")).first()
        start, before = last if last[0] is not None else store.stats(excluding_load=load_id)
        order = [F.col("load_date"), F.col("country_ord"), F.col("position_ord"),
                 page_offset(F.col("page_url")), F.col("card_ord"), F.col("fetched_at"),
                 F.col("card_key")]
        with_ids = with_consecutive_ids(tagged, order, start)
        store.replace_load(with_ids.select(*POSTING_COLUMNS), load_id)
        added_rows = store.read_load(load_id)

        rejected = checked.where(~F.col("accepted")).select(
            F.lit(batch_id).alias("batch_id"), "load_date", "reason", "fetched_at", "page_url",
            "card_ord", "position", "country", "job_title", "job_location", "company",
            "posted_text", "job_description", "job_url")
        write_part(rejected, tables.quarantine, "batch_id", batch_id)

        increments = (added_rows.select("date_posted", "position",
                                        F.explode(F.array_distinct("technical_skills")).alias("skill"))
                      .groupBy(F.col("date_posted").alias("load_date"), "position", "skill")
                      .agg(F.count(F.lit(1)).alias("n"))
                      .withColumn("batch_id", F.lit(batch_id)))
        write_part(increments, tables.skill_counts, "batch_id", batch_id)

        cards = checked.count()
        added, top = added_rows.agg(F.count(F.lit(1)), F.max("id")).first()
        audit = spark.createDataFrame(
            [(batch_id, cards, cards - added, before, before + added, added, top or start)], AUDIT)
        write_part(audit, tables.audit, "batch_id", batch_id)
        store_seen(checked, "load_date", ["card_key"], tables.seen, batch_id)
        checked.unpersist()
    return write


def run_daily_stream(spark: SparkSession, cards_path: str, dims: Dimensions, root: str,
                     max_files_per_trigger: int | None = None) -> StreamTables:
    """Process every card that has landed; returns where the outputs live."""
    tables = StreamTables(root.rstrip("/"))
    cards = read_stream(spark, cards_path, JOB_CARD_SCHEMA, max_files_per_trigger)
    mapped = (map_cards_to_searches(cards, dims.sites, dims.search_terms)
              .withColumn("load_date", utc_date(F.col("fetched_at")))
              .withColumn("card_key", key_digest(*LOAD_KEYS)))
    query = (mapped.writeStream.foreachBatch(_batch_writer(dims, tables))
             .option("checkpointLocation", tables.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return tables


def stream_postings(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The posting table written by the incremental daily load."""
    return PostingStore(spark, tables.postings).read()


def stream_skill_counts(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Running technical-skill counts per load date and position."""
    like = spark.createDataFrame([], "load_date date, position string, skill string, n long, "
                                     "batch_id long")
    increments = read_written(spark, tables.skill_counts, like)
    return (increments.groupBy("load_date", "position", "skill")
            .agg(F.sum("n").cast("bigint").alias("n")))
