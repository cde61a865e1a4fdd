"""The daily load, run incrementally over result and detail pages as they land.

A card becomes a posting once a detail page with its description has landed, in
whichever order the two arrive. What is known of an advert is kept as streaming state
under its URL: its cards, and the description of the earliest fetch, which is the one that
counts. So a batch reads nothing but its own pages and the state of their adverts. When an
earlier description lands late, the postings of its URL are appended again with
it, and reads leave out what was appended before. Every write replaces the batch's
own part, so a replayed batch writes again what it wrote before.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from hiresight.functions.skills import with_fresh_tags
from hiresight.operators.ids import with_consecutive_ids
from hiresight.operators.pages import (REQUIRED_OF_CARDS, cards_of_pages, descriptions_of_pages, page_kind, usable)
from hiresight.operators.searches import map_cards_to_searches
from hiresight.operators.selection import key_digest
from hiresight.plans.loads import Dimensions
from hiresight.plans.store import PostingStore, read_written, write_part
from hiresight.schemas import CRAWL_PAGE_SCHEMA, POSTING_COLUMNS
from hiresight.streaming.sources import read_stream

CARD = ["position", "country", "job_title", "job_location", "company"]
CARD_STATE = "date_posted date, " + ", ".join(f"{c} string" for c in CARD)
TEXT_STATE = "job_description string, fetch_order decimal(38,0)"
LOADED = f"job_url string, card_key string, {CARD_STATE}, job_description string, again boolean"
REPLACED = "job_url string, batch_id long"
AUDIT = "batch_id long, added long, added_again long, last_id long"
LOAD_ID = "stream-%012d"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class PageTables:
    """Where the load from landed pages keeps its tables and checkpoint."""
    spark: SparkSession
    root: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_written(self.spark, f"{self.root}/{name}", self.spark.createDataFrame([], schema))

    @property
    def store(self) -> PostingStore:
        return PostingStore(self.spark, f"{self.root}/postings").create_if_absent()

    @property
    def replaced(self) -> DataFrame:
        """Adverts whose postings a batch appended again, with another description."""
        return self._read("replaced", REPLACED)

    @property
    def audit(self) -> DataFrame:
        return self._read("load_audit", AUDIT)

    def postings(self) -> DataFrame:
        """The posting table, each posting with the description that counts."""
        since = self.replaced.groupBy("job_url").agg(F.format_string(LOAD_ID, F.max("batch_id")).alias("since"))
        return (self.store.read_all().join(since, "job_url", "left").where("since is null or load_id >= since")
                .select(*POSTING_COLUMNS))


class AdvertState(StatefulProcessor):
    """Joins the cards and the description of one advert, whichever lands first."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.text = handle.getValueState("description", TEXT_STATE)
        self.cards = handle.getMapState("cards", "card_key string", CARD_STATE)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        before = self.text.get() if self.text.exists() else None
        text, new = before, {}
        for row in rows:
            if row.card_key is None:
                if text is None or row.fetch_order < text[1]:
                    text = (row.job_description, row.fetch_order)
            elif row.card_key not in new and not self.cards.containsKey((row.card_key,)):
                new[row.card_key] = (row.date_posted, *[row[c] for c in CARD])
        again = text != before
        if again:
            self.text.update(text)
        if text is not None:
            if again:
                for (card_key,), card in self.cards.iterator():
                    yield self.posting(key[0], card_key, card, text[0], before is not None)
            for card_key, card in new.items():
                yield self.posting(key[0], card_key, card, text[0], again and before is not None)
        for card_key, card in new.items():
            self.cards.updateValue((card_key,), card)

    @staticmethod
    def posting(job_url: str, card_key: str, card: tuple, text: str, again: bool) -> Row:
        return Row(job_url=job_url, card_key=card_key, **dict(zip(["date_posted", *CARD], card, strict=True)),
                   job_description=text, again=again)

    def close(self) -> None:
        pass


def _cards_and_descriptions(pages: DataFrame, dims: Dimensions) -> DataFrame:
    """Complete cards of daily searches, and descriptions of detail pages, by the advert's URL."""
    pages = usable(pages)
    results = pages.where((page_kind(F.col("url")) == "result") & F.col("url").contains("&fromage=1"))
    cards = map_cards_to_searches(cards_of_pages(results).dropna(subset=REQUIRED_OF_CARDS),
                                  dims.sites, dims.search_terms).withColumnRenamed("fetch_date", "date_posted")
    texts = descriptions_of_pages(pages.where(page_kind(F.col("url")) == "detail"))
    return (cards.select("job_url", key_digest("date_posted", *CARD).alias("card_key"), "date_posted", *CARD)
            .unionByName(texts, allowMissingColumns=True))


def _batch_writer(dims: Dimensions, root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = PageTables(spark, root)
        last = tables.audit.where(F.col("batch_id") < batch_id).agg(F.max("last_id")).first()[0] or 0
        numbered = with_consecutive_ids(with_fresh_tags(batch, dims.search_terms, dims.lexicon),
                                        [F.col("date_posted"), F.col("card_key"), F.col("job_url")], last)
        tables.store.replace_load(numbered.select(*POSTING_COLUMNS), LOAD_ID % batch_id)
        write_part(numbered.where("again").select("job_url", F.lit(batch_id).alias("batch_id")).distinct(),
                   f"{root}/replaced", "batch_id", batch_id)
        added, again, top = numbered.agg(F.count(F.lit(1)), F.count_if("again"), F.max("id")).first()
        write_part(spark.createDataFrame([(batch_id, added - again, again, top or last)], AUDIT),
                   f"{root}/load_audit", "batch_id", batch_id)
    return write


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """State by key needs the RocksDB store; other streams of the session keep theirs."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def run_page_load(spark: SparkSession, pages_path: str, dims: Dimensions, root: str,
                  max_files_per_trigger: int | None = None) -> PageTables:
    """Load every page that has landed; returns where the outputs live."""
    root = root.rstrip("/")
    pages = read_stream(spark, pages_path, CRAWL_PAGE_SCHEMA, max_files_per_trigger)
    loaded = _cards_and_descriptions(pages, dims).groupBy("job_url").transformWithState(
        AdvertState(), LOADED, "Append", "None")
    with _keyed_state(spark):
        query = (loaded.writeStream.foreachBatch(_batch_writer(dims, root)).outputMode("append")
                 .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    return PageTables(spark, root)
