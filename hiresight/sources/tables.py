"""Read the input tables from a folder of Parquet files, one file or folder per table.

Large tables keep Spark's scan (pushdown, pruning); the small configuration
tables (sites, search terms, skill terms, salaries) are read the same way and
are bounded when a job needs them on the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hiresight.plans.store import PostingStore


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder, by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def postings(self) -> DataFrame:
        """The postings: the table that loads write to ``<folder>/postings`` if there is
        one, with ``postings.parquet`` if it continues that file, else the file alone."""
        store = self.posting_store(self.folder)
        return store.read() if store.exists() else self.read("postings")

    def posting_store(self, root: str) -> PostingStore:
        """The posting table under ``root``; one that is new or continues earlier postings
        continues those of this folder."""
        path = f"{root.rstrip('/')}/postings"
        store = PostingStore(self.spark, path)
        if not store.exists() or store.continues():
            own = path == f"{self.folder.rstrip('/')}/postings"
            store.earlier = self.read("postings") if own else self.postings
        return store

    @cached_property
    def legacy_postings(self) -> DataFrame:
        return self.read("legacy_postings")

    @cached_property
    def job_cards(self) -> DataFrame:
        return self.read("job_cards")

    @cached_property
    def crawl_pages(self) -> DataFrame:
        return self.read("crawl_pages")

    @cached_property
    def sites(self) -> DataFrame:
        return self.read("sites")

    @cached_property
    def search_terms(self) -> DataFrame:
        return self.read("search_terms")

    @cached_property
    def skill_terms(self) -> DataFrame:
        return self.read("skill_terms")

    @cached_property
    def salaries(self) -> DataFrame:
        return self.read("salaries")

    @cached_property
    def salary_history(self) -> DataFrame:
        return self.read("salary_history")

    @cached_property
    def skill_catalogue(self) -> DataFrame:
        return self.read("skill_catalogue")

    @cached_property
    def boards(self) -> DataFrame:
        return self.read("boards")

    @cached_property
    def board_pages(self) -> DataFrame:
        return self.read("board_pages")
