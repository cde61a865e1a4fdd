"""The posting table: Parquet partitioned by load and position.

Every write names a ``load_id``; a backfill, a daily load and a migration each
write their own load. A daily load overwrites its own folder, so rerunning a day
replaces all of that day's rows, also those the new run no longer has. Reads bind columns by name to the declared schema, and a
filter on ``position`` prunes to that position's folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresight.schemas import POSTING_COLUMNS, POSTING_SCHEMA

#: Marks a table that continues earlier postings; reads of the table skip this name.
CONTINUES = "_continues"

STORE_SCHEMA = T.StructType(POSTING_SCHEMA.fields + [T.StructField("load_id", T.StringType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def gathered(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` with those of one folder in as few tasks as their size allows.

    Otherwise each task writes a file into each folder, and a table with a folder for
    every day gets more files than it can be written or listed with.
    """
    return rows.hint("rebalance", *[F.col(c) for c in by])


class PostingStore:
    """A posting table at ``path``.

    ``earlier`` are postings kept elsewhere that the table continues: they count for
    its largest id and row count and are read with it, but are never copied into it.
    A table created with them is marked, so that later runs know to name them again.
    """

    def __init__(self, spark: SparkSession, path: str, earlier: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.earlier = earlier

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def create_if_absent(self) -> "PostingStore":
        if not self.exists():
            empty = self.spark.createDataFrame([], STORE_SCHEMA)
            empty.write.mode("append").partitionBy("load_id", "position").parquet(self.path)
            if self.earlier is not None:
                empty.select("load_id").write.text(f"{self.path}/{CONTINUES}")
        return self

    def continues(self) -> bool:
        """Whether the table was created to continue earlier postings."""
        return path_exists(self.spark, f"{self.path}/{CONTINUES}")

    def read_all(self) -> DataFrame:
        """Every row with its ``load_id``."""
        if not self.exists():
            return self.spark.createDataFrame([], STORE_SCHEMA)
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.path)

    def read(self) -> DataFrame:
        """The posting table with the declared posting schema, earlier postings included."""
        rows = self.read_all().select(*POSTING_COLUMNS)
        return rows if self.earlier is None else self.earlier.select(*POSTING_COLUMNS).unionByName(rows)

    def _ids(self, excluding_load: str | None) -> DataFrame:
        rows = self.read_all()
        if excluding_load is not None:
            rows = rows.where(F.col("load_id") != F.lit(excluding_load))
        return rows.select("id") if self.earlier is None else rows.select("id").union(self.earlier.select("id"))

    def read_marked(self, load_id: str) -> DataFrame:
        """The posting table as ``read`` gives it; ``of_load`` marks the rows of one load."""
        rows = self.read_all().select(*POSTING_COLUMNS, (F.col("load_id") == F.lit(load_id)).alias("of_load"))
        if self.earlier is None:
            return rows
        return self.earlier.select(*POSTING_COLUMNS, F.lit(False).alias("of_load")).unionByName(rows)

    def read_load(self, load_id: str) -> DataFrame:
        return self.read_all().where(F.col("load_id") == F.lit(load_id)).select(*POSTING_COLUMNS)

    def stats(self, excluding_load: str | None = None) -> tuple[int, int]:
        """(largest id, row count) in one pass, optionally ignoring one load."""
        top, n = self._ids(excluding_load).agg(F.max("id"), F.count(F.lit(1))).first()
        return int(top or 0), int(n)

    def max_id(self, excluding_load: str | None = None) -> int:
        """Largest stored id (0 for an empty table), optionally ignoring one load."""
        return self.stats(excluding_load)[0]

    def count(self, excluding_load: str | None = None) -> int:
        return self.stats(excluding_load)[1]

    def _prepared(self, rows: DataFrame, load_id: str) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in POSTING_SCHEMA.fields]) \
            .withColumn("load_id", F.lit(load_id))

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append rows as (part of) load ``load_id``."""
        (self._prepared(rows, load_id).write.mode("append")
         .partitionBy("load_id", "position").parquet(self.path))

    def replace_load(self, rows: DataFrame, load_id: str) -> None:
        """Write load ``load_id``, replacing all rows an earlier run of it wrote."""
        (self._prepared(rows, load_id).drop("load_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "static")
         .partitionBy("position").parquet(f"{self.path}/load_id={load_id}"))

    def append_loads(self, rows: DataFrame) -> None:
        """Append rows of several loads, each named by the row's ``load_id``."""
        by = ["load_id", "position"]
        (gathered(rows.select(*[F.col(f.name).cast(f.dataType) for f in STORE_SCHEMA.fields]), by).write.mode("append")
         .partitionBy(*by).parquet(self.path))

    def withdraw_load(self, load_id: str) -> None:
        """Take all rows of one load out of the table; other loads are not touched."""
        self.replace_load(self.spark.createDataFrame([], STORE_SCHEMA), load_id)

    def replace_all(self, rows: DataFrame, load_id: str) -> None:
        """Make ``rows`` the whole table; they must not be read from the table itself."""
        (self._prepared(rows, load_id).write.mode("overwrite")
         .option("partitionOverwriteMode", "static")
         .partitionBy("load_id", "position").parquet(self.path))


def write_part(df: DataFrame, path: str, column: str, value: object) -> None:
    """Write the rows of one ``column`` value, replacing all that were stored for it."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "append") -> None:
    """Write a table; ``overwrite`` replaces only the partitions being written."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = gathered(df, partition_by).write.mode(mode).partitionBy(*partition_by)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written from ``like``'s schema; empty if nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(path)
