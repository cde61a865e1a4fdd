"""Exact deduplication of a stream against everything it has processed.

The keys of every micro-batch are kept in a table partitioned by day and batch. A
new batch drops the keys that other batches stored for the same days, however late
a row lands. A batch replayed after a failure ignores the keys that it stored
itself, so it keeps the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.plans.store import read_written, write_table


def _keys(rows: DataFrame, day: str, keys: list[str], batch_id: int) -> DataFrame:
    return rows.select(day, *keys).withColumn("batch_id", F.lit(batch_id).cast("long"))


def drop_seen(rows: DataFrame, day: str, keys: list[str], path: str, batch_id: int) -> DataFrame:
    """The rows whose day and ``keys`` (never null) no other batch has stored at ``path``."""
    # one value for each day in the batch; only these folders are read
    days = [r[0] for r in rows.select(day).distinct().collect()]
    seen = (read_written(rows.sparkSession, path, _keys(rows, day, keys, batch_id))
            .where(F.col(day).isin(days) & (F.col("batch_id") != batch_id)))
    return rows.join(seen, [day, *keys], "left_anti")


def store_seen(rows: DataFrame, day: str, keys: list[str], path: str, batch_id: int) -> None:
    """Store the keys of a batch's rows for the batches after it."""
    write_table(_keys(rows, day, keys, batch_id), path, [day, "batch_id"], mode="overwrite")
