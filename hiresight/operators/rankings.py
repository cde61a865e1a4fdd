"""Top-k helpers shared by every ranked report.

With grouping columns the rank is a ``row_number`` per group; Spark plans it
with a partial ``WindowGroupLimit`` before the shuffle, so each map task only
sends its own top k per group. Without grouping columns (one selection) the
report is a ``TakeOrderedAndProject`` of k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int,
          rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k by ``order`` within each ``by`` group."""
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def round6(c: Column) -> Column:
    """A ratio rounded to six decimal places."""
    return F.round(c.cast("double"), 6)
