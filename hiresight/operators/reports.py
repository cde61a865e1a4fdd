"""The market reports: counts, top tens, shares, daily series, latest postings.

Every function takes the deduplicated rows of one or many selections and the
grouping columns ``by`` that name a selection (``[]`` for a single selection,
``["position", "country"]`` for all of them). Aggregations are partial
(map-side) hash aggregates, so a company or skill holding a large share of the
rows is combined before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresight.operators.rankings import round6, top_k

COLLECTION_START = dt.date(2022, 6, 15)
DEFAULT_AS_OF = dt.date(2023, 5, 31)


def posting_count(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows per selection."""
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def _elements(rows: DataFrame, by: list[str], column: str) -> DataFrame:
    """One row per array element with its 0-based position."""
    return rows.select(*by, "id", F.posexplode(column).alias("pos", "skill"))


def first_occurrence(row_id, pos):
    """(id, array position) packed into one decimal that sorts like the pair, so
    the earliest occurrence is a plain ``min`` inside a hash aggregate (a
    struct minimum would force a sort-based aggregate). Positions stay below
    2^20, far above any lexicon's size."""
    return row_id.cast("decimal(38,0)") * F.lit(1 << 20) + pos.cast("decimal(38,0)")


def skill_counts(rows: DataFrame, by: list[str]) -> DataFrame:
    """Occurrences of each stored technical and soft skill (elements counted)."""
    tech = rows.select(*by, F.lit("technical").alias("kind"),
                       F.explode("technical_skills").alias("skill"))
    soft = rows.select(*by, F.lit("soft").alias("kind"),
                       F.explode("soft_skills").alias("skill"))
    return (tech.unionByName(soft).groupBy(*by, "kind", "skill")
            .agg(F.count(F.lit(1)).alias("n")))


def top_skills(rows: DataFrame, by: list[str], column: str, k: int = 10) -> DataFrame:
    """The k most frequent elements of an array column.

    Ties go to the earliest occurrence: the smallest (id, array position).
    """
    counted = (_elements(rows, by, column)
               .groupBy(*by, "skill")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.min(first_occurrence(F.col("id"), F.col("pos"))).alias("first")))
    ranked = top_k(counted, by, [F.desc("n"), F.col("first")], k)
    return ranked.select(*by, F.col("rank").cast("int"), "skill", "n")


def top_values(rows: DataFrame, by: list[str], column: str, k: int = 10) -> DataFrame:
    """The k most frequent values of a column; ties by the smallest id. Nulls are
    not counted; '' is a value."""
    counted = (rows.where(F.col(column).isNotNull())
               .groupBy(*by, column)
               .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id")))
    ranked = top_k(counted, by, [F.desc("n"), F.col("first_id")], k)
    return ranked.select(*by, F.col("rank").cast("int"), column, "n")


def location_share(rows: DataFrame, by: list[str], k: int = 10) -> DataFrame:
    """Top-k locations with their share of all rows and of the top k together."""
    if not by:
        # one selection: every row has the same position, a real column to join on
        return location_share(rows, ["position"], k).drop("position")
    top = top_values(rows, by, "job_location", k)
    totals = posting_count(rows, by).withColumnRenamed("n", "total")
    joined = top.join(totals, by, "inner")
    w = Window.partitionBy(*by)
    return joined.select(
        *by, "rank", "job_location", "n",
        round6(F.col("n") / F.col("total")).alias("share_of_all"),
        round6(F.col("n") / F.sum("n").over(w)).alias("share_of_top"))


def date_window(rows: DataFrame, start: dt.date = COLLECTION_START,
                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Plausible dates: start <= date_posted <= as_of + 1 day; nulls drop."""
    return rows.where(F.col("date_posted").between(F.lit(start),
                                                   F.date_add(F.lit(as_of), 1)))


def postings_per_day(rows: DataFrame, by: list[str], start: dt.date = COLLECTION_START,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows per selection and day within the date window, in date order."""
    series = (date_window(rows, start, as_of)
              .groupBy(*by, "date_posted").agg(F.count(F.lit(1)).alias("n")))
    return series.orderBy(*by, "date_posted")


def skills_wanted():
    """Technical then soft skills joined by ', ' (null lists count as empty)."""
    tech = F.coalesce(F.col("technical_skills"), F.array().cast("array<string>"))
    soft = F.coalesce(F.col("soft_skills"), F.array().cast("array<string>"))
    return F.array_join(F.concat(tech, soft), ", ")


def latest_postings(rows: DataFrame, by: list[str], as_of: dt.date = DEFAULT_AS_OF,
                    k: int = 6) -> DataFrame:
    """The k latest relevant postings: dated no later than ``as_of`` and with the
    position in the title (case-sensitive); ties by id."""
    relevant = rows.where((F.col("date_posted") <= F.lit(as_of)) &
                          F.col("job_title").contains(F.col("position")))
    ranked = top_k(relevant, by, [F.desc("date_posted"), F.col("id")], k)
    return ranked.select(*by, F.col("rank").cast("int"), "id", "job_title", "job_url",
                         "company", "job_location", "date_posted",
                         skills_wanted().alias("skills_wanted"))


def untagged(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows with no technical skill, and their share."""
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.coalesce(F.size("technical_skills"), F.lit(-1)) <= 0, 1))
        .alias("untagged"))


def title_relevance(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows whose title contains the searched position (case-sensitive, as in
    the latest-postings list), and their share of the selection."""
    counted = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("job_title").contains(F.col("position")), 1)).alias("relevant"))
    return counted.withColumn("share", round6(F.col("relevant") / F.col("total")))
