"""Data-quality reports over the whole posting table (no dedup)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.functions.dims import collect_bounded
from hiresight.operators.reports import COLLECTION_START, DEFAULT_AS_OF
from hiresight.operators.selection import DEDUP_KEYS, key_digest, known_values


def date_quality(postings: DataFrame, start: dt.date = COLLECTION_START,
                 as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows with a missing, too early, too late or plausible date."""
    d = F.col("date_posted")
    upper = F.date_add(F.lit(as_of), 1)
    return postings.groupBy("position", "country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(d.isNull(), 1)).alias("null_date"),
        F.count(F.when(d < F.lit(start), 1)).alias("too_early"),
        F.count(F.when(d > upper, 1)).alias("too_late"),
        F.count(F.when(d.between(F.lit(start), upper), 1)).alias("in_range"))


def repost_summary(postings: DataFrame) -> DataFrame:
    """Rows that repeat an already stored posting, per position, country and company.

    A two-level aggregate: exact posting first (map-side combined, so a company
    holding a large share is collapsed early), then the company.
    """
    per_posting = (postings.groupBy("position", "country", "company",
                                    key_digest(*DEDUP_KEYS).alias("posting"))
                   .agg(F.count(F.lit(1)).alias("copies")))
    return (per_posting.groupBy("position", "country", "company")
            .agg(F.sum("copies").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_postings"))
            .withColumn("repeats", F.col("rows") - F.col("distinct_postings")))


def cross_search_overlap(postings: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Postings stored under two different positions of the same country.

    Each distinct posting collects the (bounded, at most one per configured
    position) set of positions that found it; ordered pairs of that set are
    counted.
    """
    positions = search_terms.select("position", "position_ord")
    pos_list = known_values(search_terms, "position")
    rows = postings.where(F.col("position").isin(pos_list))
    posting = key_digest("country", *DEDUP_KEYS)
    found = (rows.groupBy("country", posting.alias("posting"))
             .agg(F.array_sort(F.collect_set("position")).alias("found")))
    ords = {r["position"]: r["position_ord"] for r in collect_bounded(positions)}
    by_ord = F.create_map(*[x for p, o in ords.items() for x in (F.lit(p), F.lit(o))])
    ordered = F.array_sort(F.transform(
        "found", lambda p: F.struct(F.element_at(by_ord, p).alias("o"), p.alias("p"))))
    pairs = F.flatten(F.transform(
        ordered,
        lambda a, i: F.transform(F.slice(ordered, i + 2, F.greatest(F.size(ordered) - i - 1, F.lit(0))),
                                 lambda b: F.struct(a["p"].alias("first"), b["p"].alias("second")))))
    return (found.select("country", F.explode(pairs).alias("pair"))
            .groupBy("country", F.col("pair.first").alias("first"),
                     F.col("pair.second").alias("second"))
            .agg(F.count(F.lit(1)).alias("n")))
