"""Reports on adverts and companies over the whole history: lifetimes, a cube of
distinct counts, and a directory of companies.

An advert is identified by a digest of its text columns, so that descriptions are
never shuffled, and each report counts in two steps: rows are first combined for each
advert, which also spreads a company that holds a large share of the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.functions.skills import fold_case
from hiresight.operators.reports import COLLECTION_START, DEFAULT_AS_OF
from hiresight.operators.selection import DEDUP_KEYS, key_digest, known_values
from hiresight.schemas import ALL_COUNTRIES

ALL_POSITIONS = "All Positions"
ALL_MONTHS = "All Months"


def _plausible_date(start: dt.date, as_of: dt.date) -> Column:
    """``date_posted``, or null outside ``start`` to the day after ``as_of``."""
    posted = F.col("date_posted")
    return F.when(posted.between(F.lit(start), F.date_add(F.lit(as_of), 1)), posted)


def advert_lifetimes(history: DataFrame, start: dt.date = COLLECTION_START,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per advert: its rows, the searches that found it, and its first and last date."""
    posted = _plausible_date(start, as_of)
    by_search = (history.groupBy(key_digest(*DEDUP_KEYS).alias("advert"), "position", "country")
                 .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("rows"),
                      F.min(posted).alias("first_posted"), F.max(posted).alias("last_posted")))
    adverts = by_search.groupBy("advert").agg(
        F.min("id").alias("id"), F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("searches"),
        F.min("first_posted").alias("first_posted"), F.max("last_posted").alias("last_posted"))
    names = ["job_title", "job_location", "company", "job_url"]
    return adverts.join(history.select("id", *names), "id").select(
        "id", *names, "rows", "searches", "first_posted", "last_posted",
        F.date_diff("last_posted", "first_posted").alias("days"))


def market_cube(postings: DataFrame, sites: DataFrame, search_terms: DataFrame,
                start: dt.date = COLLECTION_START, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct adverts and companies by position, country and month, with all totals.

    Rows without a plausible date count only in the totals over all months.
    """
    rows = postings.where(F.col("position").isin(known_values(search_terms, "position")) &
                          F.col("country").isin(known_values(sites, "country")))
    month = F.date_format(_plausible_date(start, as_of), "yyyy-MM")
    found = rows.select("position", "country", month.alias("month"), "company",
                        key_digest(*DEDUP_KEYS).alias("advert")).distinct()
    for level, total in (("position", ALL_POSITIONS), ("country", ALL_COUNTRIES), ("month", ALL_MONTHS)):
        found = found.withColumn(level, F.explode(F.array_compact(F.array(F.col(level), F.lit(total)))))
    cell = ["position", "country", "month"]
    by_company = found.distinct().groupBy(*cell, "company").agg(F.count(F.lit(1)).alias("adverts"))
    return by_company.groupBy(*cell).agg(F.sum("adverts").alias("postings"),
                                         F.count(F.lit(1)).alias("companies"))


def company_key(company: Column) -> Column:
    """A company's name without differences of case and white space."""
    return F.trim(F.regexp_replace(fold_case(company), r"\p{IsWhite_Space}+", " "))


def company_directory(postings: DataFrame) -> DataFrame:
    """One row per company under its most frequent spelling (ties: the one stored first)."""
    rows = postings.withColumn("name", company_key(F.col("company")))
    spellings = rows.groupBy("name", "company").agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("first"))
    names = spellings.groupBy("name").agg(
        F.max_by("company", F.struct("rows", -F.col("first"))).alias("company"),
        F.count(F.lit(1)).alias("spellings"))
    counts = (rows.select("name", "position", "country",
                          key_digest(*[c for c in DEDUP_KEYS if c != "company"]).alias("advert"))
              .groupBy("name").agg(F.countDistinct("advert").alias("postings"),
                                   F.countDistinct("position").alias("positions"),
                                   F.countDistinct("country").alias("countries")))
    return names.join(counts, "name").select("company", "spellings", "postings", "positions", "countries")
