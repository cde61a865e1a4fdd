"""Selections of the posting table and their read-time dedup.

A selection is one position with one country, or with 'All Countries'. Reports
read a selection's rows after dropping repeats: rows equal on title, location,
company, description and URL keep only the lowest id. Dedup happens after the
selection and before any date filter, and never across positions.

Every report exists in two shapes that share this code:

* one selection: filter on position (and country), pushed down to the scan;
* every selection at once: each posting is listed under its own country and
  under 'All Countries', then grouped by ``(position, country)``.

Dedup is skew-proof: a 256-bit digest of the five key columns is grouped with
a partial (map-side) ``min(id)``, so even a posting repeated across a third of
the table collapses before the shuffle; the surviving ids are then kept with a
semi join on ``(selection, id)``, which is unique and therefore evenly spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.functions.dims import collect_bounded
from hiresight.schemas import ALL_COUNTRIES, POSTING_COLUMNS

DEDUP_KEYS = ["job_title", "job_location", "company", "job_description", "job_url"]
SELECTION = ["position", "country"]


def key_digest(*cols: str) -> Column:
    """SHA-256 of an unambiguous JSON encoding of the named columns.

    Equal values give equal digests (null equals null); different values give
    different digests except with negligible (2^-128) probability.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def select_postings(postings: DataFrame, position: str, country: str) -> DataFrame:
    """Rows of one position in one country, exact case-sensitive match."""
    return postings.where((F.col("position") == F.lit(position)) &
                          (F.col("country") == F.lit(country)))


def select_all_countries(postings: DataFrame, position: str) -> DataFrame:
    """Rows of one position from every country."""
    return postings.where(F.col("position") == F.lit(position))


def first_keys(df: DataFrame, group: list[str], keys: list[str], order: str = "id") -> DataFrame:
    """``group`` + ``order`` of the row kept per group and equal ``keys``: the
    smallest ``order``, which must be unique within a group."""
    digest = "__dedup_key"
    return (df.select(*group, order, key_digest(*keys).alias(digest))
            .groupBy(*group, digest).agg(F.min(order).alias(order))
            .drop(digest))


def dedup_first(df: DataFrame, group: list[str], keys: list[str],
                order: str = "id", kept: DataFrame | None = None) -> DataFrame:
    """Keep, per ``group`` and equal ``keys``, the row with the smallest ``order``.

    ``kept`` may supply the surviving keys computed earlier (see ``first_keys``),
    so that reports reading few columns never touch the wide key columns.
    """
    if kept is None:
        kept = first_keys(df, group, keys, order)
    return df.join(kept, [*group, order], "left_semi")


def selection(postings: DataFrame, position: str, country: str) -> DataFrame:
    """Deduplicated rows of one selection; ``country`` may be 'All Countries'.

    For 'All Countries' the same posting found in two countries counts once,
    under its lowest id, and keeps that row's country.
    """
    if country == ALL_COUNTRIES:
        rows = select_all_countries(postings, position)
        return dedup_first(rows, ["position"], DEDUP_KEYS).select(*POSTING_COLUMNS)
    rows = select_postings(postings, position, country)
    return dedup_first(rows, SELECTION, DEDUP_KEYS).select(*POSTING_COLUMNS)


def known_values(dim: DataFrame, column: str) -> list:
    """Non-null values of a configuration column, collected with a size check."""
    return [r[column] for r in collect_bounded(dim.select(column)) if r[column] is not None]


def listed_under_selections(postings: DataFrame, sites: DataFrame,
                            search_terms: DataFrame) -> DataFrame:
    """Every configured posting under its own country and under 'All Countries'."""
    positions = known_values(search_terms, "position")
    countries = known_values(sites, "country")
    rows = postings.where(F.col("position").isin(positions) & F.col("country").isin(countries))
    return (rows.withColumnRenamed("country", "posting_country")
            .withColumn("country", F.explode(F.array(F.col("posting_country"),
                                                     F.lit(ALL_COUNTRIES)))))


def selection_keys(postings: DataFrame, sites: DataFrame, search_terms: DataFrame) -> DataFrame:
    """(position, country, id) of every selection's deduplicated rows; narrow
    enough to checkpoint once and share between many reports.

    Each posting is hashed once, before it is listed under both of its selections."""
    digest = "__dedup_key"
    hashed = postings.select(*SELECTION, "id", key_digest(*DEDUP_KEYS).alias(digest))
    return (listed_under_selections(hashed, sites, search_terms)
            .groupBy(*SELECTION, digest).agg(F.min("id").alias("id")).drop(digest))


def all_selections(postings: DataFrame, sites: DataFrame, search_terms: DataFrame,
                   kept: DataFrame | None = None) -> DataFrame:
    """Deduplicated rows of every selection at once.

    Postings whose position or country is not configured are ignored. Each
    posting appears under its own country and under 'All Countries'; columns
    ``position`` and ``country`` name the selection, ``posting_country`` keeps
    the row's own country. ``kept`` may pass precomputed ``selection_keys``.
    """
    if kept is None:
        kept = selection_keys(postings, sites, search_terms)
    # at most two selections for each posting; whole rows are joined once and listed afterwards
    chosen = kept.groupBy("position", "id").agg(F.collect_set("country").alias("__listed"))
    rows = postings.withColumnRenamed("country", "posting_country").join(chosen, ["position", "id"])
    return (rows.withColumn("country", F.explode("__listed")).drop("__listed")
            .where((F.col("country") == F.col("posting_country")) | (F.col("country") == ALL_COUNTRIES)))


def country_selections(postings: DataFrame, sites: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Deduplicated rows of every (position, country) selection, without the
    'All Countries' choice."""
    rows = postings.where(F.col("position").isin(known_values(search_terms, "position")) &
                          F.col("country").isin(known_values(sites, "country")))
    return dedup_first(rows, SELECTION, DEDUP_KEYS)


def selection_grid(spark, sites: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Every selection: each configured position with each country and with
    'All Countries' (14 x 11 = 154 with the standard configuration).

    Both inputs are fixed configuration, so their product is built from
    checked, bounded lists on the driver.
    """
    pos_rows = collect_bounded(search_terms.select("position", "position_ord"))
    site_rows = collect_bounded(sites.select("country", "country_ord"))
    choices = [(r["country"], r["country_ord"]) for r in site_rows]
    choices.append((ALL_COUNTRIES, max([o for _, o in choices], default=-1) + 1))
    data = [(p["position"], p["position_ord"], c, o) for p in pos_rows for c, o in choices]
    return spark.createDataFrame(
        data, "position string, position_ord int, country string, country_ord int")
