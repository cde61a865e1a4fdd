"""The search plan: every site crossed with every position, as URLs.

Sites and positions are fixed configuration, so the plan is made by exploding
a checked, bounded literal list of sites over the positions table, never by a
join of data. Cards and pages are mapped back to their search by looking up
their URL (offset removed) in a literal map of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.functions.dims import collect_bounded
from hiresight.functions.urls import strip_page_offset


def search_url(host: Column, position: Column, daily: Column) -> Column:
    """``https://<host>/jobs?q=<position lower-cased, raw spaces>&sort=date[&fromage=1]``."""
    return F.concat(F.lit("https://"), host, F.lit("/jobs?q="), F.lower(position),
                    F.lit("&sort=date"), F.when(daily, F.lit("&fromage=1")).otherwise(F.lit("")))


def search_plan(sites: DataFrame, search_terms: DataFrame) -> DataFrame:
    """One row per site, position and daily flag."""
    site_rows = collect_bounded(sites.select("country", "host", "country_ord"))
    site_list = F.array(*[F.struct(F.lit(r["country"]).alias("country"),
                                   F.lit(r["host"]).alias("host"),
                                   F.lit(r["country_ord"]).cast("int").alias("country_ord"))
                          for r in site_rows]) if site_rows else \
        F.array().cast("array<struct<country:string,host:string,country_ord:int>>")
    plan = (search_terms.select("position", F.col("position_ord").cast("int").alias("position_ord"))
            .withColumn("site", F.explode(site_list))
            .withColumn("daily", F.explode(F.array(F.lit(False), F.lit(True)))))
    return plan.select(
        F.col("site.country").alias("country"), "position", "daily",
        F.col("site.country_ord").alias("country_ord"), "position_ord",
        search_url(F.col("site.host"), F.col("position"), F.col("daily")).alias("url"))


def daily_search_lookup(sites: DataFrame, search_terms: DataFrame) -> Column:
    """A literal map from daily search URL to its (country, position, ordinals)."""
    site_rows = collect_bounded(sites.select("country", "host", "country_ord"))
    pos_rows = collect_bounded(search_terms.select("position", "position_ord"))
    entries = []
    seen = set()
    for s in site_rows:
        for p in pos_rows:
            url = (f"https://{s['host']}/jobs?q={p['position'].lower()}"
                   f"&sort=date&fromage=1")
            if url in seen:
                continue
            seen.add(url)
            entries += [F.lit(url), F.struct(
                F.lit(s["country"]).alias("country"), F.lit(p["position"]).alias("position"),
                F.lit(s["country_ord"]).cast("int").alias("country_ord"),
                F.lit(p["position_ord"]).cast("int").alias("position_ord"))]
    if not entries:
        return F.create_map().cast(
            "map<string,struct<country:string,position:string,country_ord:int,position_ord:int>>")
    return F.create_map(*entries)


def map_cards_to_searches(cards: DataFrame, sites: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Cards with the country, position and ordinals of their daily search;
    cards whose page matches no search are dropped."""
    lookup = daily_search_lookup(sites, search_terms)
    found = F.element_at(lookup, strip_page_offset(F.col("page_url")))
    return (cards.withColumn("__search", found).where(F.col("__search").isNotNull())
            .select("*", F.col("__search.country").alias("country"),
                    F.col("__search.position").alias("position"),
                    F.col("__search.country_ord").alias("country_ord"),
                    F.col("__search.position_ord").alias("position_ord"))
            .drop("__search"))

