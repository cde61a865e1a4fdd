"""Skill demand analyses built on the stored tags.

Each works on deduplicated rows and groups by position (and country or date);
arrays are exploded per row and counted with partial aggregation. Pairs of
skills come from one posting's own tag list, which the lexicon bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresight.functions.skills import Lexicon, with_fresh_tags
from hiresight.operators.rankings import round6
from hiresight.operators.reports import COLLECTION_START, DEFAULT_AS_OF, date_window, top_skills, top_values
from hiresight.operators.selection import DEDUP_KEYS, dedup_first, known_values

def _empty():
    return F.array().cast("array<string>")


def position_rows(postings: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Deduplicated rows of each configured position across all countries."""
    rows = postings.where(F.col("position").isin(known_values(search_terms, "position")))
    return dedup_first(rows, ["position"], DEDUP_KEYS)


def skill_postings_per_day(rows: DataFrame, start: dt.date = COLLECTION_START,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Technical-skill elements per position and day, within the date window."""
    return (date_window(rows, start, as_of)
            .select("position", "date_posted", F.explode("technical_skills").alias("skill"))
            .groupBy("position", "skill", "date_posted").agg(F.count(F.lit(1)).alias("n")))


def skill_share_by_country(rows: DataFrame) -> DataFrame:
    """Share of a selection's rows that hold each technical skill at least once."""
    totals = rows.groupBy("position", "country").agg(F.count(F.lit(1)).alias("total"))
    holders = (rows.select("position", "country",
                           F.explode(F.array_distinct("technical_skills")).alias("skill"))
               .groupBy("position", "country", "skill").agg(F.count(F.lit(1)).alias("n")))
    return (holders.join(totals, ["position", "country"])
            .select("position", "country", "skill", "n", "total",
                    round6(F.col("n") / F.col("total")).alias("share")))


def skill_cooccurrence(rows: DataFrame) -> DataFrame:
    """Rows holding both skills a < b (code-point order), per position."""
    distinct = F.array_sort(F.array_distinct(F.filter(
        F.coalesce(F.col("technical_skills"), _empty()), lambda x: x.isNotNull())))
    pairs = F.flatten(F.transform(
        distinct,
        lambda a, i: F.transform(F.slice(distinct, i + 2, F.greatest(F.size(distinct) - i - 1, F.lit(0))),
                                 lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return (rows.select("position", F.explode(pairs).alias("p"))
            .groupBy("position", F.col("p.a").alias("a"), F.col("p.b").alias("b"))
            .agg(F.count(F.lit(1)).alias("n")))


def company_top_skills(rows: DataFrame, companies: int = 10, skills: int = 5) -> DataFrame:
    """The leading technical skills of each position's leading companies."""
    leaders = top_values(rows, ["position"], "company", companies) \
        .withColumnRenamed("rank", "company_rank").drop("n")
    company_rows = rows.join(leaders, ["position", "company"], "left_semi")
    ranked = top_skills(company_rows, ["position", "company"], "technical_skills", skills)
    return (ranked.join(leaders, ["position", "company"])
            .select("position", "company_rank", "company",
                    F.col("rank").alias("skill_rank"), "skill", "n"))


def tag_drift(postings: DataFrame, search_terms: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Stored versus freshly computed technical tags, per position and skill."""
    rows = postings.where(F.col("technical_skills").isNotNull() &
                          F.col("position").isin(known_values(search_terms, "position")))
    fresh = with_fresh_tags(rows.select("position", "job_description",
                                        F.col("technical_skills").alias("stored")),
                            search_terms, lexicon, technical="fresh", soft=None)
    stored = F.array_distinct(F.col("stored"))
    fresh_c = F.coalesce(F.col("fresh"), _empty())
    skills = F.array_distinct(F.concat(stored, fresh_c))
    flags = fresh.select("position", stored.alias("s"), fresh_c.alias("f"),
                         F.explode(skills).alias("skill"))
    in_s = F.array_contains("s", F.col("skill"))
    in_f = F.array_contains("f", F.col("skill"))
    return (flags.groupBy("position", "skill").agg(
        F.count(F.when(in_s & in_f, 1)).alias("both"),
        F.count(F.when(in_s & ~in_f, 1)).alias("stored_only"),
        F.count(F.when(~in_s & in_f, 1)).alias("fresh_only")))


def weekly_skill_trend(rows: DataFrame, start: dt.date = COLLECTION_START,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Postings requesting each technical skill per position and ISO week (weeks
    start on Monday), with the change from the skill's previous week that has
    postings. Partitioned by (position, skill), each window holds at most one
    row per week of the date window."""
    week = F.date_trunc("week", F.col("date_posted")).cast("date")
    counts = (date_window(rows, start, as_of)
              .select("position", week.alias("week_start"),
                      F.explode(F.array_distinct("technical_skills")).alias("skill"))
              .groupBy("position", "skill", "week_start").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("position", "skill").orderBy("week_start")
    previous = F.lag("n").over(w)
    return counts.select("position", "skill", "week_start", "n",
                         (F.col("n") - F.coalesce(previous, F.lit(0))).alias("change"))
