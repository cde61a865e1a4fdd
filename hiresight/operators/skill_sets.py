"""What the sets of skills that postings ask for say together: bundles and learning order."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.functions.dims import collect_bounded
from hiresight.session import materialize

#: Rows that a bundle has at least.
LEAST_ROWS = 3
#: Positions times skills that a step of the learning order compares.
MAX_SKILLS = 1_000_000
#: Steps after which postings that are open are put aside.
STEPS = 16


def _skills() -> Column:
    """A posting's distinct technical skills, in order."""
    return F.array_sort(F.array_distinct(F.array_compact(
        F.coalesce("technical_skills", F.array().cast("array<string>")))))


def _sets(rows: DataFrame) -> DataFrame:
    """Each position's distinct sets of technical skills, with their number of rows."""
    return rows.select("position", _skills().alias("skills")).groupBy("position", "skills").agg(F.count(F.lit(1)).alias("n"))


def _frequent(rows: DataFrame, min_share: float) -> Iterator[DataFrame]:
    """Frequent skill sets (position, skills, n) of all positions.

    Positions that need the same number of rows are searched together; their skills are kept
    apart by a prefix. There is one row for each position on the driver.
    """
    marked = rows.select("position", F.transform(
        _skills(), lambda skill: F.concat("position", F.lit("\0"), skill)).alias("items"))
    needed: dict[int, list[tuple[str, int]]] = {}
    for position, total in collect_bounded(rows.groupBy("position").agg(F.count(F.lit(1)))):
        # a share such as 0.0002 of 15,000 rows is 3 of them, not a little more
        least = max(LEAST_ROWS, math.ceil(round(min_share * total, 6)))
        needed.setdefault(least, []).append((position, total))
    for least, positions in needed.items():
        baskets = marked.where(F.col("position").isin([p for p, _ in positions])).select("items")
        support = (least - 0.5) / sum(total for _, total in positions)
        found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
        yield found.select(F.substring_index(F.col("items")[0], "\0", 1).alias("position"),
                           F.array_sort(F.transform("items", lambda i: F.substring_index(i, "\0", -1))).alias("skills"),
                           F.col("freq").alias("n"))


def skill_bundles(rows: DataFrame, min_share: float) -> DataFrame:
    """Sets of two or more skills that postings ask for together, and how strongly all but one
    of them imply the last one.

    ``rows`` are the deduplicated postings of every position. A bundle is held by three rows
    and by ``min_share`` of its position's at least.
    """
    found = None
    for some in _frequent(rows, min_share):
        found = some if found is None else found.unionByName(some)
    if found is None:
        return rows.sparkSession.createDataFrame(
            [], "position string, given string, skill string, n long, confidence double, lift double")
    found = materialize(found)
    rules = (found.where(F.size("skills") > 1).withColumn("skill", F.explode("skills"))
             .select("position", F.array_remove("skills", F.col("skill")).alias("given"), "skill", "n"))
    # every part of a frequent set is frequent itself
    parts = found.select("position", F.col("skills").alias("given"), F.col("n").alias("n_given"))
    alone = found.where(F.size("skills") == 1).select("position", F.col("skills")[0].alias("skill"), F.col("n").alias("n_skill"))
    totals = rows.groupBy("position").agg(F.count(F.lit(1)).alias("total"))
    confidence = F.col("n") / F.col("n_given")
    return (rules.join(parts, ["position", "given"]).join(alone, ["position", "skill"]).join(totals, "position")
            .select("position", F.array_join("given", " | ").alias("given"), "skill", "n", confidence.alias("confidence"),
                    (confidence / (F.col("n_skill") / F.col("total"))).alias("lift")))


def learning_path(rows: DataFrame) -> DataFrame:
    """The order in which to learn each position's skills, so that each next one opens the
    most further postings.

    A posting is open once all its skills are known. Ties go to the skill that most closed
    postings hold, then to the first in code-point order. Postings are reduced to their
    distinct skill sets once. Every step is one pass over those, for all positions at
    once, that brings one row for each skill to the driver.
    """
    closed = materialize(_sets(rows).where(F.size("skills") > 0))
    steps: list[tuple[str, int, str, int, int]] = []
    opened: dict[str, int] = {}
    taken: dict[str, list[str]] = {}
    number = 0
    while True:
        left = closed
        if taken:
            known = F.create_map(*[x for position, skills in taken.items()
                                   for x in (F.lit(position), F.array(*[F.lit(s) for s in skills]))])
            left = closed.withColumn("skills", F.array_except(
                "skills", F.coalesce(known[F.col("position")], F.array().cast("array<string>"))))
            if number % STEPS == 0:
                left = closed = materialize(left.where(F.size("skills") > 0).groupBy("position", "skills")
                                            .agg(F.sum("n").alias("n")))
                taken = {}
        gains = (left.select("position", "n", (F.size("skills") == 1).alias("last"), F.explode("skills").alias("skill"))
                 .groupBy("position", "skill").agg(F.sum(F.when(F.col("last"), F.col("n")).otherwise(0)).alias("gained"),
                                                   F.sum("n").alias("held")))
        best: dict[str, tuple] = {}
        for position, skill, gained, held in collect_bounded(gains, MAX_SKILLS):
            candidate = (-gained, -held, skill)
            best[position] = min(best.get(position, candidate), candidate)
        if not best:
            break
        number += 1
        for position, (gained, _, skill) in best.items():
            opened[position] = opened.get(position, 0) - gained
            steps.append((position, number, skill, -gained, opened[position]))
            taken.setdefault(position, []).append(skill)
    return rows.sparkSession.createDataFrame(steps, "position string, step int, skill string, gained long, opened long")
