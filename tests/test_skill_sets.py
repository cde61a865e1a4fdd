"""Skill bundles, the learning order and catalogue tags against plain Python."""
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from hiresight import jobs
from hiresight.functions.skills import Lexicon, with_fresh_tags
from hiresight.operators.catalogue import with_labels
from hiresight.operators.skill_sets import learning_path, skill_bundles


def sets_by_position(spark, folder):
    found = defaultdict(list)
    for r in jobs._positions(spark, folder).select("position", "technical_skills").collect():
        found[r["position"]].append(frozenset(r["technical_skills"] or []))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bundles_are_all_sets_that_three_postings_hold(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = {}
    for position, rows in sets_by_position(spark, path).items():
        held = Counter(frozenset(part) for row in rows for size in range(1, len(row) + 1) for part in combinations(row, size))
        for bundle, n in held.items():
            if len(bundle) > 1 and n >= 3:
                for skill in bundle:
                    given = bundle - {skill}
                    confidence = n / held[given]
                    expected[position, " | ".join(sorted(given)), skill] = (
                        n, round(confidence, 9), round(confidence / (held[frozenset([skill])] / len(rows)), 9))
    got = {tuple(r)[:3]: (r["n"], round(r["confidence"], 9), round(r["lift"], 9))
           for r in jobs.skill_bundles(spark, path).collect()}
    assert got == expected and got


def test_a_share_of_the_postings_bounds_bundles_too(spark):
    rows = [("a", ["x", "y"])] * 9 + [("a", None)] * 91 + [("b", ["x", "y"])] * 9 + [("b", [])]
    found = skill_bundles(spark.createDataFrame(rows, "position string, technical_skills array<string>"), 0.1)
    assert [(r["position"], r["given"], r["skill"], r["n"]) for r in found.orderBy("given").collect()] == [
        ("b", "x", "y", 9), ("b", "y", "x", 9)]


def steps(rows):
    closed, opened, number = [set(r) for r in rows if r], 0, 0
    while closed:
        gained = Counter(next(iter(r)) for r in closed if len(r) == 1)
        held = Counter(skill for r in closed for skill in r)
        skill = min(held, key=lambda s: (-gained[s], -held[s], s))
        closed = [r - {skill} for r in closed if r != {skill}]
        number, opened = number + 1, opened + gained[skill]
        yield number, skill, gained[skill], opened


def test_learning_order_opens_the_most_postings_at_each_step(spark, sf001):
    expected = {(position, *step) for position, rows in sets_by_position(spark, sf001).items() for step in steps(rows)}
    assert {tuple(r) for r in jobs.learning_path(spark, sf001).collect()} == expected


def test_no_postings_no_bundles_and_no_order(spark):
    none = spark.createDataFrame([], "position string, technical_skills array<string>")
    assert skill_bundles(none, 0.1).count() == learning_path(none).count() == 0


def test_ten_thousand_terms_match_like_plain_substrings(spark, sf001):
    terms = [tuple(r) for r in spark.read.parquet(f"{sf001}/skill_catalogue.parquet").select("term", "skill").collect()]
    rows = spark.read.parquet(f"{sf001}/postings.parquet").select("id", "job_description").limit(60)
    odd_texts = spark.createDataFrame([(-1, None), (-2, ""), (-3, "PYTHON")], "id long, job_description string")
    rows = rows.unionByName(odd_texts)
    catalogue = spark.createDataFrame(terms, "term string, skill string")
    got = {r["id"]: r["labels"] for r in with_labels(rows, "job_description", catalogue, "labels").collect()}
    for r in rows.collect():
        text = (r["job_description"] or "").replace("İ", "i").lower()
        assert got[r["id"]] == sorted({skill for term, skill in terms if term.lower() in text})


def test_positions_that_are_not_configured_take_the_engineering_terms(spark):
    """The position and the text are made up for the test."""
    rows = spark.createDataFrame([("Baker", "python and welding"), ("Coder", "python and welding")],
                                 "position string, job_description string")
    searches = spark.createDataFrame([("Coder", "tech")], "position string, family string")
    tagged = with_fresh_tags(rows, searches, Lexicon({"tech": ["Python"], "eng": ["Welding"]}, []))
    assert {r["position"]: r["technical_skills"] for r in tagged.collect()} == {"Baker": ["Welding"], "Coder": ["Python"]}
