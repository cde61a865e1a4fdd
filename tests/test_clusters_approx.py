"""Repost clusters against a brute-force union-find; approximate company counts
against exact counts and their stated error bounds."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hiresight import jobs
from hiresight.operators.approx import approx_distinct_companies, approx_top_companies
from hiresight.operators.clusters import posting_clusters


def brute_force_clusters(rows):
    parent = {r["id"]: r["id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(list)
    for r in rows:
        by_key[("u", r["job_url"])].append(r["id"])
        by_key[("a", r["job_title"], r["job_location"], r["company"], r["job_description"])].append(r["id"])
    for ids in by_key.values():
        for other in ids[1:]:
            union(ids[0], other)
    members = defaultdict(list)
    for i in parent:
        members[find(i)].append(i)
    out = {}
    for group in members.values():
        for i in group:
            out[i] = (min(group), len(group))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clusters_match_union_find(spark, request, folder):
    path = request.getfixturevalue(folder)
    postings = spark.read.parquet(f"{path}/postings.parquet")
    expected = brute_force_clusters(postings.collect())
    got = {r["id"]: (r["cluster_id"], r["size"]) for r in posting_clusters(postings).collect()}
    assert got == expected


def test_clusters_follow_chains(spark):
    # Made-up rows for the test: a chain linked alternately by URL and by advert.
    rows = []
    for i in range(1, 9):
        url = f"u{(i + 1) // 2}"
        advert = f"t{i // 2}"
        rows.append((i, advert, "loc", "co", "desc", url))
    rows.append((20, "alone", "loc", "co", "desc", "u-alone"))
    df = spark.createDataFrame(rows, "id long, job_title string, job_location string, "
                                     "company string, job_description string, job_url string")
    got = {r["id"]: (r["cluster_id"], r["size"]) for r in posting_clusters(df).collect()}
    assert all(got[i] == (1, 8) for i in range(1, 9))
    assert got[20] == (20, 1)


def test_clusters_follow_long_chains_in_any_id_order(spark):
    # Made-up rows for the test: neighbours in the chain share a URL or an advert.
    order = list(range(1, 402))
    random.Random(3).shuffle(order)
    rows = [(i, f"t{k // 2}", "loc", "co", "desc", f"u{(k + 1) // 2}") for k, i in enumerate(order)]
    df = spark.createDataFrame(rows, "id long, job_title string, job_location string, "
                                     "company string, job_description string, job_url string")
    assert {(r["cluster_id"], r["size"]) for r in posting_clusters(df).collect()} == {(1, 401)}


def test_equal_companies_still_give_ten(spark):
    # Made-up rows for the test: more companies than counters, one posting each, in one task.
    df = spark.createDataFrame([("P", "X", f"c{i}") for i in range(1500)],
                               "position string, country string, company string").coalesce(1)
    _check_top(approx_top_companies(df).collect(), {("P", "X"): Counter(f"c{i}" for i in range(1500))}, 10, 0.001)


def test_small_selections_are_counted_within_bound(spark):
    # Made-up rows for the test: 3,000 selections of 19 companies, one of them without a name.
    rows = spark.range(3000 * 19).selectExpr("cast(id div 19 as string) position", "'X' country",
                                             "if(id % 19 = 0, '', concat('c', id)) company")
    found = approx_distinct_companies(rows, rows.select("position", "country").distinct())
    assert [r["companies"] for r in found.select("companies").distinct().collect()] == [19]


def test_distinct_companies_within_bound(spark, sf001):
    est = {(r["position"], r["country"]): r["companies"]
           for r in jobs.approx_distinct_companies(spark, sf001).collect()}
    rows = jobs._every(spark, sf001).groupBy("position", "country") \
        .agg(F.countDistinct("company").alias("d")).collect()
    exact = {(r["position"], r["country"]): r["d"] for r in rows}
    assert len(est) == 154
    for sel, e in est.items():
        d = exact.get(sel, 0)
        assert abs(e - d) <= 0.05 * d
        assert (e == 0) == (d == 0)


def _check_top(got_rows, rows, k, eps):
    by_sel = defaultdict(list)
    for r in got_rows:
        by_sel[(r["position"], r["country"])].append(r)
    for sel, counts in rows.items():
        total = sum(counts.values())
        listed = sorted(by_sel.get(sel, []), key=lambda r: r["rank"])
        assert len(listed) == min(k, len(counts))
        for r in listed:
            assert counts[r["company"]] <= r["n_est"] <= counts[r["company"]] + eps * total
        ordered = sorted(counts.values(), reverse=True)
        tenth = ordered[k - 1] if len(ordered) >= k else 0
        names = {r["company"] for r in listed}
        for company, n in counts.items():
            if n > tenth + eps * total:
                assert company in names


def test_top_companies_error_bound_on_real_rows(spark, sf001):
    got = jobs.approx_top_companies(spark, sf001).collect()
    rows = defaultdict(Counter)
    for r in jobs._every(spark, sf001).select("position", "country", "company").collect():
        rows[(r["position"], r["country"])][r["company"]] += 1
    _check_top(got, rows, 10, 0.001)


def test_top_companies_error_bound_with_small_summaries(spark):
    # Made-up skewed rows for the test: one company holds a third of the rows,
    # with a long tail, spread over several tasks; capacity 20 forces decrements.
    data = []
    for i in range(6000):
        company = "Hot" if i % 3 == 0 else f"c{(i * 7919) % 400}"
        data.append(("P", "X", company))
    df = spark.createDataFrame(data, "position string, country string, company string").repartition(4)
    got = approx_top_companies(df, k=10, capacity=20).collect()
    counts = Counter(c for _, _, c in data)
    _check_top(got, {("P", "X"): counts}, 10, 1 / 21)
    assert got[0]["company"] == "Hot" or any(r["company"] == "Hot" and r["rank"] == 1 for r in got)


def test_cluster_summary_matches_brute_force(spark, sf001):
    from hiresight.operators.clusters import cluster_summary
    postings = spark.read.parquet(f"{sf001}/postings.parquet")
    rows = postings.collect()
    clusters = brute_force_clusters(rows)
    expected = defaultdict(lambda: [0, set(), 0])
    for r in rows:
        cid, size = clusters[r["id"]]
        e = expected[(r["position"], r["country"])]
        e[0] += 1
        e[1].add(cid)
        e[2] = max(e[2], size)
    want = {k: (v[0], len(v[1]), v[2]) for k, v in expected.items()}
    got = {(r["position"], r["country"]): (r["rows"], r["clusters"], r["largest"])
           for r in cluster_summary(postings, posting_clusters(postings)).collect()}
    assert got == want
