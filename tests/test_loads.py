"""Loads into the posting table: reruns, appends, quarantine and audit."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from hiresight import jobs
from hiresight.plans.market import REPORTS
from hiresight.plans.store import STORE_SCHEMA, PostingStore, write_table
from hiresight.sources.tables import Tables

LOAD_DATE = dt.date(2022, 7, 10)


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_daily_card_load_rerun_replaces_its_rows(spark, sf001):
    root = tempfile.mkdtemp(prefix="daily-")
    first = _rows(jobs.assign_ids(spark, sf001, target_dir=root))
    second = _rows(jobs.assign_ids(spark, sf001, target_dir=root))
    assert first == second
    store = Tables(spark, sf001).posting_store(root)
    postings = spark.read.parquet(f"{sf001}/postings.parquet").count()
    assert store.read().count() == postings + sum(first.values())
    audit = spark.read.parquet(f"{root}/load_audit").collect()
    assert len(audit) == 1
    row = audit[0]
    assert row["collected"] == row["duplicates"] + row["rejected"] + row["added"]
    assert row["rows_after"] == row["rows_before"] + row["added"]
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert quarantine.count() == row["rejected"]
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_daily_page_load_rerun_replaces_its_rows(spark, sf001):
    root = tempfile.mkdtemp(prefix="daily-pages-")
    first = _rows(jobs.daily_load(spark, sf001, target_dir=root))
    second = _rows(jobs.daily_load(spark, sf001, target_dir=root))
    assert first == second
    assert all(r[8] == LOAD_DATE for r in first)
    store = Tables(spark, sf001).posting_store(root)
    postings = spark.read.parquet(f"{sf001}/postings.parquet").agg(F.max("id"), F.count("*")).first()
    assert store.read().count() == postings[1] + sum(first.values())
    ids = sorted(r[0] for r in first.elements())
    assert ids == list(range(postings[0] + 1, postings[0] + 1 + len(ids)))


def test_backfill_twice_appends_twice(spark, sf001):
    root = tempfile.mkdtemp(prefix="backfill-")
    first = jobs.backfill(spark, sf001, target_dir=root)
    n = first.count()
    assert sorted(r["id"] for r in first.collect()) == list(range(1, n + 1))
    second = jobs.backfill(spark, sf001, target_dir=root)
    assert sorted(r["id"] for r in second.collect()) == list(range(n + 1, 2 * n + 1))
    assert PostingStore(spark, f"{root}/postings").read().count() == 2 * n


def test_legacy_migration_rerun_adds_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="migration-")
    added = jobs.legacy_migration(spark, sf001, target_dir=root).count()
    assert added > 0
    assert jobs.legacy_migration(spark, sf001, target_dir=root).count() == 0


def test_retag_rerun_changes_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="retag-")
    once = jobs.retag_postings(spark, sf001, target_dir=root)
    t = jobs.Tables(spark, sf001)
    from hiresight.functions.skills import Lexicon
    from hiresight.plans.retag import retag_table
    twice = retag_table(spark, once, t.search_terms, Lexicon.from_table(t.skill_terms),
                        f"{root}/again")
    assert _rows(once) == _rows(twice)


def test_posting_store_prunes_to_one_position(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-")
    stored = jobs.posting_store(spark, sf001, target_dir=root)
    one = stored.where(F.col("position") == "Data Analyst")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Data Analyst" in plan
    source = spark.read.parquet(f"{sf001}/postings.parquet").where(F.col("position") == "Data Analyst")
    assert _rows(one) == _rows(source)


def test_card_backfill_twice_appends_twice(spark, sf001):
    root = tempfile.mkdtemp(prefix="card-backfill-")
    first = jobs.card_backfill(spark, sf001, target_dir=root)
    n = first.count()
    second = jobs.card_backfill(spark, sf001, target_dir=root)
    assert sorted(r["id"] for r in second.collect()) == list(range(n + 1, 2 * n + 1))
    assert PostingStore(spark, f"{root}/postings").read().count() == 2 * n


def test_a_rerun_replaces_positions_that_vanished(spark, sf001):
    store = PostingStore(spark, tempfile.mkdtemp(prefix="vanish-") + "/postings").create_if_absent()
    rows = spark.read.parquet(f"{sf001}/postings.parquet")
    store.replace_load(rows, "day")
    kept = rows.where("position = 'Data Analyst'")
    store.replace_load(kept, "day")
    assert store.count() == kept.count()
    store.replace_load(rows.limit(0), "day")
    assert store.count() == 0


def test_audit_rerun_keeps_one_row_per_load(spark, sf001):
    target = tempfile.mkdtemp(prefix="audit-")
    once = jobs.load_audit(spark, sf001, target_dir=target).count()
    assert jobs.load_audit(spark, sf001, target_dir=target).count() == once


def test_reports_read_the_table_that_loads_write(spark, sf001):
    folder = tempfile.mkdtemp(prefix="loaded-")
    for name in ("sites", "search_terms"):
        os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    jobs.posting_store(spark, sf001, target_dir=folder)
    before = jobs.posting_count_all(spark, folder).agg({"n": "sum"}).first()[0]
    added = jobs.daily_load(spark, sf001, target_dir=folder).count()
    after = jobs.posting_count_all(spark, folder).agg({"n": "sum"}).first()[0]
    assert added and before < after <= before + 2 * added


def test_a_new_table_continues_postings_without_copying_them(spark, sf001):
    folder = tempfile.mkdtemp(prefix="continued-")
    rows = spark.read.parquet(f"{sf001}/postings.parquet")
    added = jobs.daily_load(spark, sf001, target_dir=folder)
    assert added.agg({"id": "min"}).first()[0] > rows.agg({"id": "max"}).first()[0]
    assert PostingStore(spark, f"{folder}/postings").count() == added.count()


def test_a_rerun_still_continues_earlier_postings(spark, sf001):
    root = tempfile.mkdtemp(prefix="continued-")
    first = {r["id"] for r in jobs.daily_load(spark, sf001, target_dir=root).collect()}
    again = {r["id"] for r in jobs.daily_load(spark, sf001, target_dir=root).collect()}
    assert first and first == again
    assert min(again) > spark.read.parquet(f"{sf001}/postings.parquet").agg({"id": "max"}).first()[0]


def test_reports_after_a_load_count_its_rows(spark, sf001):
    root = tempfile.mkdtemp(prefix="load-and-report-")
    rows = _rows(jobs.load_and_report(spark, sf001, target_dir=root))
    before = {(r["position"], r["country"]): r["n"] for r in jobs.posting_count_all(spark, sf001).collect()}
    got = jobs.load_and_report(spark, sf001, target_dir=root).collect()
    assert _rows(spark.createDataFrame(got)) == rows and len(got) == 154
    assert {(r["position"], r["country"]): r["postings_before"] for r in got} == before
    assert all(r["postings_before"] <= r["postings_after"] <= r["postings_before"] + r["rows_loaded"] for r in got)
    loaded = sum(r["rows_loaded"] for r in got if r["country"] == "All Countries")
    assert loaded == jobs.daily_load(spark, sf001, target_dir=root).count() > 0


def _reports(spark, root):
    return {name: sorted(map(str, spark.read.parquet(f"{root}/reports/{name}").collect())) for name in REPORTS}


def test_refreshed_reports_equal_a_full_rebuild(spark, sf001):
    """After a first load, a second one, and when the first is taken out again."""
    root = tempfile.mkdtemp(prefix="refreshed-")
    jobs.load_and_report(spark, sf001, target_dir=root)
    jobs.load_and_report(spark, sf001, load_date=dt.date(2022, 8, 12), target_dir=root)
    removed = jobs.withdraw_load(spark, sf001, target_dir=root).collect()
    refreshed = _reports(spark, root)
    t = jobs.Tables(spark, sf001)
    rebuilt = tempfile.mkdtemp(prefix="rebuilt-")
    jobs._refresh_all_reports(t, t.posting_store(root).read(), f"{rebuilt}/reports", spark.createDataFrame([], "position string, country string"))
    assert refreshed == _reports(spark, rebuilt)
    assert sum(r["rows_removed"] for r in removed) > 0


def test_a_withdrawn_load_leaves_all_other_rows(spark, sf001):
    day = dt.date(2022, 7, 10)
    got = {(r["position"], r["country"]): tuple(r)[2:] for r in jobs.withdraw_load(spark, sf001).collect()}
    keys = ["position", "country", "job_title", "job_location", "company", "job_description", "job_url"]
    stored = [(tuple(r), False) for r in spark.read.parquet(f"{sf001}/postings.parquet").select(*keys).collect()]
    fed = [(tuple(r)[:-1], r["date_posted"] == day)
           for r in jobs.daily_load_stream(spark, sf001).select(*keys, "date_posted").collect()]
    expected = {}
    for position, country in got:
        rows = [(r[2:], of_load) for r, of_load in stored + fed
                if r[0] == position and country in (r[1], "All Countries")]
        expected[position, country] = (sum(of_load for _, of_load in rows), len({r for r, _ in rows}),
                                       len({r for r, of_load in rows if not of_load}))
    assert got == expected and len(got) == 154
    assert sum(n for n, *_ in got.values()) > 0


def test_a_folder_gets_few_files_however_many_tasks_write(spark):
    rows = spark.range(4000).selectExpr("id", "date_add(date'2022-07-01', cast(id % 40 as int)) as day").repartition(16)
    root = tempfile.mkdtemp(prefix="folders-")
    write_table(rows, f"{root}/keys", ["day"], mode="overwrite")
    loads = rows.selectExpr("*", "cast(day as string) as load_id", "'Data Analyst' as position")
    missing = [f for f in STORE_SCHEMA.fields if f.name not in loads.columns]
    store = PostingStore(spark, f"{root}/postings")
    store.append_loads(loads.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing]))
    for table in (spark.read.parquet(f"{root}/keys"), store.read_all()):
        assert table.count() == 4000 and len(table.inputFiles()) == 40
