"""Streaming jobs: a stop and restart gives the same result as one run, and the
result matches the batch definition."""

import tempfile
from collections import Counter

import pytest

from hiresight import jobs
from hiresight.streaming.cards import run_card_extraction
from hiresight.streaming.hourly import run_hourly_counts


def _land(spark, source, parts, name, order):
    """Split a table into ``parts`` files by ``order`` in a new landing folder."""
    landing = tempfile.mkdtemp(prefix="landing-")
    df = spark.read.parquet(f"{source}/{name}.parquet")
    rows = (df.orderBy(*order) if order else df).collect()
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = f"{landing}/part-{i}"
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return landing, paths


def _files(paths):
    import glob
    return [f for p in paths for f in sorted(glob.glob(f"{p}/*.parquet"))]


def _stage(files, folder):
    """Land files in order: the file source reads them by modification time."""
    import os
    import shutil
    os.makedirs(folder, exist_ok=True)
    base = 1_700_000_000
    for i, f in enumerate(files):
        target = f"{folder}/f{i:03d}.parquet"
        if not os.path.exists(target):
            shutil.copy(f, target)
            os.utime(target, (base + 10 * i, base + 10 * i))


def _without_id(df):
    cols = [c for c in df.columns if c != "id"]
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols))
                   for r in df.collect())


@pytest.fixture(scope="module")
def feed(spark, sf001):
    landing, paths = _land(spark, sf001, 3, "job_cards", ["fetched_at", "page_url", "card_ord"])
    return _files(paths)


@pytest.fixture(scope="module")
def late_feed(spark, odd):
    """The feed in the order of its rows, in which copies and originals land late."""
    _, paths = _land(spark, odd, 3, "job_cards", [])
    return _files(paths)


def test_hourly_stream_restart_equals_one_run(spark, sf001, feed):
    sites = spark.read.parquet(f"{sf001}/sites.parquet")
    whole = tempfile.mkdtemp(prefix="hour-whole-")
    _stage(feed + feed[:1], f"{whole}/in")
    one = run_hourly_counts(spark, f"{whole}/in", sites, f"{whole}/out", max_files_per_trigger=1)
    split = tempfile.mkdtemp(prefix="hour-split-")
    _stage(feed[:1], f"{split}/in")
    run_hourly_counts(spark, f"{split}/in", sites, f"{split}/out", max_files_per_trigger=1)
    _stage(feed + feed[:1], f"{split}/in")
    again = run_hourly_counts(spark, f"{split}/in", sites, f"{split}/out", max_files_per_trigger=1)
    expected = Counter(tuple(r) for r in jobs.cards_per_hour_stream(spark, sf001).collect())
    assert Counter(tuple(r) for r in one.collect()) == expected
    assert Counter(tuple(r) for r in again.collect()) == expected


def test_card_extraction_stream_restart(spark, sf001):
    landing, paths = _land(spark, sf001, 2, "crawl_pages", ["page_id"])
    files = _files(paths)
    folder = tempfile.mkdtemp(prefix="cards-")
    _stage(files[:1], f"{folder}/in")
    run_card_extraction(spark, f"{folder}/in", f"{folder}/cards", f"{folder}/ck")
    _stage(files, f"{folder}/in")
    got = run_card_extraction(spark, f"{folder}/in", f"{folder}/cards", f"{folder}/ck")
    whole = jobs.extract_cards_stream(spark, sf001)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in whole.collect())
    assert got.select("page_id", "card_ord").distinct().count() == got.count()
