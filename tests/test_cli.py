"""The command-line runner writes a job's result."""

import tempfile

from hiresight.__main__ import main


def test_runner_writes_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/top"
    main(["top_companies", sf001, "--param", "position=Data Engineer", "--param", "country=Germany",
          "--output", out])
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 10
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
