"""Approximate company statistics for very large posting tables.

* Distinct companies per selection: HyperLogLog sketches, which are exact for small
  selections; a selection without rows reports 0.
* Leading companies per selection: a mergeable Misra-Gries summary. Each task
  keeps at most ``capacity`` counters per selection (vectorised counting of
  each Arrow batch, then the summary's decrement step whenever it grows past
  twice that), so the shuffle carries a bounded number of rows per task and
  selection however many companies exist. Merged estimates are upper bounds:
  n(x) <= n_est <= n(x) + N / (capacity + 1) for a selection of N rows, which
  is within 0.001 * N at the default capacity of 1000. Any company whose count
  exceeds the tenth largest by more than that bound is therefore listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.operators.rankings import top_k
from hiresight.session import materialize, ship_package

DEFAULT_CAPACITY = 1000
SUMMARY_SCHEMA = "position string, country string, company string, n long, error long, rows long"


def summary_arrow_schema():
    """Arrow schema of the per-task summaries."""
    import pyarrow as pa
    return pa.schema([("position", pa.string()), ("country", pa.string()), ("company", pa.string()),
                      ("n", pa.int64()), ("error", pa.int64()), ("rows", pa.int64())])


def approx_distinct_companies(rows: DataFrame, grid: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct companies per selection of ``grid``; 0 for empty selections."""
    by = ["position", "country"]
    # the sketch passes over empty strings, which count as a company here
    name = F.concat(F.lit("="), F.col("company"))
    est = rows.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_sketch_agg(name, log_size)).alias("companies"))
    return grid.select(*by).join(est, by, "left").select(
        *by, F.coalesce("companies", F.lit(0)).cast("bigint").alias("companies"))


def _summaries(capacity: int):
    def reduce(counter: dict, keep: int) -> int:
        """Misra-Gries decrement: keep the ``keep`` largest after subtracting the
        next largest count, with a count of zero if need be; returns the amount
        subtracted."""
        if len(counter) <= keep:
            return 0
        ordered = sorted(counter.items(), key=lambda e: (-e[1], e[0]))
        cut = ordered[keep][1]
        counter.clear()
        counter.update((k, v - cut) for k, v in ordered[:keep])
        return cut

    def run(batches):
        import pyarrow as pa
        counters: dict[tuple, dict] = {}
        errors: dict[tuple, int] = {}
        sizes: dict[tuple, int] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            grouped = pa.Table.from_batches([batch]).group_by(
                ["position", "country", "company"]).aggregate([([], "count_all")])
            for pos, ctry, company, n in zip(*(grouped.column(c).to_pylist() for c in
                                               ("position", "country", "company", "count_all"))):
                sel = (pos, ctry)
                c = counters.setdefault(sel, {})
                c[company] = c.get(company, 0) + n
                sizes[sel] = sizes.get(sel, 0) + n
                if len(c) > 2 * capacity:
                    errors[sel] = errors.get(sel, 0) + reduce(c, capacity)
        out = {"position": [], "country": [], "company": [], "n": [], "error": [], "rows": []}
        for sel, c in counters.items():
            errors[sel] = errors.get(sel, 0) + reduce(c, capacity)
            for i, (company, n) in enumerate(c.items()):
                out["position"].append(sel[0])
                out["country"].append(sel[1])
                out["company"].append(company)
                out["n"].append(n)
                out["error"].append(errors[sel] if i == 0 else 0)
                out["rows"].append(sizes[sel] if i == 0 else 0)
        yield pa.RecordBatch.from_pydict(out, schema=summary_arrow_schema())
    return run


def approx_top_companies(rows: DataFrame, k: int = 10,
                         capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Up to k companies per selection by estimated count, with upper-bound estimates."""
    ship_package(rows.sparkSession)
    by = ["position", "country"]
    # counts and their error must come from the same summaries, and rows may arrive in another order next time
    summaries = materialize(rows.select(*by, "company").mapInArrow(_summaries(capacity), SUMMARY_SCHEMA))
    slack = summaries.groupBy(*by).agg(F.sum("error").alias("slack"))
    merged = (summaries.groupBy(*by, "company").agg(F.sum("n").alias("n")))
    estimates = merged.join(slack, by).select(
        *by, "company", (F.col("n") + F.col("slack")).cast("bigint").alias("n_est"))
    ranked = top_k(estimates, by, [F.desc("n_est"), F.col("company")], k)
    return ranked.select(*by, F.col("rank").cast("int"), "company", "n_est")
