"""The market report: every dashboard figure for one selection or for all.

``report_tables`` computes the report tables from one set of deduplicated
selection rows, which are joined once and stored without their descriptions;
descriptions are read once for both text reports. ``refresh_reports`` replaces
only the selections that a load has changed. ``nest``
folds those tables into one row per selection, each ranked list as an array of
structs in rank order. Every list is bounded: top tens, six latest postings,
200 terms, and one entry per day of the date window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.operators import reports
from hiresight.operators.salaries import salary_lookup_all
from hiresight.operators.text_reports import description_phrases, description_terms, token_pairs
from hiresight.plans.store import path_exists
from hiresight.session import materialize

SEL = ["position", "country"]

#: The tables of a full report.
REPORTS = ["posting_count", "salary", "top_technical_skills", "top_soft_skills", "top_companies", "location_share",
           "postings_per_day", "latest_postings", "description_terms", "description_phrases"]


def report_tables(rows: DataFrame, grid: DataFrame, salaries: DataFrame,
                  start: dt.date = reports.COLLECTION_START,
                  as_of: dt.date = reports.DEFAULT_AS_OF,
                  phrases: bool = True) -> dict[str, DataFrame]:
    """Report tables keyed by name; ``rows`` are deduplicated selection rows
    with ``position`` and ``country`` naming the selection."""
    pairs = token_pairs(rows, SEL)
    rows = materialize(rows.drop("job_description"))
    counts = reports.posting_count(rows, SEL)
    tables = {
        "posting_count": grid.select(*SEL).join(counts, SEL, "left")
        .select(*SEL, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")),
        "salary": salary_lookup_all(grid, salaries),
        "top_technical_skills": reports.top_skills(rows, SEL, "technical_skills"),
        "top_soft_skills": reports.top_skills(rows, SEL, "soft_skills"),
        "top_companies": reports.top_values(rows, SEL, "company"),
        "location_share": reports.location_share(rows, SEL),
        "postings_per_day": reports.postings_per_day(rows, SEL, start, as_of),
        "latest_postings": reports.latest_postings(rows, SEL, as_of),
        "description_terms": description_terms(rows, SEL, pairs=pairs),
    }
    if phrases:
        tables["description_phrases"] = description_phrases(rows, SEL, pairs=pairs)
    return tables


def _listed(df: DataFrame, order: str, name: str) -> DataFrame:
    fields = [c for c in df.columns if c not in SEL]
    rest = [c for c in fields if c != order]
    return df.groupBy(*SEL).agg(
        F.array_sort(F.collect_list(F.struct(order, *rest))).alias(name))


def nest(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per selection with every report as a column."""
    out = tables["posting_count"].join(tables["salary"], SEL, "left")
    lists = {
        "top_technical_skills": "rank", "top_soft_skills": "rank", "top_companies": "rank",
        "location_share": "rank", "postings_per_day": "date_posted",
        "latest_postings": "rank", "description_terms": "rank",
    }
    for name, order in lists.items():
        out = out.join(_listed(tables[name], order, name), SEL, "left")
    for name in lists:
        out = out.withColumn(name, F.coalesce(F.col(name), F.array().cast(out.schema[name].dataType)))
    return out


def write_reports(tables: dict[str, DataFrame], target_dir: str) -> dict[str, str]:
    """Write each report table as Parquet under ``target_dir``; returns the paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{target_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def reports_complete(spark: SparkSession, names: list[str], target_dir: str) -> bool:
    """Whether every report table has been written to its end under ``target_dir``."""
    return all(path_exists(spark, f"{target_dir.rstrip('/')}/{name}/_SUCCESS") for name in names)


def refresh_reports(spark: SparkSession, tables: dict[str, DataFrame], changed: DataFrame,
                    target_dir: str) -> dict[str, str]:
    """Replace the rows of the ``changed`` selections in the report tables under ``target_dir``.

    A report has a bounded number of rows for each selection, so the tables are
    written whole; what is saved is reading the postings of all other selections.
    """
    merged = {}
    for name, fresh in tables.items():
        stored = spark.read.parquet(f"{target_dir.rstrip('/')}/{name}")
        merged[name] = materialize(stored.join(changed, SEL, "left_anti").unionByName(fresh))
    return write_reports(merged, target_dir)


def read_reports(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Read back the report tables written by ``write_reports``."""
    return {name: spark.read.parquet(path) for name, path in paths.items()}
