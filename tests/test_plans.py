"""Plan checks: Python only where markup or sketches are read, no cross
products, and no single-partition exchange of the every-selection reports."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from hiresight import jobs
from hiresight.functions.dates import from_day

PYTHON_ALLOWED = {"page_plan", "extract_cards", "extract_descriptions", "assemble_postings",
                  "page_health", "approx_top_companies"}
REPORTS = ["select_postings", "dedup_postings", "posting_count", "skill_counts",
           "top_technical_skills", "top_soft_skills", "top_companies", "top_locations",
           "location_share", "postings_per_day", "latest_postings", "description_terms",
           "description_phrases", "posting_count_all", "skill_counts_all",
           "top_technical_skills_all", "top_soft_skills_all", "top_companies_all",
           "top_locations_all", "location_share_all", "postings_per_day_all",
           "latest_postings_all", "salary_lookup_all", "description_terms_all",
           "description_phrases_all", "skill_postings_per_day", "weekly_skill_trend",
           "skill_cooccurrence", "company_top_skills", "skill_share_by_country",
           "untagged_postings", "title_relevance_all", "tag_drift", "tag_technical_skills",
           "tag_soft_skills",
           "date_quality", "repost_summary", "cross_search_overlap", "approx_distinct_companies",
           "approx_top_companies", "page_scan", "page_plan", "extract_cards",
           "extract_descriptions", "assemble_postings", "page_health", "legacy_import",
           "posting_history", "resolve_posted_date", "dedup_batch", "rejection_summary"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in PYTHON_ALLOWED:
        assert not re.search(r"MapIn(Arrow|Pandas)", plan)
    if name.endswith("_all"):
        assert "SinglePartition" not in plan


def test_selection_filters_reach_the_scan(spark, sf001):
    plan = plan_of(jobs.top_companies(spark, sf001))
    assert "PushedFilters: [IsNotNull(position), IsNotNull(country), EqualTo(position,Data Analyst), EqualTo(country,Canada)" in plan


def test_a_day_of_cards_or_pages_is_a_range_for_the_scan(spark, sf001):
    day = from_day(F.col("fetched_at"), dt.date(2022, 7, 10))
    for rows in (jobs.dedup_batch(spark, sf001), jobs.Tables(spark, sf001).crawl_pages.where(day)):
        assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(fetched_at,", plan_of(rows))
