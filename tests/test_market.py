"""The report for all selections agrees with the one-selection reports."""

from hiresight import jobs


def test_summary_matches_report_for_all(spark, sf001):
    one = jobs.market_summary(spark, sf001).collect()
    assert len(one) == 1
    every = jobs.market_report_all(spark, sf001)
    assert every.count() == 154
    same = every.where("position = 'Data Analyst' AND country = 'Canada'").collect()
    assert len(same) == 1
    assert one[0].asDict(recursive=True) == same[0].asDict(recursive=True)


def test_summary_parts_match_single_reports(spark, sf001):
    row = jobs.market_summary(spark, sf001).first()
    assert row["n"] == jobs.posting_count(spark, sf001).first()["n"]
    top = [tuple(r) for r in jobs.top_technical_skills(spark, sf001).orderBy("rank").collect()]
    assert [(s["rank"], s["skill"], s["n"]) for s in row["top_technical_skills"]] == top
    latest = [r["id"] for r in jobs.latest_postings(spark, sf001).orderBy("rank").collect()]
    assert [p["id"] for p in row["latest_postings"]] == latest
