"""Page-based loads against a brute-force Python version built from the
assembled cards: dates, tags, ids and in-batch dedup."""

import datetime as dt
import tempfile
from collections import Counter

from hiresight import jobs

LOAD_DATE = dt.date(2022, 7, 10)
ARABIC = "٠١٢٣٤٥٦٧٨٩"


def age(text):
    if text is None:
        return None
    digits = "".join(ch if ch in "0123456789" else str(ARABIC.index(ch))
                     for ch in text if ch in "0123456789" or ch in ARABIC)
    return min(int(digits), 30) if digits else 0


def lexicon(spark, folder):
    rows = spark.read.parquet(f"{folder}/skill_terms.parquet").collect()
    tech, soft = {}, {}
    for r in rows:
        target = soft if r["kind"] == "soft" else tech.setdefault(r["family"], {})
        target.setdefault(r["term_ord"], r["term"])
    families = {r["position"]: r["family"]
                for r in spark.read.parquet(f"{folder}/search_terms.parquet").collect()}
    return ({f: [t for _, t in sorted(v.items())] for f, v in tech.items()},
            [t for _, t in sorted(soft.items())], families)


def tags(text, terms):
    low = text.replace("İ", "i").lower()
    out = []
    for t in terms:
        if t.lower() in low and t not in out:
            out.append(t)
    return out


def test_backfill_matches_brute_force(spark, sf001):
    tech, soft, families = lexicon(spark, sf001)
    cards = [r for r in jobs.assemble_postings(spark, sf001).collect() if not r["daily"]]
    cards.sort(key=lambda r: (r["country_ord"], r["position_ord"], r["page_offset"], r["card_ord"]))
    expected = Counter()
    for i, r in enumerate(cards, start=1):
        expected[(i, r["position"], r["country"], r["job_title"], r["job_location"], r["company"],
                  r["job_description"], r["job_url"],
                  r["fetch_date"] - dt.timedelta(days=age(r["posted_text"])),
                  tuple(tags(r["job_description"], tech[families[r["position"]]])),
                  tuple(tags(r["job_description"], soft)))] += 1
    got = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                  for r in jobs.backfill(spark, sf001, target_dir=tempfile.mkdtemp()).collect())
    assert got == expected


def test_daily_page_load_matches_brute_force(spark, sf001):
    tech, soft, families = lexicon(spark, sf001)
    cards = [r for r in jobs.assemble_postings(spark, sf001).collect()
             if r["daily"] and r["fetch_date"] == LOAD_DATE]
    cards.sort(key=lambda r: (r["country_ord"], r["position_ord"], r["page_offset"], r["card_ord"]))
    seen, kept = set(), []
    for r in cards:
        key = (r["position"], r["country"], r["job_title"], r["job_location"], r["company"],
               r["job_description"], r["job_url"])
        if key not in seen:
            seen.add(key)
            kept.append(r)
    start = spark.read.parquet(f"{sf001}/postings.parquet").agg({"id": "max"}).first()[0]
    expected = Counter(
        (start + i, r["position"], r["country"], r["job_title"], r["job_location"], r["company"],
         r["job_description"], r["job_url"], LOAD_DATE,
         tuple(tags(r["job_description"], tech[families[r["position"]]])),
         tuple(tags(r["job_description"], soft)))
        for i, r in enumerate(kept, start=1))
    got = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                  for r in jobs.daily_load(spark, sf001, target_dir=tempfile.mkdtemp()).collect())
    assert got == expected


def test_assembled_postings_join_the_separately_extracted_tables(spark, sf001):
    plan = jobs.page_plan(spark, sf001).withColumnRenamed("url", "page_url")
    joined = (jobs.extract_cards(spark, sf001).dropna().join(plan, "page_url")
              .join(jobs.extract_descriptions(spark, sf001), "job_url"))
    columns = ["country", "position", "daily", "page_offset", "card_ord", "job_title", "job_location",
               "company", "posted_text", "job_description", "job_url"]
    got = Counter(map(tuple, jobs.assemble_postings(spark, sf001).select(*columns).collect()))
    assert got and got == Counter(map(tuple, joined.select(*columns).collect()))
