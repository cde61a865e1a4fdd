"""Ready-to-run jobs: each reads the tables of one folder and returns its result.

Every function here takes ``(spark, source_dir)`` plus keyword parameters with
the defaults of the dashboard (Data Analyst in Canada, reports as of
2023-05-31). ``source_dir`` holds one Parquet table per name: postings,
legacy_postings, job_cards, crawl_pages, sites, search_terms, skill_terms and
salaries. Jobs that write tables put them under ``target_dir`` when given,
otherwise in a new folder under the session's shared checkpoint folder, and
return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.functions.skills import Lexicon, with_fresh_tags
from hiresight.operators import adverts, quality, reports, salaries as salary_ops, skill_reports
from hiresight.operators.selection import (all_selections, country_selections, selection,
                                           selection_grid,
                                           select_all_countries as _select_all,
                                           select_postings as _select)
from hiresight.operators.text_reports import DEFAULT_TERM_THRESHOLD, distinctive_terms as _distinctive
from hiresight.schemas import ALL_COUNTRIES, POSTING_COLUMNS
from hiresight.sources.tables import Tables

POSITION = "Data Analyst"
COUNTRY = "Canada"
SEL = ["position", "country"]


# ----------------------------------------------------------------- selections

def select_postings(spark: SparkSession, source_dir: str, position: str = POSITION,
                    country: str = COUNTRY) -> DataFrame:
    """Stored postings of one position in one country, repeats kept."""
    return _select(Tables(spark, source_dir).postings, position, country).select(*POSTING_COLUMNS)


def select_all_countries(spark: SparkSession, source_dir: str,
                         position: str = POSITION) -> DataFrame:
    """Stored postings of one position in every country, repeats kept."""
    return _select_all(Tables(spark, source_dir).postings, position).select(*POSTING_COLUMNS)


def dedup_postings(spark: SparkSession, source_dir: str, position: str = POSITION,
                   country: str = COUNTRY) -> DataFrame:
    """One selection's postings with repeats dropped (lowest id kept)."""
    return selection(Tables(spark, source_dir).postings, position, country)


def _one(spark, source_dir, position, country):
    return selection(Tables(spark, source_dir).postings, position, country)


def _every(spark, source_dir):
    t = Tables(spark, source_dir)
    return all_selections(t.postings, t.sites, t.search_terms)


def _grid(spark, source_dir):
    t = Tables(spark, source_dir)
    return selection_grid(spark, t.sites, t.search_terms)


# ------------------------------------------------------- one-selection reports

def posting_count(spark: SparkSession, source_dir: str, position: str = POSITION,
                  country: str = COUNTRY) -> DataFrame:
    """Deduplicated posting count of one selection; always one row."""
    return reports.posting_count(_one(spark, source_dir, position, country), [])


def skill_counts(spark, source_dir, position=POSITION, country=COUNTRY):
    """Occurrences of each stored technical and soft skill in one selection."""
    return reports.skill_counts(_one(spark, source_dir, position, country), [])


def top_technical_skills(spark, source_dir, position=POSITION, country=COUNTRY):
    """The ten most requested technical skills of one selection."""
    return reports.top_skills(_one(spark, source_dir, position, country), [], "technical_skills")


def top_soft_skills(spark, source_dir, position=POSITION, country=COUNTRY):
    """The ten most requested soft skills of one selection."""
    return reports.top_skills(_one(spark, source_dir, position, country), [], "soft_skills")


def top_companies(spark, source_dir, position=POSITION, country=COUNTRY):
    """The ten companies with most postings in one selection."""
    return reports.top_values(_one(spark, source_dir, position, country), [], "company")


def top_locations(spark, source_dir, position=POSITION, country=COUNTRY):
    """The ten locations with most postings in one selection."""
    return reports.top_values(_one(spark, source_dir, position, country), [], "job_location")


def location_share(spark, source_dir, position=POSITION, country=COUNTRY):
    """Top-ten locations with their shares of all postings and of the top ten."""
    return reports.location_share(_one(spark, source_dir, position, country), [])


def postings_per_day(spark, source_dir, position=POSITION, country=COUNTRY,
                     start=reports.COLLECTION_START, as_of=reports.DEFAULT_AS_OF):
    """Daily posting series of one selection within the plausible date window."""
    return reports.postings_per_day(_one(spark, source_dir, position, country), [], start, as_of)


def latest_postings(spark, source_dir, position=POSITION, country=COUNTRY,
                    as_of=reports.DEFAULT_AS_OF):
    """The six latest relevant postings of one selection."""
    return reports.latest_postings(_one(spark, source_dir, position, country), [], as_of)


def salary_lookup(spark, source_dir, position=POSITION, country=COUNTRY):
    """Stored salary figure and source URL of one selection."""
    return salary_ops.salary_lookup(spark, Tables(spark, source_dir).salaries, position, country)


# ------------------------------------------------------ every-selection reports

def posting_count_all(spark, source_dir):
    """Deduplicated posting counts of all 154 selections, zeros included."""
    counts = reports.posting_count(_every(spark, source_dir), SEL)
    return (_grid(spark, source_dir).join(counts, SEL, "left")
            .select(*SEL, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def skill_counts_all(spark, source_dir):
    """Stored skill occurrence counts of every selection."""
    return reports.skill_counts(_every(spark, source_dir), SEL)


def top_technical_skills_all(spark, source_dir):
    """Top ten technical skills of every selection."""
    return reports.top_skills(_every(spark, source_dir), SEL, "technical_skills")


def top_soft_skills_all(spark, source_dir):
    """Top ten soft skills of every selection."""
    return reports.top_skills(_every(spark, source_dir), SEL, "soft_skills")


def top_companies_all(spark, source_dir):
    """Top ten companies of every selection."""
    return reports.top_values(_every(spark, source_dir), SEL, "company")


def top_locations_all(spark, source_dir):
    """Top ten locations of every selection."""
    return reports.top_values(_every(spark, source_dir), SEL, "job_location")


def location_share_all(spark, source_dir):
    """Top-ten location shares of every selection."""
    return reports.location_share(_every(spark, source_dir), SEL)


def postings_per_day_all(spark, source_dir, start=reports.COLLECTION_START,
                         as_of=reports.DEFAULT_AS_OF):
    """Daily posting series of every selection."""
    return reports.postings_per_day(_every(spark, source_dir), SEL, start, as_of)


def latest_postings_all(spark, source_dir, as_of=reports.DEFAULT_AS_OF):
    """The six latest relevant postings of every selection."""
    return reports.latest_postings(_every(spark, source_dir), SEL, as_of)


def salary_lookup_all(spark, source_dir):
    """Stored salary and URL of every selection."""
    return salary_ops.salary_lookup_all(_grid(spark, source_dir),
                                        Tables(spark, source_dir).salaries)


def company_salary_gap(spark, source_dir):
    """Posting count and stored salary per position and country; ``gap`` marks
    selections with postings but no salary figure."""
    salaries = salary_lookup_all(spark, source_dir).select(*SEL, "salary")
    missing = F.coalesce(F.col("salary"), F.lit("")) == ""
    return (posting_count_all(spark, source_dir).where(F.col("country") != ALL_COUNTRIES)
            .join(salaries, SEL, "left")
            .select(*SEL, "n", "salary", ((F.col("n") >= 1) & missing).alias("gap")))


def salary_refresh(spark, source_dir, as_of=reports.DEFAULT_AS_OF, target_dir=None):
    """Read the stored salary texts as yearly amounts, add them to the salary history as of
    ``as_of``, and show the change since the last figure. Texts that can't be read are listed."""
    from hiresight.plans.store import read_written, write_part
    t = Tables(spark, source_dir)
    root = _target(spark, target_dir, "salary-refresh")
    columns = [*SEL, "salary_value", "currency", "as_of"]
    own = read_written(spark, f"{root}/salary_history", t.salary_history.select(*columns))
    stored = salary_lookup_all(spark, source_dir).where(F.col("country") != ALL_COUNTRIES)
    changes = salary_ops.salary_changes(stored, t.salary_history.select(*columns).unionByName(own), as_of)
    path = f"{root}/salary_changes"
    write_part(changes.withColumn("as_of", F.lit(as_of)), path, "as_of", as_of)
    written = read_written(spark, path, changes.withColumn("as_of", F.lit(as_of))).where(F.col("as_of") == F.lit(as_of))
    write_part(written.where("salary_value is not null").select(*columns), f"{root}/salary_history", "as_of", as_of)
    write_part(written.where("salary is not null and salary_value is null").select(*SEL, "salary", "as_of"),
               f"{root}/unread_salaries", "as_of", as_of)
    return written.select(*changes.columns)


def pay_and_demand(spark, source_dir, start=reports.COLLECTION_START, as_of=reports.DEFAULT_AS_OF):
    """Postings per month beside the salary figure that held when they were posted."""
    t = Tables(spark, source_dir)
    days = reports.postings_per_day(country_selections(t.postings, t.sites, t.search_terms), SEL, start, as_of)
    return salary_ops.pay_and_demand(days, t.salary_history)


def untagged_postings(spark, source_dir):
    """Deduplicated postings without a technical skill, per selection."""
    counts = reports.untagged(_every(spark, source_dir), SEL)
    joined = _grid(spark, source_dir).join(counts, SEL, "left")
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    untag = F.coalesce("untagged", F.lit(0)).cast("bigint")
    return joined.select(*SEL, total.alias("total"), untag.alias("untagged"),
                         F.when(total > 0, F.round(untag / total, 6)).alias("share"))


def title_relevance_all(spark, source_dir):
    """Share of every selection's postings whose title names the searched position."""
    counts = reports.title_relevance(_every(spark, source_dir), SEL)
    joined = _grid(spark, source_dir).join(counts, SEL, "left")
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    relevant = F.coalesce("relevant", F.lit(0)).cast("bigint")
    return joined.select(*SEL, total.alias("total"), relevant.alias("relevant"),
                         F.when(total > 0, F.col("share")).alias("share"))


# ------------------------------------------------------------ skill analyses

def _positions(spark, source_dir):
    t = Tables(spark, source_dir)
    return skill_reports.position_rows(t.postings, t.search_terms)


def skill_postings_per_day(spark, source_dir, start=reports.COLLECTION_START,
                           as_of=reports.DEFAULT_AS_OF):
    """Daily technical-skill demand per position across all countries."""
    return skill_reports.skill_postings_per_day(_positions(spark, source_dir), start, as_of)


def weekly_skill_trend(spark, source_dir, start=reports.COLLECTION_START,
                       as_of=reports.DEFAULT_AS_OF):
    """Weekly technical-skill demand per position with week-over-week change."""
    return skill_reports.weekly_skill_trend(_positions(spark, source_dir), start, as_of)


def skill_cooccurrence(spark, source_dir):
    """Pairs of technical skills requested in the same posting, per position."""
    return skill_reports.skill_cooccurrence(_positions(spark, source_dir))


def skill_bundles(spark, source_dir, min_share=0.0002):
    """Sets of technical skills requested together, and how strongly they imply each other."""
    from hiresight.operators.skill_sets import skill_bundles as bundles
    return bundles(_positions(spark, source_dir), min_share)


def learning_path(spark, source_dir):
    """The order in which each position's skills open the most postings."""
    from hiresight.operators.skill_sets import learning_path as path
    return path(_positions(spark, source_dir))


def catalogue_demand(spark, source_dir, target_dir=None):
    """Demand for every skill of the large catalogue per position; the skills found in
    each posting are written to a table."""
    from hiresight.operators.catalogue import label_demand, with_labels
    from hiresight.plans.store import read_written
    t = Tables(spark, source_dir)
    rows = _positions(spark, source_dir).select("id", "position", "job_description")
    tagged = with_labels(rows, "job_description", t.skill_catalogue.select("term", "skill"), "catalogue_skills")
    path = f"{_target(spark, target_dir, 'catalogue-demand')}/catalogue_skills"
    tagged.write.mode("overwrite").parquet(path)
    return label_demand(read_written(spark, path, tagged), "catalogue_skills", "position")


def company_top_skills(spark, source_dir):
    """Top five technical skills of each position's ten leading companies."""
    return skill_reports.company_top_skills(_positions(spark, source_dir))


def skill_share_by_country(spark, source_dir):
    """Share of each country's postings requesting each technical skill."""
    t = Tables(spark, source_dir)
    return skill_reports.skill_share_by_country(
        country_selections(t.postings, t.sites, t.search_terms))


def tag_drift(spark, source_dir):
    """Stored versus fresh technical tags per position and skill."""
    t = Tables(spark, source_dir)
    return skill_reports.tag_drift(t.postings, t.search_terms, Lexicon.from_table(t.skill_terms))


def tag_technical_skills(spark, source_dir):
    """Fresh technical tags of every stored posting."""
    t = Tables(spark, source_dir)
    tagged = with_fresh_tags(t.postings.select("id", "position", "job_description"),
                             t.search_terms, Lexicon.from_table(t.skill_terms), soft=None)
    return tagged.select("id", "technical_skills")


def tag_soft_skills(spark, source_dir):
    """Fresh soft-skill tags of every stored posting."""
    t = Tables(spark, source_dir)
    tagged = with_fresh_tags(t.postings.select("id", "position", "job_description"),
                             t.search_terms, Lexicon.from_table(t.skill_terms), technical=None)
    return tagged.select("id", "soft_skills")


# ------------------------------------------------------------- data quality

def date_quality(spark, source_dir, start=reports.COLLECTION_START, as_of=reports.DEFAULT_AS_OF):
    """Stored postings with missing or implausible dates per position and country."""
    return quality.date_quality(Tables(spark, source_dir).postings, start, as_of)


def repost_summary(spark, source_dir):
    """Repeated postings per position, country and company."""
    return quality.repost_summary(Tables(spark, source_dir).postings)


def cross_search_overlap(spark, source_dir):
    """Postings found by two position searches in the same country."""
    t = Tables(spark, source_dir)
    return quality.cross_search_overlap(t.postings, t.search_terms)


def advert_lifetimes(spark, source_dir, start=reports.COLLECTION_START, as_of=reports.DEFAULT_AS_OF):
    """When every advert of both stores was first and last posted, how often and by how many searches."""
    return adverts.advert_lifetimes(posting_history(spark, source_dir), start, as_of)


def market_cube(spark, source_dir, start=reports.COLLECTION_START, as_of=reports.DEFAULT_AS_OF):
    """Distinct postings and companies by position, country and month, with totals at every level."""
    t = Tables(spark, source_dir)
    return adverts.market_cube(t.postings, t.sites, t.search_terms, start, as_of)


def company_directory(spark, source_dir):
    """Hiring companies with their spellings merged."""
    return adverts.company_directory(Tables(spark, source_dir).postings)


def distinctive_terms(spark, source_dir, threshold=DEFAULT_TERM_THRESHOLD):
    """Description terms that set each position apart, and whether the skill lexicon has them."""
    return _distinctive(_positions(spark, source_dir), Tables(spark, source_dir).skill_terms, threshold=threshold)


# ------------------------------------------------------- posting table writes

def _target(spark: SparkSession, target_dir: str | None, label: str) -> str:
    from hiresight.session import work_dir
    return target_dir.rstrip("/") if target_dir else work_dir(spark, label)


def _new_store(spark: SparkSession, root: str) -> "PostingStore":
    """The posting table under ``root``, which starts empty."""
    from hiresight.plans.store import PostingStore
    return PostingStore(spark, f"{root}/postings").create_if_absent()


def _dims(t: Tables):
    from hiresight.plans.loads import Dimensions
    return Dimensions(t.sites, t.search_terms, Lexicon.from_table(t.skill_terms))


def posting_store(spark, source_dir, target_dir=None):
    """Write the postings to a position-partitioned table and read them back."""
    t = Tables(spark, source_dir)
    store = _new_store(spark, _target(spark, target_dir, "posting-store"))
    store.replace_load(t.postings, "initial")
    return store.read()


def retag_postings(spark, source_dir, target_dir=None):
    """Rewrite the posting table with tags from the current lexicon."""
    from hiresight.plans.retag import retag_table
    t = Tables(spark, source_dir)
    root = _target(spark, target_dir, "retag")
    return retag_table(spark, t.postings, t.search_terms, Lexicon.from_table(t.skill_terms),
                       f"{root}/postings")


def legacy_import(spark, source_dir, min_length=0):
    """Legacy text rows decoded to typed postings."""
    from hiresight.operators.legacy import legacy_import as decode
    return decode(Tables(spark, source_dir).legacy_postings, min_length)


def legacy_export(spark, source_dir, form="list", target_dir=None):
    """Write the posting table in the legacy text form and read it back."""
    from hiresight.operators.legacy import legacy_export as encode
    path = f"{_target(spark, target_dir, 'legacy-export')}/legacy_postings"
    encode(Tables(spark, source_dir).postings, form).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def posting_history(spark, source_dir):
    """Stored and decoded legacy postings together, every row kept."""
    from hiresight.operators.legacy import posting_history as history
    t = Tables(spark, source_dir)
    return history(t.postings, t.legacy_postings)


def legacy_migration(spark, source_dir, target_dir=None, min_length=0):
    """Merge decoded legacy postings not yet present into the posting table."""
    from hiresight.plans.migration import migrate_legacy
    t = Tables(spark, source_dir)
    store = t.posting_store(_target(spark, target_dir, "legacy-migration")).create_if_absent()
    return migrate_legacy(t.legacy_postings, store, min_length=min_length)


# ------------------------------------------------------------ card-feed loads

def resolve_posted_date(spark, source_dir):
    """Posting dates resolved from each card's age text."""
    from hiresight.operators.cards import with_posted_date
    cards = Tables(spark, source_dir).job_cards
    return with_posted_date(cards).select("fetched_at", "page_url", "card_ord", "job_url",
                                          "posted_text", "date_posted")


def dedup_batch(spark, source_dir, load_date=None):
    """One day's mapped cards without in-batch duplicates."""
    from hiresight.operators.cards import cards_of_day, dedup_batch as dedup
    from hiresight.operators.searches import map_cards_to_searches
    from hiresight.plans.loads import DEFAULT_LOAD_DATE
    t = Tables(spark, source_dir)
    day = cards_of_day(t.job_cards, load_date or DEFAULT_LOAD_DATE)
    return dedup(map_cards_to_searches(day, t.sites, t.search_terms)).select(
        "position", "country", "fetched_at", "page_url", "card_ord", "job_title",
        "job_location", "company", "job_description", "job_url")


def _daily_card_run(spark, source_dir, load_date, target_dir):
    from hiresight.plans.loads import DEFAULT_LOAD_DATE, LoadTables, daily_card_load
    t = Tables(spark, source_dir)
    root = _target(spark, target_dir, "daily-card-load")
    store = t.posting_store(root).create_if_absent()
    return daily_card_load(spark, t.job_cards, _dims(t), store, LoadTables.under(root),
                           load_date or DEFAULT_LOAD_DATE)


def validated_append(spark, source_dir, load_date=None, target_dir=None):
    """Load one day of cards; every deduplicated card with its verdict."""
    run = _daily_card_run(spark, source_dir, load_date, target_dir)
    return run.ledger.select("fetched_at", "page_url", "card_ord", "job_url", "accepted", "reason")


def assign_ids(spark, source_dir, load_date=None, target_dir=None):
    """Load one day of cards; the ids given to the accepted rows."""
    run = _daily_card_run(spark, source_dir, load_date, target_dir)
    return run.ledger.where("accepted").select("id", "fetched_at", "page_url", "card_ord")


def card_backfill(spark, source_dir, target_dir=None):
    """Load the whole card feed into a new posting table; the appended rows."""
    from hiresight.plans.loads import card_backfill as backfill_cards
    t = Tables(spark, source_dir)
    store = _new_store(spark, _target(spark, target_dir, "card-backfill"))
    return backfill_cards(t.job_cards, _dims(t), store)


def load_audit(spark, source_dir, target_dir=None):
    """Audit rows of every daily load in the card feed, appended to an audit table."""
    from hiresight.plans.loads import load_audit as audit
    from hiresight.plans.store import read_written, write_table
    t = Tables(spark, source_dir)
    rows = audit(t.job_cards, _dims(t), t.postings.count())
    path = f"{_target(spark, target_dir, 'load-audit')}/load_audit"
    write_table(rows, path, ["load_date"], mode="overwrite")
    return read_written(spark, path, rows)


def rejection_summary(spark, source_dir):
    """Per load date and reason, deduplicated daily cards the table would reject."""
    from hiresight.plans.loads import rejection_summary as summary
    t = Tables(spark, source_dir)
    return summary(t.job_cards, _dims(t))


# ------------------------------------------------------------ page extraction

def search_plan(spark, source_dir):
    """Every site crossed with every position, backfill and daily, with its URL."""
    from hiresight.operators.searches import search_plan as plan
    t = Tables(spark, source_dir)
    return plan(t.sites, t.search_terms)


def page_scan(spark, source_dir):
    """The latest usable fetch of every stored URL, with its page kind."""
    from hiresight.operators.pages import page_scan as scan
    return scan(Tables(spark, source_dir).crawl_pages)


def page_plan(spark, source_dir):
    """Every search's result-page URLs from its probe page's page count."""
    from hiresight.operators.pages import page_plan as expand, page_scan as scan
    from hiresight.operators.searches import search_plan as plan
    t = Tables(spark, source_dir)
    return expand(plan(t.sites, t.search_terms), scan(t.crawl_pages)).select(
        "country", "position", "daily", "page_offset", "last_page", "url")


def extract_cards(spark, source_dir):
    """Job cards of every stored result page."""
    from hiresight.operators.pages import extract_cards as cards, page_scan as scan
    return cards(scan(Tables(spark, source_dir).crawl_pages))


def extract_descriptions(spark, source_dir):
    """Description text of every stored detail page."""
    from hiresight.operators.pages import extract_descriptions as descriptions, page_scan as scan
    return descriptions(scan(Tables(spark, source_dir).crawl_pages))


def _assembled(t: Tables, daily=None, day=None):
    """Cards of all searches, or of the daily or backfill ones alone, and of one day if given."""
    from hiresight.operators.pages import assemble_postings as assemble
    from hiresight.operators.searches import search_plan as plan
    searches = plan(t.sites, t.search_terms)
    if daily is not None:
        searches = searches.where(F.col("daily") == F.lit(daily))
    return assemble(t.crawl_pages, searches, day)


def assemble_postings(spark, source_dir):
    """Extracted cards labelled with search and description; incomplete cards dropped."""
    return _assembled(Tables(spark, source_dir))


def refetch_list(spark, source_dir):
    """Announced result pages and linked adverts that are missing, failed or without content."""
    from hiresight.operators.pages import refetch_list as wanted
    from hiresight.operators.searches import search_plan as plan
    t = Tables(spark, source_dir)
    return wanted(t.crawl_pages, plan(t.sites, t.search_terms))


def board_load(spark, source_dir, target_dir=None):
    """Load the postings of several job boards, each read by its own row of ``boards``."""
    from hiresight.operators.boards import board_postings
    from hiresight.plans.backfill import load_boards
    t = Tables(spark, source_dir)
    root = _target(spark, target_dir, "board-load")
    rows = board_postings(t.board_pages, t.boards, t.sites, t.search_terms)
    return load_boards(rows, _dims(t), _new_store(spark, root), f"{root}/posting_boards")


def page_health(spark, source_dir):
    """Stored pages and empty pages per fetch day and page kind."""
    from hiresight.operators.pages import page_health as health
    return health(Tables(spark, source_dir).crawl_pages)


def backfill(spark, source_dir, target_dir=None):
    """Load every stored backfill search's cards into a new posting table."""
    from hiresight.plans.backfill import backfill_pages
    t = Tables(spark, source_dir)
    store = _new_store(spark, _target(spark, target_dir, "backfill"))
    return backfill_pages(_assembled(t, daily=False), _dims(t), store)


def _daily_page_run(t: Tables, store, root, load_date):
    from hiresight.plans.loads import LoadTables
    from hiresight.plans.backfill import daily_page_load
    return daily_page_load(t.spark, _assembled(t, daily=True, day=load_date), _dims(t), store,
                           LoadTables.under(root), load_date)


def daily_load(spark, source_dir, load_date=None, target_dir=None):
    """Load one day's daily-search pages into the posting table; the appended rows."""
    from hiresight.plans.loads import DEFAULT_LOAD_DATE
    t = Tables(spark, source_dir)
    root = _target(spark, target_dir, "daily-load")
    store = t.posting_store(root).create_if_absent()
    return _daily_page_run(t, store, root, load_date or DEFAULT_LOAD_DATE).appended


def load_and_report(spark, source_dir, load_date=None, target_dir=None):
    """Load one day's pages, bring the reports in line with the loaded table, and show per
    selection the rows loaded and the posting counts without and with them.

    Where the reports exist, only selections are read that the load has rows in, or had
    before it was run again.
    """
    from hiresight.plans.loads import DEFAULT_LOAD_DATE, counts_around_load, daily_load_id
    from hiresight.session import materialize
    t = Tables(spark, source_dir)
    day = load_date or DEFAULT_LOAD_DATE
    root = _target(spark, target_dir, "load-and-report")
    store = t.posting_store(root).create_if_absent()
    before = materialize(counts_around_load(store, daily_load_id(day), t.sites, t.search_terms))
    _daily_page_run(t, store, root, day)
    counts = materialize(counts_around_load(store, daily_load_id(day), t.sites, t.search_terms))
    written = _refresh_all_reports(t, store.read(), f"{root}/reports", before.select(*SEL).union(counts.select(*SEL)))
    return (written["posting_count"].join(counts, SEL, "left")
            .select(*SEL, F.coalesce("load_rows", F.lit(0)).cast("bigint").alias("rows_loaded"),
                    F.coalesce("without_load", "n").alias("postings_before"), F.col("n").alias("postings_after")))


def withdraw_load(spark, source_dir, load_date=None, target_dir=None):
    """Take one day's load out of the posting table, bring the reports in line with what
    remains, and show per selection the rows removed and the posting counts around that.

    A table that is new first gets the daily loads of the whole card feed, one for each day.
    """
    from hiresight.plans.loads import DEFAULT_LOAD_DATE, counts_around_load, daily_load_id
    from hiresight.session import materialize
    t = Tables(spark, source_dir)
    load_id = daily_load_id(load_date or DEFAULT_LOAD_DATE)
    root = _target(spark, target_dir, "withdraw-load")
    store = t.posting_store(root)
    if not store.exists():
        store.create_if_absent()
        loaded = daily_load_stream(spark, source_dir, f"{root}/stream")
        store.append_loads(loaded.withColumn("id", F.col("id") + store.max_id())
                           .withColumn("load_id", F.concat(F.lit("daily-"), F.col("date_posted").cast("string"))))
    counts = materialize(counts_around_load(store, load_id, t.sites, t.search_terms))
    store.withdraw_load(load_id)
    written = _refresh_all_reports(t, store.read(), f"{root}/reports", counts.select(*SEL))
    return (written["posting_count"].join(counts, SEL, "left")
            .select(*SEL, F.coalesce("load_rows", F.lit(0)).cast("bigint").alias("rows_removed"),
                    F.coalesce("with_load", "n").alias("postings_before"), F.col("n").alias("postings_after")))


# ------------------------------------------------------------ description text

def description_terms(spark, source_dir, position=POSITION, country=COUNTRY):
    """The 200 most frequent description terms of one selection, with weights."""
    from hiresight.operators.text_reports import description_terms as terms
    return terms(_one(spark, source_dir, position, country), [])


def description_terms_all(spark, source_dir):
    """The 200 most frequent description terms of every selection."""
    from hiresight.operators.text_reports import description_terms as terms
    return terms(_every(spark, source_dir), SEL)


def description_phrases(spark, source_dir, position=POSITION, country=COUNTRY, threshold=30.0):
    """Two-word description phrases of one selection scored by log-likelihood ratio."""
    from hiresight.operators.text_reports import description_phrases as phrases
    return phrases(_one(spark, source_dir, position, country), [], threshold=threshold)


def description_phrases_all(spark, source_dir, threshold=30.0):
    """Scored two-word description phrases of every selection."""
    from hiresight.operators.text_reports import description_phrases as phrases
    return phrases(_every(spark, source_dir), SEL, threshold=threshold)


# ------------------------------------------------- clusters and approximations

def posting_clusters(spark, source_dir):
    """Repost clusters over all postings: cluster id (smallest id) and size per row."""
    from hiresight.operators.clusters import posting_clusters as clusters
    return clusters(Tables(spark, source_dir).postings)


def cluster_summary(spark, source_dir):
    """Repost clusters per position and country."""
    from hiresight.operators.clusters import cluster_summary as summary, posting_clusters as clusters
    postings = Tables(spark, source_dir).postings
    return summary(postings, clusters(postings))


def approx_distinct_companies(spark, source_dir):
    """Estimated distinct companies of every selection."""
    from hiresight.operators.approx import approx_distinct_companies as estimate
    return estimate(_every(spark, source_dir), _grid(spark, source_dir))


def approx_top_companies(spark, source_dir):
    """Approximate top ten companies of every selection with bounded count error."""
    from hiresight.operators.approx import approx_top_companies as estimate
    return estimate(_every(spark, source_dir))


# ------------------------------------------------------------- market reports

def market_summary(spark, source_dir, position=POSITION, country=COUNTRY,
                   start=reports.COLLECTION_START, as_of=reports.DEFAULT_AS_OF):
    """The full market report of one selection as one row of nested columns."""
    from hiresight.plans.market import nest, report_tables
    from hiresight.operators.selection import DEDUP_KEYS, first_keys, select_all_countries as pick_all
    from hiresight.schemas import ALL_COUNTRIES
    from hiresight.session import materialize
    t = Tables(spark, source_dir)
    picked = (pick_all(t.postings, position) if country == ALL_COUNTRIES
              else _select(t.postings, position, country))
    group = ["position"] if country == ALL_COUNTRIES else SEL
    kept = materialize(first_keys(picked, group, DEDUP_KEYS))
    rows = picked.join(kept, [*group, "id"], "left_semi").withColumn("country", F.lit(country))
    grid = spark.createDataFrame([(position, country)], "position string, country string")
    tables = report_tables(rows, grid, t.salaries, start, as_of, phrases=False)
    return nest(tables)


def _report_tables(t: Tables, postings: DataFrame, grid: DataFrame, start=reports.COLLECTION_START,
                   as_of=reports.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The report tables of the selections in ``grid``, from ``postings``."""
    from hiresight.plans.market import report_tables
    from hiresight.operators.selection import selection_keys
    from hiresight.session import materialize
    kept = selection_keys(postings, t.sites, t.search_terms).join(grid.select(*SEL), SEL, "left_semi")
    rows = all_selections(postings, t.sites, t.search_terms, kept=materialize(kept))
    return report_tables(rows, grid, t.salaries, start, as_of)


def _refresh_all_reports(t: Tables, postings: DataFrame, target: str, changed: DataFrame) -> dict[str, DataFrame]:
    """Bring the report tables under ``target`` in line with ``postings``, of which only the
    ``changed`` selections differ; the tables read back, by name. Absent ones are written whole."""
    from hiresight.functions.dims import collect_bounded
    from hiresight.plans.market import REPORTS, read_reports, refresh_reports, reports_complete, write_reports
    grid = _grid(t.spark, t.folder)
    if not reports_complete(t.spark, REPORTS, target):
        return read_reports(t.spark, write_reports(_report_tables(t, postings, grid), target))
    # at most one row for each selection
    picked = [tuple(r) for r in collect_bounded(changed.distinct())]
    if picked:
        chosen = t.spark.createDataFrame(picked, "position string, country string")
        affected = postings.where(F.col("position").isin(sorted({position for position, _ in picked})))
        tables = _report_tables(t, affected, grid.join(chosen, SEL, "left_semi"))
        refresh_reports(t.spark, tables, chosen, target)
    return read_reports(t.spark, {name: f"{target}/{name}" for name in REPORTS})


def market_report_all(spark, source_dir, target_dir=None, start=reports.COLLECTION_START,
                      as_of=reports.DEFAULT_AS_OF):
    """Write the report tables of all 154 selections; one nested row per selection."""
    from hiresight.plans.market import nest, read_reports, write_reports
    t = Tables(spark, source_dir)
    tables = _report_tables(t, t.postings, _grid(spark, source_dir), start, as_of)
    return nest(read_reports(spark, write_reports(tables, _target(spark, target_dir, "market-reports"))))


# ------------------------------------------------------------------ streaming

def extract_cards_stream(spark, source_dir, target_dir=None):
    """Extract cards from result pages as they land; the card table so far."""
    from hiresight.streaming.cards import run_card_extraction
    root = _target(spark, target_dir, "card-stream")
    return run_card_extraction(spark, Tables(spark, source_dir).path("crawl_pages"),
                               f"{root}/cards", f"{root}/checkpoint")


def page_load_stream(spark, source_dir, target_dir=None):
    """Load daily postings straight from pages as they land; the posting table so far."""
    from hiresight.streaming.pages import run_page_load
    t = Tables(spark, source_dir)
    return run_page_load(spark, t.path("crawl_pages"), _dims(t), _target(spark, target_dir, "page-stream")).postings()


def daily_load_stream(spark, source_dir, target_dir=None):
    """Run the daily load incrementally over the card feed; the posting table so far."""
    from hiresight.streaming.daily import run_daily_stream, stream_postings
    t = Tables(spark, source_dir)
    tables = run_daily_stream(spark, t.path("job_cards"), _dims(t),
                              _target(spark, target_dir, "daily-stream"))
    return stream_postings(spark, tables)


def skill_counts_stream(spark, source_dir, target_dir=None):
    """Running technical-skill counts per load date and position over the card feed."""
    from hiresight.streaming.daily import run_daily_stream, stream_skill_counts
    t = Tables(spark, source_dir)
    tables = run_daily_stream(spark, t.path("job_cards"), _dims(t),
                              _target(spark, target_dir, "skill-stream"))
    return stream_skill_counts(spark, tables)


def cards_per_hour_stream(spark, source_dir, target_dir=None):
    """Distinct cards fetched per country and UTC hour over the card feed."""
    from hiresight.streaming.hourly import run_hourly_counts
    t = Tables(spark, source_dir)
    return run_hourly_counts(spark, t.path("job_cards"), t.sites,
                             _target(spark, target_dir, "hourly-stream"))
