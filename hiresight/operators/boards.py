"""Cards and descriptions from the raw pages of several job boards.

How a board is read is a row of configuration: the URL of its searches, with a place for
site and position, and a selector for each part of a card. Pages come undecoded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.functions import html
from hiresight.functions.dates import utc_date
from hiresight.functions.dims import collect_bounded
from hiresight.functions.urls import url_origin
from hiresight.operators.pages import REQUIRED_OF_CARDS, latest_fetches
from hiresight.session import materialize, ship_package

SELECTORS = ["cards", "title", "link", "company", "location", "age", "description"]
CARDS = ("board string, url string, country string, position string, fetch_date date, card_ord int, job_title string, "
         "href string, company string, job_location string, posted_raw string")


def board_searches(boards: DataFrame, sites: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Every board's searches: board, country, position and search_url. All three inputs
    are bounded configuration."""
    rows = [(b["board"], s["country"], p["position"],
             b["search_url"].replace("{site}", s["site_code"]).replace("{position}", p["position"].lower()))
            for b in collect_bounded(boards) for s in collect_bounded(sites) for p in collect_bounded(search_terms)]
    return boards.sparkSession.createDataFrame(rows, "board string, country string, position string, search_url string")


def result_pages(pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Pages whose URL is a search's or continues it after '&', with country and position."""
    parts = F.size(F.split("search_url", "&"))
    # one number for each form of search URL
    lengths = sorted(r[0] for r in collect_bounded(searches.select(parts).distinct()))
    starts = F.array_distinct(F.array(*[F.substring_index("url", "&", n) for n in lengths]))
    return pages.withColumn("search_url", F.explode(starts)).join(searches, ["board", "search_url"]).drop("search_url")


def board_postings(pages: DataFrame, boards: DataFrame, sites: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Complete cards of all boards' result pages with their descriptions; a card on two
    pages gives two rows. ``pages`` has board, url, body (binary), page_id and fetched_at."""
    ship_package(pages.sparkSession)
    markup = {b["board"]: html.BoardMarkup(**{name: b[name] for name in SELECTORS}) for b in collect_bounded(boards)}

    def read_cards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in CARDS.split(", ")]
        types = [pa.string()] * 4 + [pa.date32(), pa.int32()] + [pa.string()] * 5
        for batch in batches:
            rows = [(*page, ordinal, *card)
                    for *page, body in zip(*[c.to_pylist() for c in batch.columns], strict=True)
                    for ordinal, card in enumerate(html.read_cards(html.decode_page(body), markup[page[0]]))]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def read_descriptions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([html.read_description(html.decode_page(body), markup[board]) for board, body in zip(
                batch["board"].to_pylist(), batch["body"].to_pylist(), strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([batch["board"], batch["url"], texts],
                                             ["board", "job_url", "text"]).filter(texts.is_valid())

    known = pages.where(F.col("board").isin(list(markup)) & (F.octet_length("body") > 0))
    results = result_pages(latest_fetches(known), board_searches(boards, sites, search_terms))
    cards = (results.select("board", "url", "country", "position", utc_date(F.col("fetched_at")).alias("fetch_date"), "body")
             .mapInArrow(read_cards, CARDS)
             .withColumn("job_url", F.concat(url_origin(F.col("url")), F.col("href")))
             .withColumn("posted_text", F.replace(F.col("posted_raw"), F.lit("Posted"), F.lit("")))
             .drop("href", "posted_raw"))
    cards = materialize(cards.dropna(subset=REQUIRED_OF_CARDS))
    linked = known.join(cards.select("board", F.col("job_url").alias("url")).distinct(), ["board", "url"], "left_semi")
    texts = (latest_fetches(linked).select("board", "url", "body")
             .mapInArrow(read_descriptions, "board string, job_url string, text string")
             .select("board", "job_url", F.translate("text", "\n", " ").alias("job_description")))
    return cards.join(texts, ["board", "job_url"])
