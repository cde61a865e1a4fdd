"""Re-tag the posting table with the current lexicon.

Only the two tag columns change; the table is written to a new location
(a table cannot be overwritten while it is being read), replaces whatever was
there, and is read back.
Tagging is a pure function of position and description, so re-tagging the
output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiresight.functions.skills import Lexicon, with_fresh_tags
from hiresight.plans.store import PostingStore
from hiresight.schemas import POSTING_COLUMNS


def retag_table(spark: SparkSession, postings: DataFrame, search_terms: DataFrame,
                lexicon: Lexicon, target_path: str, load_id: str = "retag") -> DataFrame:
    """Write ``postings`` with fresh tags to the table at ``target_path``; return them."""
    store = PostingStore(spark, target_path)
    store.replace_all(with_fresh_tags(postings, search_terms, lexicon).select(*POSTING_COLUMNS),
                      load_id)
    return store.read()
