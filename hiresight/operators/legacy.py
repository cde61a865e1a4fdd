"""The legacy text form of the posting table, and the history that unites both.

Export writes day-first date text and list text; import reads strict
day-first dates (anything else is null) and list text in either form without
loss. Both are single projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.functions.dates import format_day_first, parse_day_first
from hiresight.functions.listtext import decode_list, encode_list
from hiresight.schemas import POSTING_COLUMNS

_TEXT = ["id", "position", "country", "job_title", "job_location", "company",
         "job_description", "job_url"]


def legacy_export(postings: DataFrame, form: str = "list") -> DataFrame:
    """Typed postings to the legacy text form ('list' or 'brace' skill lists)."""
    return postings.select(
        *_TEXT,
        format_day_first(F.col("date_posted")).alias("date_posted"),
        encode_list(F.col("technical_skills"), form).alias("technical_skills"),
        encode_list(F.col("soft_skills"), form).alias("soft_skills"))


def legacy_import(legacy: DataFrame, min_length: int = 0) -> DataFrame:
    """Legacy text rows to typed postings."""
    return legacy.select(
        *_TEXT,
        parse_day_first(F.col("date_posted")).alias("date_posted"),
        decode_list(F.col("technical_skills"), min_length).alias("technical_skills"),
        decode_list(F.col("soft_skills"), min_length).alias("soft_skills"))


def posting_history(postings: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every stored and every decoded legacy row, with its source; repeats kept."""
    store = postings.select(*POSTING_COLUMNS, F.lit("store").alias("source"))
    old = legacy_import(legacy).select(*POSTING_COLUMNS, F.lit("legacy").alias("source"))
    return store.unionByName(old)
