"""Tokens of description text for term counts and phrase scores.

A description is lower-cased per character, then tokens are maximal runs that
start with a Unicode letter, digit or underscore and continue with letters,
digits, underscores or apostrophes. One trailing "'s" is stripped and tokens
made only of digits are dropped. Everything is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiresight.functions.skills import fold_case

TOKEN_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"

#: Default stop words of the description reports.
DEFAULT_STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "in", "is", "of",
    "on", "or", "our", "the", "to", "we", "will", "with", "you", "your",
)


def tokens(text: Column) -> Column:
    """Array of the description's tokens in order."""
    raw = F.regexp_extract_all(fold_case(text), F.lit(TOKEN_PATTERN), 0)
    stripped = F.transform(raw, lambda t: F.regexp_replace(t, "'s$", ""))
    return F.filter(stripped, lambda t: ~t.rlike(r"^\p{N}+$"))
