"""Date expressions: UTC calendar days, relative age text, day-first text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Arabic-Indic digits U+0660..U+0669, which count as 0..9 in age text.
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"

#: Ages are capped at this many days.
MAX_AGE_DAYS = 30


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def from_day(ts: Column, day: dt.date) -> Column:
    """Whether a timestamp lies on the UTC ``day`` or later, as a bound that scans can use."""
    return ts >= F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def age_days(text: Column) -> Column:
    """Days encoded in a card's age text.

    Every digit is kept and joined in order (units are ignored, so '5 hours ago'
    is 5 and 'active 2 days ago 1' is 21); no digit means 0; the result is capped
    at 30 however long the digit string. Null text gives null.
    """
    digits = F.regexp_replace(F.translate(text, ARABIC_INDIC_DIGITS, "0123456789"), "[^0-9]", "")
    significant = F.regexp_replace(digits, "^0+", "")
    return (F.when(text.isNull(), F.lit(None).cast("int"))
            .when(significant == "", F.lit(0))
            .when(F.length(significant) > 2, F.lit(MAX_AGE_DAYS))
            .otherwise(F.least(significant.cast("int"), F.lit(MAX_AGE_DAYS))))


def resolve_posted(text: Column, ref_date: Column) -> Column:
    """The posting date: ``ref_date`` minus the age in the text."""
    return F.date_sub(ref_date, age_days(text))


def parse_day_first(text: Column) -> Column:
    """Strict day-first text ``d/m/yyyy`` to a date; anything else is null.

    Day and month take one or two digits, the year four, and the date must exist.
    """
    shape_ok = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(shape_ok, F.try_to_date(text, "d/M/yyyy"))


def format_day_first(d: Column) -> Column:
    """A date as zero-padded ``dd/mm/yyyy`` text; null stays null."""
    return F.date_format(d, "dd/MM/yyyy")
