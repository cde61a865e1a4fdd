"""URL expressions that tolerate raw spaces in query strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)"


def url_origin(url: Column) -> Column:
    """``scheme://host`` of an absolute URL."""
    return F.substring_index(url, "/", 3)


def url_path(url: Column) -> Column:
    """The path of an absolute URL, without query or fragment."""
    return F.regexp_extract(url, _PATH, 1)


def url_host(url: Column) -> Column:
    """The host of an absolute URL."""
    return F.regexp_extract(url, _HOST, 1)


def page_offset(url: Column) -> Column:
    """The result-page offset in ``&start=N``; 0 when absent."""
    raw = F.regexp_extract(url, r"&start=([0-9]+)", 1)
    return F.when(raw == "", F.lit(0)).otherwise(raw.cast("int"))


def strip_page_offset(url: Column) -> Column:
    """The search URL of a result page: every ``&start=N`` removed."""
    return F.regexp_replace(url, r"&start=[0-9]+", "")
