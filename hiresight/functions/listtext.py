"""Lossless text forms of skill lists used by the older text-only stores.

Two forms exist:

* list form  ``['a', 'b']``  items in single quotes, separated by ``', '``;
* brace form ``{"a","b"}``   items in double quotes, separated by ``','``.

Empty lists are ``[]`` and ``{}``. Items are written as stored, spaces kept and
nothing escaped, so any item free of quotes and commas survives a round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIST_SHAPE = r"^\[('[^']*'(, '[^']*')*)?\]\z"
_BRACE_SHAPE = r'^\{("[^"]*"(,"[^"]*")*)?\}\z'


def encode_list(arr: Column, form: str = "list") -> Column:
    """Array of strings to list text; a null array stays null."""
    if form == "list":
        quoted = F.transform(arr, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
        body = F.array_join(quoted, ", ")
        return F.when(arr.isNotNull(), F.concat(F.lit("["), body, F.lit("]")))
    if form == "brace":
        quoted = F.transform(arr, lambda x: F.concat(F.lit('"'), x, F.lit('"')))
        body = F.array_join(quoted, ",")
        return F.when(arr.isNotNull(), F.concat(F.lit("{"), body, F.lit("}")))
    raise ValueError(f"unknown list form {form!r}")


def decode_list(text: Column, min_length: int = 0) -> Column:
    """List text in either form to an array; anything malformed gives null.

    ``min_length`` drops items shorter than it (3 reproduces old reports in
    which two-character terms vanished).
    """
    inner = F.substring(text, 2, F.greatest(F.length(text) - 2, F.lit(0)))
    # strip the outer quote of the first and last item, then split on the separator
    items_inner = F.substring(inner, 2, F.greatest(F.length(inner) - 2, F.lit(0)))
    as_list = F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.split(items_inner, "', '", -1))
    as_brace = F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.split(items_inner, '","', -1))
    decoded = (F.when(text.rlike(_LIST_SHAPE), as_list)
               .when(text.rlike(_BRACE_SHAPE), as_brace))
    if min_length > 0:
        decoded = F.filter(decoded, lambda x: F.length(x) >= F.lit(min_length))
    return decoded
