"""Bring small, fixed configuration tables to the driver with a checked size.

Sites, search terms and the skill lexicon are configuration: a few dozen rows
that do not grow with the postings. Jobs turn them into literal expressions
(maps, arrays of ``when`` tests) so that no join or shuffle is needed. The row
count is always checked first, so a table that has grown by mistake fails
loudly instead of being pulled whole onto the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

#: Upper bound on rows of a configuration table collected to the driver.
MAX_DIMENSION_ROWS = 10_000


def collect_bounded(df: DataFrame, max_rows: int = MAX_DIMENSION_ROWS) -> list[Row]:
    """Collect ``df`` only if it holds at most ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"configuration table exceeds {max_rows} rows")
    return rows


def literal_map(pairs: list[tuple]) -> F.Column:
    """A literal map column from (key, value) pairs; the first value per key wins."""
    seen: dict = {}
    for key, value in pairs:
        if key is not None and key not in seen:
            seen[key] = value
    if not seen:
        return F.create_map().cast("map<string,string>")
    args = []
    for key, value in seen.items():
        args += [F.lit(key), F.lit(value)]
    return F.create_map(*args)
