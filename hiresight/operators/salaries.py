"""Stored salary figures per position and country.

Exact, case-sensitive match on both keys. Where several rows match, the
smallest salary text and then the smallest URL win, nulls last. 'All
Countries' has no figure and shows two empty strings; a missing figure is null.
"""

from __future__ import annotations

import datetime as dt
import re
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.schemas import ALL_COUNTRIES


#: Currency marks of salary texts; one that contains another stands before it.
CURRENCIES = {"C$": "CAD", "A$": "AUD", "$": "USD", "£": "GBP", "€": "EUR", "₹": "INR", "AED": "AED", "EGP": "EGP"}
#: How often a period's amount is paid in a year.
PERIODS = {"per year": 1, "pro Jahr": 1, "par an": 1, "per jaar": 1, "per month": 12}
#: Digits in one piece, or in groups of three after a comma, a full stop or one space of any kind.
AMOUNT = r"[0-9]{1,3}(?:[,.\s][0-9]{3})+|[0-9]+"


def _best(salaries: DataFrame, by: list[str]) -> DataFrame:
    order = F.struct(F.col("salary").isNull().alias("a"), F.col("salary").alias("b"),
                     F.col("url").isNull().alias("c"), F.col("url").alias("d"))
    best = salaries.groupBy(*by).agg(F.min(order).alias("best"))
    return best.select(*by, F.col("best.b").alias("salary"), F.col("best.d").alias("url"))


def salary_lookup(spark: SparkSession, salaries: DataFrame, position: str,
                  country: str) -> DataFrame:
    """Exactly one row: the stored salary and its source URL."""
    if country == ALL_COUNTRIES:
        return spark.createDataFrame([("", "")], "salary string, url string")
    rows = salaries.where((F.col("position") == F.lit(position)) &
                          (F.col("country") == F.lit(country)))
    return _best(rows, [])


def salary_lookup_all(grid: DataFrame, salaries: DataFrame) -> DataFrame:
    """One row per selection of ``grid`` (position, country)."""
    best = _best(salaries, ["position", "country"])
    joined = grid.select("position", "country").join(best, ["position", "country"], "left")
    is_all = F.col("country") == F.lit(ALL_COUNTRIES)
    return joined.select(
        "position", "country",
        F.when(is_all, F.lit("")).otherwise(F.col("salary")).alias("salary"),
        F.when(is_all, F.lit("")).otherwise(F.col("url")).alias("url"))


def parse_salary(text: Column) -> tuple[Column, Column]:
    """The yearly amount and the currency code of a salary text, such as '61.000 € pro Jahr'.

    Both are null unless the text is one amount, one currency mark and one period, in any
    order, and white space.
    """
    parts = [f"(?:{AMOUNT})", f"(?:{'|'.join(map(re.escape, CURRENCIES))})", f"(?:{'|'.join(PERIODS)})"]
    orders = "|".join(r"\s*".join(order) for order in permutations(parts))
    readable = text.rlike(rf"(?U)^\s*(?:{orders})\s*$")

    def found(part: str) -> Column:
        return F.regexp_extract(text, f"(?U){part}", 0)

    def value_of(key: Column, values: dict) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), key)

    amount = F.regexp_replace(found(parts[0]), "[^0-9]", "").try_cast("bigint")
    return (F.when(readable, amount * value_of(found(parts[2]), PERIODS)),
            F.when(readable, value_of(found(parts[1]), CURRENCIES)))


def salary_changes(stored: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """Each stored salary text (position, country, salary) read as a yearly amount, with the
    last figure of the same currency before ``as_of`` and the change since then."""
    value, currency = parse_salary(F.col("salary"))
    last = (history.where((F.col("as_of") < F.lit(as_of)) & (F.col("salary_value") != 0))
            .groupBy("position", "country", "currency").agg(F.max_by("salary_value", "as_of").alias("previous_value")))
    read = stored.select("position", "country", "salary", value.alias("salary_value"), currency.alias("currency"))
    return (read.join(last, ["position", "country", "currency"], "left")
            .select("position", "country", "salary", "salary_value", "currency", "previous_value",
                    (F.col("salary_value") / F.col("previous_value") - 1).alias("change")))


def pay_and_demand(postings_by_day: DataFrame, history: DataFrame) -> DataFrame:
    """Postings per month and currency beside the mean of the figures that held when they were posted.

    ``postings_by_day`` has position, country, date_posted and n, so that the join with
    the figures of each position and country is small however many postings there are.
    """
    figures = (history.where("salary_value is not null").groupBy("position", "country")
               .agg(F.sort_array(F.collect_list(F.struct("as_of", "currency", "salary_value"))).alias("figures")))
    held = F.try_element_at(F.filter("figures", lambda f: f["as_of"] <= F.col("date_posted")), F.lit(-1))
    dated = (postings_by_day.join(figures, ["position", "country"], "left")
             .select("position", "country", F.date_format("date_posted", "yyyy-MM").alias("month"), "n", held.alias("held")))
    total = F.sum(F.col("n") * F.col("held.salary_value"))
    return (dated.groupBy("position", "country", "month", F.coalesce("held.currency", F.lit("")).alias("currency"))
            .agg(F.sum("n").alias("n"), (total / F.sum("n")).alias("mean_salary")))
