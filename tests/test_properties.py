"""Properties: codecs round-trip, dedup is idempotent, results do not depend on
partitioning. Each property runs its generated examples as one Spark job."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiresight.functions.dates import format_day_first, parse_day_first
from hiresight.functions.listtext import decode_list, encode_list
from hiresight.operators import reports
from hiresight.operators.selection import DEDUP_KEYS, dedup_first

ITEM = st.text(alphabet=st.characters(blacklist_characters="'\",", blacklist_categories=("Cs",)),
               max_size=12)
LISTS = st.lists(st.one_of(st.none(), st.lists(ITEM, max_size=6)), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(LISTS, st.sampled_from(["list", "brace"]))
def test_list_text_round_trip(spark, arrays, form):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, a array<string>")
    back = df.select("i", decode_list(encode_list(F.col("a"), form)).alias("b")).collect()
    assert {r["i"]: r["b"] for r in back} == dict(enumerate(arrays))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)),
                min_size=1, max_size=40))
def test_day_first_round_trip(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    back = [r[0] for r in df.select(parse_day_first(format_day_first(F.col("d")))).collect()]
    assert back == dates


ROW = st.tuples(st.sampled_from(["P", "Q"]), st.sampled_from(["X", "Y"]),
                st.sampled_from(["t1", "t2"]), st.sampled_from(["l1", ""]),
                st.sampled_from(["c1", "c2", "C1"]), st.sampled_from(["d", "d "]),
                st.sampled_from(["u1", "u2"]))


@settings(max_examples=6, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=60), st.integers(min_value=1, max_value=7))
def test_dedup_idempotent_and_partition_free(spark, rows, parts):
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, position string, country string, job_title string, "
                                     "job_location string, company string, job_description string, "
                                     "job_url string")
    once = dedup_first(df, ["position", "country"], DEDUP_KEYS)
    twice = dedup_first(once, ["position", "country"], DEDUP_KEYS)
    spread = dedup_first(df.repartition(parts), ["position", "country"], DEDUP_KEYS)
    cols = df.columns
    a, b, c = (Counter(tuple(r[k] for k in cols) for r in x.collect()) for x in (once, twice, spread))
    assert a == b == c
    expected = {}
    for row in data:
        key = (row[1], row[2], *row[3:])
        expected.setdefault(key, row)
    assert a == Counter(expected.values())
    top = reports.top_values(once, ["position", "country"], "company")
    top_spread = reports.top_values(spread.repartition(parts), ["position", "country"], "company")
    assert Counter(tuple(r) for r in top.collect()) == Counter(tuple(r) for r in top_spread.collect())
