"""Hand-written cases for the column expressions."""

import datetime as dt

from pyspark.sql import functions as F

from hiresight.functions.dates import age_days, parse_day_first, utc_date
from hiresight.functions.listtext import decode_list, encode_list
from hiresight.functions.skills import Lexicon, match_terms, fold_case
from hiresight.functions.text import tokens


def _values(spark, data, ddl, expr):
    df = spark.createDataFrame([(d,) for d in data], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_age_text(spark):
    texts = ["5 hours ago", "active 2 days ago 1", "30+ days ago", "Just posted", "٣ أيام",
             "000005 days", "1" * 40, "il y a 6 jours", None, "vor 12 Tagen"]
    got = _values(spark, texts, "t string", age_days(F.col("t")))
    assert got == [5, 21, 30, 0, 3, 5, 30, 6, None, 12]


def test_utc_day_ignores_session_zone(spark):
    ts = dt.datetime(2022, 7, 10, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(utc_date(F.col("ts"))).first()[0] == dt.date(2022, 7, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_day_first_dates(spark):
    texts = ["25/05/2022", "3/7/2022", "07/25/2022", "2022-06-01", "junk", "", None,
             "31/02/2022", "29/02/2024", "1/1/22"]
    got = _values(spark, texts, "t string", parse_day_first(F.col("t")))
    assert got == [dt.date(2022, 5, 25), dt.date(2022, 7, 3), None, None, None, None, None,
                   None, dt.date(2024, 2, 29), None]


def test_list_text_round_trip(spark):
    arrays = [["Python", " R ", "C#"], [], None, ["Java "]]
    df = spark.createDataFrame([(a,) for a in arrays], "a array<string>")
    for form, expected in [("list", ["['Python', ' R ', 'C#']", "[]", None, "['Java ']"]),
                           ("brace", ['{"Python"," R ","C#"}', "{}", None, '{"Java "}'])]:
        encoded = df.select(encode_list(F.col("a"), form).alias("t"))
        assert [r[0] for r in encoded.collect()] == expected
        decoded = encoded.select(decode_list(F.col("t")))
        assert [r[0] for r in decoded.collect()] == arrays
    short = df.select(decode_list(encode_list(F.col("a")), min_length=3)).collect()
    assert short[0][0] == ["Python", " R "]
    odd = _values(spark, ["['a', 'b'", "{a}", "plain", "['x']"], "t string", decode_list(F.col("t")))
    assert odd == [None, None, None, ["x"]]


def test_tokens(spark):
    text = "Python's data 2024 tools, O'Neil's  ÉQUIPE_1 and 3rd; ٣٤ İstanbul"
    got = _values(spark, [text], "t string", tokens(F.col("t")))[0]
    assert got == ["python", "data", "tools", "o'neil", "équipe_1", "and", "3rd", "istanbul"]


def test_substring_tagging_keeps_padding(spark):
    terms = ["SQL", "Excel", " R ", "C#", "Java "]
    texts = ["NoSQL and excellent", "R, and R.", "Use C# or Java daily", "JAVA ", ""]
    got = _values(spark, texts, "t string", match_terms(fold_case(F.col("t")), terms))
    assert got == [["SQL", "Excel"], [], ["C#", "Java "], ["Java "], []]


def test_lexicon_copies_and_order(spark):
    rows = [("technical", "tech", "SQL", 1), ("technical", "tech", "Python", 0),
            ("technical", "tech", "SQL", 1), ("soft", "all", "Teamwork", 0)]
    lex = Lexicon.from_table(spark.createDataFrame(rows, "kind string, family string, term string, term_ord int"))
    assert lex.technical == {"tech": ["Python", "SQL"]}
    assert lex.soft == ["Teamwork"]
