"""Declared schemas of the tables the package reads and writes."""

from pyspark.sql import types as T

#: The typed posting record, bound by name on every read.
POSTING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("position", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("job_location", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("job_description", T.StringType()),
    T.StructField("job_url", T.StringType()),
    T.StructField("date_posted", T.DateType()),
    T.StructField("technical_skills", T.ArrayType(T.StringType())),
    T.StructField("soft_skills", T.ArrayType(T.StringType())),
])

POSTING_COLUMNS = [f.name for f in POSTING_SCHEMA.fields]

#: Raw job cards as extracted from result pages, descriptions attached.
JOB_CARD_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("card_ord", T.IntegerType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("job_location", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("posted_text", T.StringType()),
    T.StructField("job_description", T.StringType()),
    T.StructField("job_url", T.StringType()),
])

#: Stored fetches of job-board pages.
CRAWL_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

#: The label of the selection that spans every country.
ALL_COUNTRIES = "All Countries"
