"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept, and its result is written
to the session's shared folder before the next one reads it, so a lost executor never
sends the run back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.llm.jobs import DOMAINS
from hiresight.llm.mixing import mix_sources
from hiresight.llm.near_duplicates import near_duplicate_groups
from hiresight.llm.packing import pack_documents
from hiresight.llm.quality_rules import apply_quality_rules
from hiresight.llm.repeated_passages import remove_repeated_passages
from hiresight.llm.storage import stored
from hiresight.session import ship_package
from hiresight.sources.tables import table_path

#: The web crawl gives way to all other sources where it exceeds its weight; these stay
#: whole, and no document is taken twice.
WEIGHTS = {("crawl",): 0.3, ("general",): 0.7}


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the text of another column, and its length."""
    return docs.withColumns({"text": F.col(text), "n_chars": F.char_length(text).cast("long")})


def _one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with the least row of each repeated ``doc_id``; rows with a null one stay."""
    named = docs.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    rest = F.struct(*[c for c in docs.columns if c != "doc_id"])
    least = named.groupBy("doc_id").agg(F.min(rest).alias("_row")).select("doc_id", "_row.*").select(*docs.columns)
    return stored(least.unionByName(docs.where("doc_id is null")), "distinct-ids")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and failed lines from the others."""
    judged = apply_quality_rules(docs).where("kept")
    return _with_text(judged, "clean_text").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and those without an id."""
    docs = _one_row_per_id(docs)
    groups = near_duplicate_groups(docs, n=5, percent=80)
    first = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return first.unionByName(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of nothing else go."""
    docs = _one_row_per_id(docs)
    left = remove_repeated_passages(docs).where("n_removed > 0").select("doc_id", "kept_text")
    cut = docs.join(left, "doc_id", "left").where("kept_text is null or kept_text != ''")
    return _with_text(cut.withColumn("kept_text", F.coalesce("kept_text", "text")), "kept_text").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop crawled documents beyond the weight of the crawl."""
    return mix_sources(docs, DOMAINS, WEIGHTS, keep="general", epochs=1).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    ship_package(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
