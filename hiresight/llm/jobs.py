"""Ready-to-run corpus jobs: each takes ``(spark, source_dir)``, reads whole tables
from there and applies one operator with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.llm.licences import find_licences
from hiresight.llm.main_text import extract_main_text
from hiresight.llm.mixing import mix_sources
from hiresight.llm.near_duplicates import near_duplicate_groups
from hiresight.llm.neighbours import nearest_neighbours
from hiresight.llm.packing import pack_documents
from hiresight.llm.pieces import decode_pieces, encode_pieces
from hiresight.llm.quality_model import held_out, score_quality, train_quality_model
from hiresight.llm.quality_rules import apply_quality_rules
from hiresight.llm.repeated_passages import remove_repeated_passages
from hiresight.llm.token_files import token_file_index
from hiresight.session import ship_package
from hiresight.sources.tables import table_path

#: Sources by domain, and the weights of domains and of languages in them.
DOMAINS = {"src0": "crawl"}
WEIGHTS = {
    ("crawl",): 0.25, ("general",): 0.75,
    ("general", "en"): 0.6, ("general", "de"): 0.15, ("general", "fr"): 0.15, ("general", "es"): 0.1,
}


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(source_dir, table))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(_read(spark, source_dir, "documents"))


def tokenised_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written as token files, and each document's place in them."""
    return token_file_index(_read(spark, source_dir, "documents"))


def piece_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's piece ids, with the end id, and the text they decode to, as digests."""
    encoded = encode_pieces(_read(spark, source_dir, "documents").select("doc_id", "text")).drop("text")
    return decode_pieces(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def licence_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that each document states."""
    return find_licences(_read(spark, source_dir, "documents")).select("doc_id", "licence_sentences", "licences")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document's text and whether the cleaning rules keep it."""
    return apply_quality_rules(_read(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the group of documents whose four-word shingles agree to 85 percent."""
    return near_duplicate_groups(_read(spark, source_dir, "documents"), n=4, percent=85)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses as 50-word passages of earlier documents."""
    return remove_repeated_passages(_read(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_neighbours(_read(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_read(spark, source_dir, "pages"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score, from a model that never saw the held-out documents' labels."""
    docs, labels = _read(spark, source_dir, "documents"), _read(spark, source_dir, "labels")
    model = train_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """As many tokens as the corpus has, mixed to the target weights from up to two epochs."""
    return mix_sources(_read(spark, source_dir, "documents"), DOMAINS, WEIGHTS, budget_share=1.0, epochs=2)
