"""Description terms and phrases, as shown in the dashboard's word cloud.

Each posting's description is tokenised on its own (never concatenated with
another), entirely with built-in expressions. Terms: stop words dropped, a
plural folded into its singular when the selection also holds the singular,
the 200 most frequent kept with weights relative to the first. Phrases: pairs
of adjacent tokens (stop words excluded) scored by Dunning's log-likelihood
ratio against the selection's own pair counts; high scores mark collocations.
Texts are tokenised once: their counts are stored, and all totals come from these.
All selection-wide quantities are aggregates joined back on the selection
keys, so nothing is collected per selection into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiresight.functions.text import DEFAULT_STOP_WORDS, tokens
from hiresight.operators.rankings import round6, top_k
from hiresight.session import materialize

DEFAULT_PHRASE_THRESHOLD = 30.0
#: Exceeded by chance for one term in a thousand.
DEFAULT_TERM_THRESHOLD = 10.83


def _one(rows: DataFrame, by: list[str]):
    """Grouping keys for the selection-wide totals. One selection's rows all
    share a position, so that real column keys the joins (a constant key would
    be folded into a cross join)."""
    if by:
        return rows, by, None
    return rows, ["position"], "position"


def token_pairs(rows: DataFrame, by: list[str]) -> DataFrame:
    """How often each token stands before each other one, stored for all reports that need it.

    The last token of a text stands before null, so the counts of single tokens are sums.
    """
    toks = rows.select(*by, tokens(F.col("job_description")).alias("toks"))
    pairs = F.arrays_zip(F.col("toks").alias("first"), F.slice("toks", 2, F.greatest(F.size("toks"), F.lit(1))).alias("second"))
    return materialize(toks.select(*by, F.inline(pairs)).groupBy(*by, "first", "second")
                       .agg(F.count(F.lit(1)).alias("n")))


def term_counts(pairs: DataFrame, by: list[str], stop=DEFAULT_STOP_WORDS) -> DataFrame:
    """Occurrences per term after stop words and plural folding."""
    counts = (pairs.where(~F.col("first").isin(list(stop))).groupBy(*by, F.col("first").alias("term"))
              .agg(F.sum("n").alias("n")))
    singular = F.expr("substring(term, 1, length(term) - 1)")
    plural = F.col("term").endswith("s") & ~F.col("term").endswith("ss")
    present = counts.select(*by, F.col("term").alias("singular"), F.lit(True).alias("has_singular"))
    mapped = (counts.withColumn("singular", F.when(plural, singular))
              .join(present, [*by, "singular"], "left")
              .select(*by, F.when(F.col("has_singular"), F.col("singular"))
                      .otherwise(F.col("term")).alias("term"), "n"))
    return mapped.groupBy(*by, "term").agg(F.sum("n").cast("bigint").alias("n"))


def description_terms(rows: DataFrame, by: list[str], stop=DEFAULT_STOP_WORDS,
                      k: int = 200, pairs: DataFrame | None = None) -> DataFrame:
    """The k most frequent terms with weight = n / the largest n.

    ``pairs`` may pass the ``token_pairs`` of the rows, counted earlier.
    """
    data, keys, tmp = _one(rows, by)
    counts = term_counts(token_pairs(data, keys) if pairs is None else pairs, keys, stop)
    ranked = top_k(counts, keys, [F.desc("n"), F.col("term")], k)
    out = ranked.select(*keys, F.col("rank").cast("int"), "term", "n",
                        round6(F.col("n") / F.max("n").over(Window.partitionBy(*keys)))
                        .alias("weight"))
    return out.drop(tmp) if tmp else out


def _cell(k: Column, row: Column, col: Column, n: Column) -> Column:
    return F.when(k > 0, k * F.log(k * n / (row * col))).otherwise(F.lit(0.0))


def description_phrases(rows: DataFrame, by: list[str], stop=DEFAULT_STOP_WORDS,
                        threshold: float = DEFAULT_PHRASE_THRESHOLD, pairs: DataFrame | None = None) -> DataFrame:
    """Adjacent token pairs whose log-likelihood ratio exceeds ``threshold``.

    ``pairs`` may pass the ``token_pairs`` of the rows, counted earlier.
    """
    data, keys, tmp = _one(rows, by)
    stops = list(stop)
    counted = token_pairs(data, keys) if pairs is None else pairs
    k11 = (counted.where(~F.col("first").isin(stops) & ~F.col("second").isin(stops))
           .withColumn("k11", F.col("n").cast("double")).drop("n"))
    rows_t = k11.groupBy(*keys, "first").agg(F.sum("k11").alias("r"))
    cols_t = k11.groupBy(*keys, "second").agg(F.sum("k11").alias("c"))
    total = k11.groupBy(*keys).agg(F.sum("k11").alias("total"))
    joined = k11.join(rows_t, [*keys, "first"]).join(cols_t, [*keys, "second"]).join(total, keys)
    n, r, c, a = F.col("total"), F.col("r"), F.col("c"), F.col("k11")
    score = F.lit(2.0) * (_cell(a, r, c, n) + _cell(r - a, r, n - c, n) +
                          _cell(c - a, n - r, c, n) + _cell(n - r - c + a, n - r, n - c, n))
    scored = joined.select(*keys, "first", "second", a.cast("bigint").alias("n"),
                           F.round(score, 6).alias("score"))
    out = scored.where(F.col("score") > F.lit(threshold))
    return out.drop(tmp) if tmp else out


def distinctive_terms(rows: DataFrame, skill_terms: DataFrame, stop=DEFAULT_STOP_WORDS,
                      threshold: float = DEFAULT_TERM_THRESHOLD) -> DataFrame:
    """Terms that more of a position's descriptions hold than of all others' together.

    ``rows`` are the deduplicated postings of every position. A term counts once for each
    description and is scored by its log-likelihood ratio; ``known`` marks terms that occur
    in ``skill_terms``.
    """
    terms = F.explode(F.array_distinct(tokens(F.col("job_description")))).alias("term")
    counts = materialize(rows.select("position", terms).where(~F.col("term").isin(list(stop)))
                         .groupBy("position", "term").agg(F.count(F.lit(1)).alias("n")))
    everywhere = counts.groupBy("term").agg(F.sum("n").alias("n_all"))
    # one row for each position
    totals = (rows.groupBy("position").agg(F.count(F.lit(1)).alias("total"))
              .withColumn("total_all", F.sum("total").over(Window.partitionBy())))
    lexicon = skill_terms.select(F.explode(tokens(F.col("term"))).alias("term"), F.lit(True).alias("known")).distinct()
    k, n, total, size = (F.col(c) for c in ("n", "n_all", "total", "total_all"))
    score = F.lit(2.0) * (_cell(k, total, n, size) + _cell(total - k, total, size - n, size) +
                          _cell(n - k, size - total, n, size) +
                          _cell(size - total - n + k, size - total, size - n, size))
    return (counts.join(everywhere, "term").join(totals, "position").join(lexicon, "term", "left")
            .select("position", "term", "n", "total", (n - k).alias("n_others"), (size - total).alias("total_others"),
                    F.round(score, 6).alias("score"), F.coalesce("known", F.lit(False)).alias("known"))
            .where((F.col("n") * F.col("total_others") > F.col("n_others") * F.col("total"))
                   & (F.col("score") > threshold)))
