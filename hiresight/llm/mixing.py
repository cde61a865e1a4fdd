"""Mix sources to target weights.

Sources form a tree of domain, language and source. The token budget is handed
down the tree by weight. Where a branch has too few tokens for its share, the
shortage goes to its siblings first, and only what they cannot take goes to the
branches further up. Each leaf then fills its budget from epochs: in every epoch
its documents stand in a seeded order of their own, and the first ones are taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiresight.llm.storage import stored
from hiresight.llm.tokens import column_encoder, default_tokenizer

LEVELS = ["domain", "lang", "source"]
#: Documents of a leaf, about, that are ordered by one sort.
ORDERED_TOGETHER = 20_000

Path = tuple[str, ...]


def share_out(budget: float, weights: Mapping[str, float], room: Mapping[str, float]) -> dict[str, float]:
    """Divide ``budget`` among siblings by weight, none above its room.

    What one cannot take goes to the others by their weights. A budget above all
    room together leaves every sibling full.
    """
    given, open_ = dict.fromkeys(room, 0.0), {k for k in room if weights[k] > 0 and room[k] > 0}
    while open_ and budget > 1e-9:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if budget * weights[k] / total >= room[k] - given[k]}
        for k in full or open_:
            part = room[k] - given[k] if full else budget * weights[k] / total
            given[k] += part
        if not full:
            break
        budget -= sum(room[k] for k in full)
        open_ -= full
    return given


def leaf_budgets(tokens: Mapping[Path, int], weights: Mapping[Path, float], budget: float, epochs: int) -> dict[Path, float]:
    """The token budget of every leaf, from its tokens and the weights of tree nodes.

    ``weights`` names nodes by their path from the root; a node that it leaves out
    weighs as much as its tokens' share among its siblings.
    """
    room: dict[Path, float] = {}
    below: dict[Path, set[str]] = {}
    for leaf, n in tokens.items():
        for depth in range(len(leaf) + 1):
            room[leaf[:depth]] = room.get(leaf[:depth], 0) + n * epochs
            if depth:
                below.setdefault(leaf[:depth - 1], set()).add(leaf[depth - 1])
    budgets = {(): min(budget, room.get((), 0))}
    for node in sorted(below, key=len):
        names = sorted(below[node])
        size = {k: room[(*node, k)] for k in names}
        total = sum(size.values()) or 1
        weigh = {k: weights.get((*node, k), size[k] / total) for k in names}
        budgets |= {(*node, k): b for k, b in share_out(budgets[node], weigh, size).items()}
    return {leaf: budgets[leaf] for leaf in tokens}


def budget_keeping(tokens: Mapping[Path, int], weights: Mapping[Path, float], domain: str) -> float:
    """The largest budget, of one epoch, in which ``domain`` is whole and no other exceeds its weight.

    Where the others have less than their weights, or ``domain`` has nothing to weigh
    them against, that is all tokens.
    """
    total, kept = sum(tokens.values()), sum(n for leaf, n in tokens.items() if leaf[0] == domain)
    share = weights[domain,] / sum(w for node, w in weights.items() if len(node) == 1)
    return min(total, kept / share) if kept else total


def _count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = column_encoder(tokenizer).encode
        for batch in batches:
            sizes = pa.concat_arrays([pc.binary_length(ids) for ids in encode(batch.column("text"))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pc.add(pc.divide(sizes, 4), 1)],
                                             [*batch.schema.names[:-1], "n_tokens"])

    return docs.mapInArrow(count, f"doc_id long, {', '.join(f'{x} string' for x in LEVELS)}, n_tokens long")


def _order(seed: int, epoch: Column) -> Column:
    """A document's place in the order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))


def mix_sources(docs: DataFrame, domains: Mapping[str, str], weights: Mapping[Path, float], budget_share: float = 1.0,
                epochs: int = 2, seed: int = 0, tokenizer: str | None = None, keep: str | None = None) -> DataFrame:
    """The documents of ``docs`` that fill the budget, with their ``domain`` and ``epoch``.

    The budget is ``budget_share`` of all tokens (ids and one end id for each
    document), or with ``keep`` what ``budget_keeping`` that domain gives. ``domains`` maps sources to domains, others are ``general``.
    ``weights`` gives the weights of tree nodes, such as ``("web",)`` or ``("web",
    "en")``. A leaf takes documents in order until its budget is met, so it may exceed
    it by part of one document; one that needs more than all its documents takes them
    again, up to ``epochs`` times. Null domains, languages and sources form branches
    of their own, named by the empty string. Rows with a null or repeated ``doc_id``
    share one place in the order. All columns are kept; ``domain`` and ``epoch`` are
    replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    known = F.create_map(*[F.lit(x) for pair in domains.items() for x in pair]) if domains else None
    source = F.coalesce("source", F.lit(""))
    leaves = {"domain": F.coalesce(known[source], F.lit("general")) if domains else F.lit("general"),
              "lang": F.coalesce("lang", F.lit("")), "source": source}
    sized = stored(_count_tokens(docs.select("doc_id", *[leaves[x].alias(x) for x in LEVELS],
                                             F.col("text").cast("binary").alias("text")),
                                 tokenizer or default_tokenizer()), "token-counts")
    # one row for each source of the tree
    sizes = sized.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")).collect()
    tokens = {tuple(r[x] for x in LEVELS): r["tokens"] for r in sizes}
    budget = budget_keeping(tokens, weights, keep) if keep else budget_share * sum(tokens.values())
    budgets = leaf_budgets(tokens, weights, budget, epochs)

    rows = []
    for r in sizes:
        leaf = tuple(r[x] for x in LEVELS)
        left = budgets[leaf]
        for epoch in range(epochs):
            if left > 0.5:
                rows.append((*leaf, epoch, float(min(left, tokens[leaf])), 1 + r["docs"] // ORDERED_TOGETHER))
            left -= tokens[leaf]
    plan = spark.createDataFrame(rows, "domain string, lang string, source string, epoch int, budget double, parts long")

    # a leaf's order is cut into ranges; only the range where its budget ends is sorted
    placed = (sized.join(plan, LEVELS).withColumn("place", _order(seed, F.col("epoch")))
              .withColumn("part", F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("parts"))))
    leaf = [*LEVELS, "epoch"]
    earlier = Window.partitionBy(*leaf).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = (placed.groupBy(*leaf, "budget", "part").agg(F.sum("n_tokens").alias("tokens"))
            .withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
            .where((F.col("before") < F.col("budget")) & (F.col("before") + F.col("tokens") >= F.col("budget"))))
    inside = Window.partitionBy(*leaf).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    ends = (placed.join(last.select(*leaf, "part", "before"), [*leaf, "part"])
            .withColumn("before", F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .where(F.col("before") < F.col("budget"))
            .groupBy(*leaf).agg(F.max("place").alias("end")))
    ends = stored(ends, "mix").select(*[F.col(x).alias(f"_{x}") for x in LEVELS], "epoch", F.col("end").alias("_end"))
    match = [leaves[x] == F.col(f"_{x}") for x in LEVELS]
    return (docs.drop("epoch", "domain").join(ends, match)
            .where(_order(seed, F.col("epoch")) <= F.col("_end"))
            .withColumnRenamed("_domain", "domain").drop("_lang", "_source", "_end"))
