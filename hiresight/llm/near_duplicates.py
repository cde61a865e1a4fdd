"""Join near-duplicate documents by the Jaccard similarity of their word n-grams.

The n-grams of a document are put in one global order, rare ones first. Two
documents that are similar enough must then share several n-grams within a short
prefix of each. Once it is known how many documents hold each n-gram of the prefixes,
every document leaves out its most frequent ones, all but one of as many as it must
share. Texts that are like no other have hardly any left, however large the corpus.
What is left is joined. Lengths and the n-grams that remain rule out more pairs before
any text is fetched; every other pair is verified once, on whole texts.

Groups of copies never become all their pairs. Documents with equal n-gram sets
count as one. Then each shared n-gram links its documents to one of them; pairs
are formed only between documents that are still in different groups after that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hiresight.llm.shingles import shingle_set
from hiresight.llm.storage import bits_for, discard, keep_likely, stored
from hiresight.operators.components import connected_components

#: N-grams in more than one of so many documents are ordered by frequency, others by hash.
#: They are at most so many times the mean number of n-grams in a document.
COMMON = 1000
#: N-grams, about, in one range of hashes. The counts in the ranges bound how much of two
#: documents can agree; the fewer there are in one, the more unlike pairs the bound rules out.
IN_RANGE = 3
#: Documents measured together.
ROWS = 2000

SETS = "doc_id long, n_shingles long, high long, low long, parts array<int>, shingle long, seen long"
PREFIXES = "key long, doc_id long, n int"


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64), pa.int64())


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    data = shingles.tobytes()
    return tuple(xxh3_64_intdigest(data, seed) - (1 << 63) for seed in (1, 2))


def _in_ranges(shingles: np.ndarray) -> np.ndarray:
    """How many hashes fall into each of equal ranges, whose number is a power of two that grows with them."""
    bits = max(4, (len(shingles) // IN_RANGE).bit_length())
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.int32)


def _measure(docs: DataFrame, n: int) -> DataFrame:
    """A row for each document, and one for each n-gram seen repeatedly in a batch."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("high", pa.int64()),
                            ("low", pa.int64()), ("parts", pa.list_(pa.int32())),
                            ("shingle", pa.int64()), ("seen", pa.int64())])
        for batch in (b.slice(start, ROWS) for b in batches for start in range(0, b.num_rows, ROWS)):
            rows, sets = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = shingle_set(text.as_py(), n)
                rows.append((doc, len(found), *_digest(found), _in_ranges(found)))
                sets.append(found)
            if not rows:
                continue
            none = pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=False)] + [none, none],
                schema=schema)
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts * COMMON > len(rows)
            often &= counts > 1
            k = int(often.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(k, f.type) for f in list(schema)[:5]] + [_signed(values[often]), pa.array(counts[often])],
                schema=schema)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(measure, SETS)


def _spare(percent: int) -> int:
    """The n-grams, in percent of a document's, by which its prefix exceeds the shortest one that
    shares an n-gram with each similar document's; as many more are then shared."""
    return min(100 - percent, percent - 1)


def _prefixes(docs: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """The prefix n-grams of each distinct document, ``common`` ones (rarest first) last."""
    spare = _spare(percent)
    order = np.argsort(common)
    values, ranks = common[order], order + 1

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            keys, owners, sizes = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = shingle_set(text.as_py(), n)
                digest = _digest(found)
                # copies in one task are joined through their equal sets
                if not len(found) or digest in met:
                    continue
                met.add(digest)
                if len(values):
                    at = np.minimum(np.searchsorted(values, found), len(values) - 1)
                    rank = np.where(values[at] == found, ranks[at], 0)
                    found = found[np.argsort(rank, kind="stable")]
                size = len(found)
                found = found[:size + 1 + (-percent * size) // 100 + spare * size // 100]
                keys.append(found)
                owners.append(np.full(len(found), doc))
                sizes.append(np.full(len(found), size, np.int32))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [_signed(np.concatenate(keys)), pa.array(np.concatenate(owners), pa.int64()),
                     pa.array(np.concatenate(sizes))], ["key", "doc_id", "n"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(cut, PREFIXES)


def _telling(prefixes: DataFrame, percent: int) -> DataFrame:
    """The n-grams by which each document can be found: shared ones, without its most frequent.

    Similar documents share more than ``spare`` n-grams of their prefixes, counted for the
    smaller one, and so at least one that neither leaves out. ``rest`` is the number of
    shared n-grams of the document that are as frequent as this one or more.
    """
    counted = prefixes.withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("k > 1")
    often_first = Window.partitionBy("doc_id", "n").orderBy(F.desc("k"), "key")
    smallest = f"(({percent}L * n + 99) div 100)"
    return (counted.withColumn("rest", F.row_number().over(often_first))
            .where(f"rest > {_spare(percent)} * {smallest} div 100").drop("k"))


def _may_match(percent: int, n1: Column, rest1: Column, n2: Column, rest2: Column) -> Column:
    """Whether lengths allow a match, and what may be shared in the prefixes and behind them."""
    def behind(n: Column) -> Column:
        return F.floor(n * percent / 100) - F.floor(n * _spare(percent) / 100)

    most = F.least(rest1, rest2) + F.greatest(behind(n1), behind(n2))
    return ((100 * F.least(n1, n2) >= percent * F.greatest(n1, n2))
            & ((100 + percent) * most >= percent * (n1 + n2)))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar enough."""
    candidates = pairs = stored(pairs, "candidates")
    # counts take up a good part of the texts' size; most documents are in no pair
    ends = _ends(pairs)
    side = keep_likely(sets.select("doc_id", "n_shingles", "parts"), "doc_id", ends, bits_for(ends.count()))
    for end in ("a", "b"):
        pairs = pairs.join(side.toDF(end, f"n_{end}", f"parts_{end}"), end)

    def ranges(end: str) -> Column:
        """The counts of one document in as many ranges as the other has, if those are half as many."""
        parts, other = F.col(f"parts_{end}"), F.col("parts_b" if end == "a" else "parts_a")
        halved = F.transform(F.sequence(F.lit(0), F.size(other) - 1), lambda i: F.get(parts, 2 * i) + F.get(parts, 2 * i + 1))
        return F.when(F.size(parts) > F.size(other), halved).otherwise(parts)

    shared = F.aggregate(F.zip_with(ranges("a"), ranges("b"), lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    # suffix filter: n-grams can only agree within one range of hashes
    pairs = stored(pairs.where((100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b")))
                   .select("a", "b"), "pairs")
    ends = _ends(pairs)
    texts = stored(keep_likely(docs.select("doc_id", "text"), "doc_id", ends, bits_for(ends.count())), "pair-texts")

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, one = None, None
        for batch in batches:
            keep = []
            a = batch.column("a").to_pylist()
            for i, text in enumerate(batch.column("text_b")):
                if a[i] != last:
                    last, one = a[i], shingle_set(batch.column("text_a")[i].as_py(), n)
                two = shingle_set(text.as_py(), n)
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    met = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").cast("binary").alias("text_b")), "b")
    met = met.join(texts.select(F.col("doc_id").alias("a"), F.col("text").cast("binary").alias("text_a")), "a")
    links = stored(met.mapInArrow(similar, "a long, b long"), "links")
    discard(candidates, pairs, texts)
    return links


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` percent.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Similarity is
    that of the sets of ``n``-word shingles (see ``shingle_set``). Returns for each
    ``doc_id`` its ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that
    links lead to. Texts without words (null, empty) are linked with nothing. Rows
    that repeat a ``doc_id`` are taken as one document by their smallest set; rows
    with a null ``doc_id`` are left out.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    measured = stored(_measure(docs, n), "sets")
    sets = measured.where("doc_id is not null").drop("shingle", "seen")
    often = (measured.where("shingle is not null").groupBy("shingle").agg(F.sum("seen").alias("seen"))
             .where(F.col("seen") * COMMON > sets.count()))
    # bounded: see COMMON
    common = often.orderBy("seen", "shingle").select("shingle").toArrow().column(0).to_numpy().view(np.uint64)

    # stored first, so that Spark can split the join where one text has very many copies
    copies = stored(sets.where("n_shingles > 0").groupBy("high", "low")
                    .agg(F.min("doc_id").alias("same_as"), F.count(F.lit(1)).alias("k")).where("k > 1").drop("k"), "copies")
    same = stored(sets.join(copies, ["high", "low"]).select("doc_id", "same_as"), "same")
    discard(copies)

    # copies in different tasks count as their first document
    telling = (_telling(_prefixes(docs, n, percent, common), percent).join(same, "doc_id", "left").repartition("key")
               .groupBy("key", F.coalesce("same_as", "doc_id").alias("doc_id"), "n").agg(F.max("rest").alias("rest")))
    of_key = Window.partitionBy("key")
    shared = stored(telling.withColumn("hub", F.min(F.struct("doc_id", "n", "rest")).over(of_key))
                    .withColumn("k", F.count(F.lit(1)).over(of_key)).where("k > 1").drop("k"), "shared")

    # each n-gram links its documents to the first one
    to_hubs = (shared.where("doc_id != hub.doc_id")
               .where(_may_match(percent, F.col("n"), F.col("rest"), F.col("hub.n"), F.col("hub.rest")))
               .select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = _verified(to_hubs, sets, docs, n, percent)

    groups = connected_components(links).toDF("doc_id", "group")
    grouped = shared.drop("hub").join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    # what its group shares with others
    apart = stored(grouped.withColumn("lo", F.min("group").over(of_key)).withColumn("hi", F.max("group").over(of_key))
                   .where("lo != hi").drop("lo", "hi"), "apart")
    discard(shared)
    other = apart.select("key", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "n", "rest", "group")])
    across = (apart.join(other, "key")
              .where((F.col("doc_id") < F.col("doc_id_b")) & (F.col("group") != F.col("group_b"))
                     & _may_match(percent, F.col("n"), F.col("rest"), F.col("n_b"), F.col("rest_b")))
              .select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")).distinct())
    more = _verified(across, sets, docs, n, percent)
    discard(apart)

    groups = connected_components(links.unionByName(more)).toDF("first", "component")
    return (sets.groupBy("doc_id").agg(F.min("n_shingles").alias("n_shingles"))
            .join(same.groupBy("doc_id").agg(F.min("same_as").alias("same_as")), "doc_id", "left")
            .withColumn("first", F.coalesce("same_as", "doc_id"))
            .join(groups, "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))
