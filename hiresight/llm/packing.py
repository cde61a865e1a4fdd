"""Pack tokenised documents into training sequences of a fixed length.

Only the histogram of piece lengths is packed, not the documents: lengths are
placed longest first, each into the shortest pack that is open, and what changes
is the count of each packing pattern. There are at most ``size`` lengths, so the
histogram and its patterns stay small however many documents there are. The
patterns are joined back to the pieces by each piece's rank among those of its
length, which is counted in hashed buckets, since one length can hold a large
share of all pieces.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresight.llm.storage import stored
from hiresight.llm.tokens import column_encoder, default_tokenizer

SEQUENCE = 2048
END_ID = 1
#: Pieces of one length that are ranked by one sort.
RANKED_TOGETHER = 20_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
SLOTS = "length long, first long, last long, base long, offset long"


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Every document's ids, the end id included, cut into pieces of at most ``size``."""
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = column_encoder(tokenizer).encode
        for batch in batches:
            rows = []
            encoded = (ids.as_py() for group in encode(batch.column(1)) for ids in group)
            for doc, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start:4 * (start + size)]
                    rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(cut, PIECES)


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (the lengths in one sequence) with the number of sequences of each."""
    packs: list[tuple[int, tuple[int, ...], int]] = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and packs[0][0] + length <= size:
                used, pattern, count = heapq.heappop(packs)
                # as many of this length as bring these packs up to the next shortest
                beyond = packs[0][0] if packs else size
                each = max(1, min((size - used) // length, (beyond - used) // length, left // count))
                filled = min(count, left)
                if filled < count:
                    heapq.heappush(packs, (used, pattern, count - filled))
            else:
                used, pattern = 0, ()
                each = min(size // length, left)
                filled = left // each
            heapq.heappush(packs, (used + each * length, pattern + (length,) * each, filled))
            left -= each * filled
    return [(pattern, count) for _, pattern, count in packs]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each place in each pattern, the ranks that fill it and the sequences they go to."""
    rows, ranked, base = [], {}, 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            first = ranked.get(length, 0)
            rows.append((length, first, first + count - 1, base - first, offset))
            ranked[length] = first + count
            offset += length
        base += count
    return rows


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0."""
    spread = F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 + total // RANKED_TOGETHER))
    pieces = pieces.withColumn("bucket", spread)
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32")
    return (pieces.withColumn("place", F.row_number().over(inside) - 1)
            .join(counts, ["length", "bucket"])
            .withColumn("rank", F.col("before") + F.col("place")).drop("bucket", "before", "place"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE,
                   end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is a document of the end id alone. Repeated rows are packed once
    each. Longer documents are cut every ``size`` ids. An empty table gives an
    empty result. Returns ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``; sequences are numbered from 0 and filled from offset 0
    without gaps.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer or default_tokenizer(), size, end_id), "pieces")
    # one row for each length, at most ``size`` rows
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(slots(pack_lengths(histogram, size)), SLOTS)
    ranked = _ranked(pieces, sum(histogram.values()))
    here = (ranked["length"] == places["length"]) & ranked["rank"].between(places["first"], places["last"])
    return ranked.join(F.broadcast(places), here).select(
        "doc_id", "start", ranked["length"], "ids_crc32", "doc_tokens",
        (places["base"] + ranked["rank"]).alias("sequence_id"), "offset")
