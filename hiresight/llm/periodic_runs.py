"""Find stretches of words that repeat themselves at least four times in a row.

A run is a stretch with a smallest period q (words q apart are equal) that covers at
least four periods and six words and that no neighbouring word extends. Work is laid out
by scale: for every octave of periods, a document becomes overlapping tiles that are a few
such periods wide or more, so that a very long document spreads over many tasks. Every
tile is solved alone. At fixed boundaries, Z-functions to both sides give how far the
words agree with those one period on, for all periods of the octave at once. What is found
there are fragments of runs; they are shuffled by document and period and joined end to end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresight.llm.shingles import run_hashes
from hiresight.llm.storage import stored

#: A run covers so many words and periods at least.
SHORTEST = 6
PERIODS = 4
#: Boundaries over so many words share a tile; tiles of long periods span six periods.
TILE = 4096
#: Bytes of texts and tiles in one batch, beyond the last row.
BATCH = 8 << 20

SCANNED = ("row long, doc_id long, n_words long, words_sha256 string, text binary, "
           "scale int, first long, bounds array<int>, words binary")
FRAGMENTS = "row long, period long, first long, last long"


def number_words(words: list[bytes]) -> np.ndarray:
    """Each word's number: the place where it first stands."""
    seen: dict[bytes, int] = {}
    return np.fromiter(map(seen.setdefault, words, range(len(words))), np.int32, len(words))


def tiles(words: np.ndarray, width: int = TILE) -> Iterator[tuple[int, int, list[int], bytes]]:
    """Tiles in which runs may lie: scale, place of the first word, boundaries in the tile, words.

    Scale s stands for periods from s to 2s - 1. Words of a run agree with those one period
    on for five words or more, so a scale or boundary without equal five-word sequences
    that near has no runs.
    """
    grams = run_hashes(words.astype(np.uint64), SHORTEST - 1)
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    place, gap = order[again], order[again + 1] - order[again]
    scale = 1
    while PERIODS * scale <= len(words):
        near = place[gap < 2 * scale]
        if len(near) >= max(1, (PERIODS - 1) * scale - (SHORTEST - 2)):
            # a boundary in a run has such a place at most four words before it
            after = (near[:, None] + np.arange(SHORTEST - 1)).ravel()
            bounds = np.unique(after[after % (2 * scale) == 0])
            for group in np.split(bounds, np.flatnonzero(np.diff(bounds // max(width, 2 * scale))) + 1):
                if len(group):
                    first = max(0, int(group[0]) - 2 * scale)
                    part = words[first:int(group[-1]) + 4 * scale]
                    yield scale, first, (group - first).tolist(), part.tobytes()
        scale *= 2


def z_function(items: list[int]) -> list[int]:
    """For each place, how far the items from there agree with those from the start (0 for the start)."""
    found, left, right = [0] * len(items), 0, 0
    for i in range(1, len(items)):
        size = min(right - i, found[i - left]) if i < right else 0
        while i + size < len(items) and items[size] == items[i + size]:
            size += 1
        if i + size > right:
            left, right = i, i + size
        found[i] = size
    return found


def repeats_itself(ahead: list[int], period: int) -> bool:
    """Whether the first ``period`` items are copies of a shorter sequence, given their Z-function."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor:
            factor += 1
            continue
        part = period // factor
        if ahead[part] >= period - part:
            return True
        while rest % factor == 0:
            rest //= factor
    return False


def solve_tile(words: list[int], scale: int, bounds: list[int]) -> list[tuple[int, int, int]]:
    """Fragments of runs in a tile: period, and first and last place (exclusive) of the words
    that equal those one period on."""
    reach, found, open_at = 2 * scale, [], {}
    for bound in bounds:
        before = words[max(0, bound - reach):bound]
        ahead = z_function(words[bound:bound + 2 * reach])
        both = before + words[bound:bound + reach]
        behind = z_function([*reversed(before), -1, *reversed(both)])
        for period in range(scale, min(2 * scale, len(ahead), len(both) - len(before) + 1)):
            left = min(behind[len(before) + 1 + len(both) - len(before) - period], len(before))
            right = min(ahead[period] if period < len(ahead) else 0, reach)
            if left + right < min(reach, len(words)) or repeats_itself(ahead, period):
                continue
            last = open_at.get(period)
            if last is not None and found[last][2] >= bound - left:
                found[last] = (period, found[last][1], bound + right)
            else:
                open_at[period] = len(found)
                found.append((period, bound - left, bound + right))
    return found


def _scan(docs: DataFrame, width: int) -> DataFrame:
    """One row for each document, with its text if runs may lie in it, and one for each tile."""
    names = [field.split()[0] for field in SCANNED.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.int32(), pa.int64(),
             pa.list_(pa.int32()), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row, doc, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                words = (text or b"").split()
                periodic = False
                for scale, first, bounds, part in tiles(number_words(words), width):
                    periodic = True
                    rows.append((row, None, None, None, None, scale, first, bounds, part))
                    size += len(part)
                    if size > BATCH:
                        yield batch_of(rows)
                        rows, size = [], 0
                digest = hashlib.sha256(b" ".join(words)).hexdigest()
                rows.append((row, doc, len(words), digest, text if periodic else None, *[None] * 4))
                size += len(text or b"") if periodic else 100
                if size > BATCH:
                    yield batch_of(rows)
                    rows, size = [], 0
        yield batch_of(rows)

    return docs.select(F.monotonically_increasing_id(), "doc_id", F.col("text").cast("binary")).mapInArrow(scan, SCANNED)


def _solve(laid_out: DataFrame) -> DataFrame:
    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, scale, first, bounds, words in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                for period, start, end in solve_tile(np.frombuffer(words, np.int32).tolist(), scale, bounds):
                    rows.append((row, period, first + start, first + end))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["row", "period", "first", "last"])

    return laid_out.select("row", "scale", "first", "bounds", "words").mapInArrow(solve, FRAGMENTS)


def _stitch(fragments: DataFrame) -> DataFrame:
    """Runs (row, start, length, period) from fragments that overlap or touch."""
    in_order = Window.partitionBy("row", "period").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    islands = (fragments.withColumn("opens", F.coalesce(F.col("first") > reached, F.lit(True)).cast("long"))
               .withColumn("island", F.sum("opens").over(in_order)))
    whole = islands.groupBy("row", "period", "island").agg(F.min("first").alias("start"), F.max("last").alias("last"))
    return (whole.select("row", "start", (F.col("last") - F.col("start") + F.col("period")).alias("length"), "period")
            .where((F.col("length") >= SHORTEST) & (F.col("length") >= PERIODS * F.col("period"))))


def _collapse(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, n_words, text, runs) with the text that remains, its words joined by one space."""
    schema = documents.drop("text").schema.add("collapsed_text", "string").add("collapsed_sha256", "string")

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, digests = [], []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist(), strict=True):
                words = text.split()
                kept = np.ones(len(words), bool)
                for run in runs:
                    kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
                left = b" ".join(compress(words, kept.tolist()))
                texts.append(left)
                digests.append(hashlib.sha256(left).hexdigest())
            others = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*[batch[name] for name in others], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests)],
                [*others, "collapsed_text", "collapsed_sha256"])

    return documents.mapInArrow(collapse, schema)


def periodic_runs(docs: DataFrame, width: int = TILE) -> DataFrame:
    """Every document's runs, and its text with each run cut to its first period.

    Returns doc_id, n_words, ``runs`` (array of start, length and period in words, by
    start, then period), ``collapsed_text`` (words joined by one space; null where there
    is no run, as the text then stays as it is) and ``collapsed_sha256`` (of the remaining
    words joined by one space, for every document). Words are divided by ASCII white
    space. There is one result for each input row, also for null and repeated ids; null
    and empty texts have no words and no runs. Long texts are divided, never cut off.
    Other columns are ignored. ``width`` sets the size of tiles, not the result.
    """
    scanned = stored(_scan(docs, width), "periodic-tiles")
    # small rows with much work in them: a fixed number of parts, which Spark doesn't merge by size
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = scanned.where("scale is not null").repartition(parts, "row", "scale", "first")
    by_row = _stitch(_solve(laid_out)).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    documents = scanned.where("scale is null")
    none = F.array().cast(by_row.schema["runs"].dataType)
    mixed = documents.where("text is not null").select("row", "doc_id", "n_words", "text", "words_sha256").join(
        by_row, "row", "left")
    periodic = _collapse(mixed.where("runs is not null").select("doc_id", "n_words", "runs", "text"))
    plain = documents.where("text is null").select("doc_id", "n_words", "words_sha256").unionByName(
        mixed.where("runs is null").select("doc_id", "n_words", "words_sha256"))
    return periodic.unionByName(plain.select(
        "doc_id", "n_words", none.alias("runs"), F.lit(None).cast("string").alias("collapsed_text"),
        F.col("words_sha256").alias("collapsed_sha256")))
