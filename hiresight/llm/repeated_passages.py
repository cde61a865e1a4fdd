"""Remove passages that repeat text of earlier documents.

A passage repeats when a window of ``size`` consecutive words also starts in a
document with a smaller id. The steps:

1. Every document is marked at content-chosen anchors, short runs of words such
   that any two equal windows share one. Only anchors in two or more documents go on.
2. Windows around those anchors are hashed; each recurring window is confirmed with
   the first document that holds it, and that document's recurring windows are joined
   into passages. A passage exists once, however many copies it has.
3. Documents are dealt into buckets, and every bucket gets the passages that share an
   anchor with it. Their blocks of ``size / 2`` words are compiled into one
   Aho-Corasick automaton, through which the bucket's documents are streamed. The windows
   around each hit are then looked up by their first document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.llm.shingles import run_hashes, word_hashes
from hiresight.llm.storage import bits_for, discard, keep_likely, stored

WINDOW = 50
#: Words in the documents of one bucket, about.
BUCKET_WORDS = 1_000_000
#: Texts that a task holds at a time, with what it makes of them.
ROWS = 500

MARKS = "doc_id long, n_words long, sha string, anchor long"
WINDOWS = "win long, doc_id long, pos int"
PASSAGES = "first_doc long, start int, passage binary, anchors array<long>"
REMOVED = "doc_id long, n_removed long, kept_text string"


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64), pa.int64())


def _few(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS``."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def window_anchors(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each window's anchor, and of each window, for a text's word hashes.

    The anchor is the run of ``size // 2`` words with the least hash in the window, so
    equal windows have equal anchors.
    """
    if len(hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    runs = run_hashes(hashes, size // 2)
    least = runs
    span, width = size - size // 2 + 1, 1
    while width < span:  # minimum over `width` runs, doubled until it covers the window
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least, run_hashes(hashes, size)


def _mark(docs: DataFrame, size: int) -> DataFrame:
    """A row with a null anchor for each document, and a row for each of its anchors."""
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            ids, counts, shas, owners, anchors = [], [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = (text.as_py() or b"").split()
                ids.append(doc)
                counts.append(len(words))
                shas.append(hashlib.sha256(b" ".join(words)).hexdigest())
                found = np.unique(window_anchors(word_hashes(words), size)[0])
                owners.append(np.full(len(found), doc if doc is not None else 0, np.int64))
                anchors.append(found)
            if not ids:
                continue
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(shas, pa.string()),
                 pa.nulls(len(ids), pa.int64())], ["doc_id", "n_words", "sha", "anchor"])
            found = np.concatenate(anchors)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(owners)), pa.nulls(len(found), pa.int64()), pa.nulls(len(found), pa.string()),
                 _signed(found)], ["doc_id", "n_words", "sha", "anchor"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(mark, MARKS)


def _windows(texts: DataFrame, size: int) -> DataFrame:
    """Distinct windows (first place) of each text that hold one of its shared ``anchors``."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, shared in zip(*batch.columns, strict=True):
                least, windows = window_anchors(word_hashes(text.as_py().split()), size)
                at = np.flatnonzero(np.isin(least.view(np.int64), shared.values.to_numpy()))
                values, first = np.unique(windows[at], return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [_signed(values), pa.array(np.full(len(values), doc.as_py()), pa.int64()),
                     pa.array(at[first], pa.int32())], ["win", "doc_id", "pos"])

    return texts.select("doc_id", "text", "anchors").mapInArrow(cut, WINDOWS)


def _passages(texts: DataFrame, size: int) -> DataFrame:
    """The passages at the window ``places`` of each text, each once, with all its anchors."""
    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            rows = []
            for doc, text, places in zip(*batch.columns, strict=True):
                words = text.as_py().split()
                at = np.sort(places.values.to_numpy())
                for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
                    part = words[run[0]:run[-1] + size]
                    passage = b" ".join(part)
                    anchors = np.unique(window_anchors(word_hashes(part), size)[0]).view(np.int64)
                    rows.append((doc.as_py(), run[0], passage, anchors))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["first_doc", "start", "passage", "anchors"])

    return texts.select("doc_id", "text", "places").mapInArrow(join, PASSAGES)


class PassageFinder:
    """Finds every occurrence, of at least ``size`` words, of parts of known passages."""

    def __init__(self, size: int):
        self.size, self.block = size, size // 2
        self.codes: dict[bytes, int] = {}
        self.blocks: set[tuple[int, ...]] = set()
        self.windows: list[np.ndarray] = []
        self.owners: list[np.ndarray] = []
        self.automaton = None

    def add(self, first_doc: int, passage: bytes) -> None:
        words = passage.split()
        codes = [self.codes.setdefault(w, len(self.codes) + 1) for w in words]
        # every window of a passage holds one of these blocks
        self.blocks.update(tuple(codes[at:at + self.block]) for at in range(0, len(codes) - self.block + 1, self.block))
        windows = np.unique(run_hashes(word_hashes(words), self.size))
        self.windows.append(windows)
        self.owners.append(np.full(len(windows), first_doc, np.int64))

    def compile(self) -> None:
        """Build the automaton over all blocks, and one table from each window to its first document."""
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for block in self.blocks:
            self.automaton.add_word(block, True)
        self.automaton.make_automaton()
        windows, owners = (np.concatenate(parts) if parts else np.zeros(0, np.int64) for parts in (self.windows, self.owners))
        order = np.lexsort((owners, windows))
        self.known, first = np.unique(windows[order], return_index=True)
        self.first_doc = owners[order][first]
        self.windows, self.owners = [], []

    def repeated(self, doc: int, words: list[bytes]) -> np.ndarray:
        """Which words of document ``doc`` lie in passages of earlier documents.

        Windows around the places where a block occurs are looked up, so that a place costs
        the same however many passages have its words.
        """
        covered = np.zeros(len(words), bool)
        if not self.blocks or len(words) < self.size:
            return covered
        last = np.array([end for end, _ in self.automaton.iter(tuple([self.codes.get(w, 0) for w in words]))], np.int64)
        if not len(last):
            return covered
        count = len(words) - self.size + 1
        near = np.zeros(count + 1, np.int64)
        np.add.at(near, np.clip(last + 1 - self.size, 0, count), 1)
        np.add.at(near, np.clip(last + 2 - self.block, 0, count), -1)
        at = np.flatnonzero(np.cumsum(near[:-1]) > 0)
        windows = run_hashes(word_hashes(words), self.size)[at]
        found = np.minimum(np.searchsorted(self.known, windows), len(self.known) - 1)
        at = at[(self.known[found] == windows) & (self.first_doc[found] < doc)]
        change = np.zeros(len(words) + 1, np.int64)
        change[at] += 1
        change[at + self.size] -= 1
        return np.cumsum(change[:-1]) > 0


def _stream(dealt: DataFrame, size: int) -> DataFrame:
    """Stream each bucket's documents through the automaton of its passages."""
    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, finder = None, None
        for batch in _few(batches):
            rows = []
            for b, is_doc, doc, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if b != bucket:
                    bucket, finder = b, PassageFinder(size)
                if not is_doc:
                    finder.add(doc, text)
                    continue
                if finder.automaton is None:
                    finder.compile()
                words = text.split()
                covered = finder.repeated(doc, words)
                if covered.any():
                    kept = b" ".join([words[i] for i in np.flatnonzero(~covered)])
                    rows.append((doc, int(covered.sum()), kept.decode()))
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, [pa.int64(), pa.int64(), pa.string()], strict=True)], ["doc_id", "n_removed", "kept_text"])

    return (dealt.repartition("bucket").sortWithinPartitions("bucket", "is_doc", "id")
            .select("bucket", "is_doc", "id", "text").mapInArrow(locate, REMOVED))


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """What is left of each document without the passages of earlier ones.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Words
    are runs of characters other than ASCII white space. Returns ``doc_id``,
    ``n_words``, ``n_removed``, ``kept_text`` (the remaining words joined by one space;
    null where nothing was removed, so that such a text can stay as it is) and
    ``kept_sha256`` of the remaining words. Null, empty and short texts lose nothing.
    Windows are judged on the input, not on what is left. Rows with a null ``doc_id``
    lose nothing either, since they come neither before nor after others.
    """
    marked = stored(_mark(docs, size), "anchors")
    base = marked.where("sha is not null").drop("anchor")
    anchors = marked.where("anchor is not null").select("doc_id", "anchor")
    recurring = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
                 .where("lo < hi").select("anchor"))
    shared = stored(anchors.join(recurring, "anchor"), "shared-anchors")
    of_doc = shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    holders = shared.select("doc_id").distinct()
    likely = keep_likely(texts, "doc_id", holders, bits_for(holders.count()))
    texts = stored(likely.join(of_doc, "doc_id"), "shared-texts")

    first = (_windows(texts, size).groupBy("win")
             .agg(F.min(F.struct("doc_id", "pos")).alias("at"), F.max("doc_id").alias("hi"))
             .where("at.doc_id < hi"))
    places = first.groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_list("at.pos").alias("places"))
    passages = stored(_passages(texts.join(places, "doc_id"), size), "passages")

    buckets = 1 + (base.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_WORDS
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket")
    wanted = (passages.select("first_doc", "start", F.explode("anchors").alias("anchor"))
              .join(shared.select("anchor", bucket).distinct(), "anchor")
              .select("first_doc", "start", "bucket").distinct())
    known = (passages.dropDuplicates(["first_doc", "start"]).join(wanted, ["first_doc", "start"])
             .select("bucket", F.lit(False).alias("is_doc"), F.col("first_doc").alias("id"),
                     F.col("passage").alias("text")))
    dealt = known.unionByName(texts.select(bucket, F.lit(True).alias("is_doc"), F.col("doc_id").alias("id"), "text"))
    removed = stored(_stream(dealt, size), "removed")
    discard(shared, texts, passages)
    return (base.join(removed, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), "kept_text",
                    F.coalesce(F.sha2("kept_text", 256), "sha").alias("kept_sha256")))
