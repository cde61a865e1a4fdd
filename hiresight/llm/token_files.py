"""Tokenised corpora as Arrow stream files of equal-length sequences.

The ids of all documents, in ascending ``doc_id`` order, form one stream that is
cut into sequences of equal length. Each file holds a range of documents as
record batches with two fixed-size-list columns, ``ids`` and ``mask`` (false
where the last sequence is padded), so a memory-mapped file gives any sequence
without copying. Two short lists say which documents end in a sequence, and where.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresight.llm.storage import stored
from hiresight.llm.tokens import column_encoder, default_tokenizer
from hiresight.session import work_dir

SEQUENCE = 2048
END_ID = 1
#: Sequences in one record batch.
BATCH = 512

FILES = "file string, first_doc long, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def file_schema(size: int) -> pa.Schema:
    """Columns of a token file with sequences of ``size`` ids."""
    return pa.schema([("ids", pa.list_(pa.uint16(), size)), ("mask", pa.list_(pa.bool_(), size)),
                      ("ended_docs", pa.list_(pa.int64())), ("ended_at", pa.list_(pa.int32()))])


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and
                                  not uri.startswith("file://") else uri)


class _Sequences:
    """Cuts a stream of documents into record batches of equal-length sequences."""

    def __init__(self, writer: pa.ipc.RecordBatchStreamWriter, size: int):
        self.writer, self.size = writer, size
        self.parts: list[np.ndarray] = []
        self.held = 0
        self.ends: list[tuple[int | None, int]] = []

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        self.parts.append(ids)
        self.held += len(ids)
        self.ends.append((doc, self.held))
        while self.held >= BATCH * self.size:
            self._write(BATCH * self.size)

    def close(self) -> None:
        if self.held:
            self._write(self.held)

    def _write(self, n: int) -> None:
        size, held = self.size, np.concatenate(self.parts)
        rows = -(-n // size)
        ids = np.zeros(rows * size, np.uint16)
        ids[:n] = held[:n]
        mask = np.arange(rows * size) < n
        done = [e for e in self.ends if e[1] <= n]
        ends = np.array([e - 1 for _, e in done], np.int64)
        cuts = pa.array(np.searchsorted(ends, np.arange(rows + 1) * size), pa.int32())
        schema = file_schema(size)
        self.writer.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), type=schema.field("ids").type),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), type=schema.field("mask").type),
            pa.ListArray.from_arrays(cuts, pa.array([d for d, _ in done], pa.int64())),
            pa.ListArray.from_arrays(cuts, pa.array(ends % size, pa.int32()))], schema=schema))
        self.parts, self.held = [held[n:]], self.held - n
        self.ends = [(d, e - n) for d, e in self.ends[len(done):]]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None,
                      size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` as token files in ``folder``; returns one row for each file.

    ``folder`` must be open to all executors. The returned table names the files
    of the tasks that succeeded, with their first document and counts; a file that
    a lost task left behind is in no row. Null and empty texts hold the end id
    alone, rows with a null ``doc_id`` come first, repeated rows stay.
    """
    path = tokenizer or default_tokenizer()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, top = open_folder(folder)
        columns, end = column_encoder(path), np.array([end_id], np.uint16)
        if columns.alone.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token files hold ids below 65,536")
        name, first, n_docs, n_tokens = f"{uuid.uuid4().hex}.arrow", None, 0, 0
        out = cut = None
        for batch in batches:
            encoded = (ids.as_py() for group in columns.encode(batch.column(1)) for ids in group)
            for doc, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                if out is None:
                    sink = where.open_output_stream(f"{top}/{name}")
                    out, first = pa.ipc.new_stream(sink, file_schema(size)), doc
                    cut = _Sequences(out, size)
                ids = np.concatenate([np.frombuffer(ids, "<u4").astype(np.uint16), end])
                cut.add(doc, ids)
                n_docs, n_tokens = n_docs + 1, n_tokens + len(ids)
        if out is not None:
            cut.close()
            out.close()
            sink.close()
            yield pa.RecordBatch.from_pylist(
                [{"file": name, "first_doc": first, "n_docs": n_docs, "n_tokens": n_tokens}],
                pa.schema([("file", pa.string()), ("first_doc", pa.int64()),
                           ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row for each document in the token files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and the crc32 of its ids as 32-bit integers."""
    # one row for each file, so this order is cheap
    before = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, top = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                yield from _documents(where, f"{top}/{row['file']}", row["start"])

    return placed.repartition("file").mapInArrow(read, DOCUMENTS)


def _documents(where: fs.FileSystem, path: str, start: int) -> Iterator[pa.RecordBatch]:
    """The documents of one file, in order."""
    rest = np.zeros(0, np.uint16)
    with where.open_input_file(path) as source, pa.ipc.open_stream(source) as sequences:
        for batch in sequences:
            size = batch.schema.field("ids").type.list_size
            ids = batch.column("ids").flatten().to_numpy()
            ids = ids[batch.column("mask").flatten().to_numpy(zero_copy_only=False)]
            at = batch.column("ended_at")
            ends = at.flatten().to_numpy() + np.repeat(np.arange(len(at)), at.value_lengths().to_numpy()) * size
            ends = ends + 1 + len(rest)
            ids = np.concatenate([rest, ids])
            begins = np.concatenate([[0], ends])
            wide = ids.astype("<u4")
            crcs = [zlib.crc32(wide[a:b].tobytes()) for a, b in zip(begins, ends, strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("ended_docs").flatten(), pa.array(start + begins[:-1], pa.int64()),
                 pa.array(np.diff(begins), pa.int64()), pa.array(crcs, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])
            start += int(begins[-1])
            rest = ids[begins[-1]:]


def token_file_index(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` to a new folder of token files and list their documents from there."""
    folder = work_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer), folder)
