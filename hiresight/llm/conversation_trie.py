"""The trie of shared beginnings of conversations, with what it would save to keep each once.

A conversation is a path of turns, and each distinct beginning is a node. Equal
conversations count as one path with a weight, so that copies never gather anywhere.
Paths lie in containers, each under the trie node (its head) at which all of its paths
pass. A container with too many paths bursts: its head becomes an inner node, and
its paths move on to one container for each next turn. When none is too large, every
container is sorted by path and swept once into nodes by a single task, and the burst
heads are summed up from below, level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.llm.storage import stored

#: Distinct conversations in a container that does not burst.
CONTAINER = 10_000
#: Bytes that stand for one turn in a path.
TURN = 16
NO_IDS = hashlib.sha256(b"").hexdigest()

PATHS = "path binary, sizes array<int>, n_convs long, conv_id long, ends_sha256 string"
NODES = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, head binary, sizes array<int>")
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
             "array<int>": pa.list_(pa.int32())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = _arrow(schema)
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds, strict=True)], schema=kinds)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _in_batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == 5000:
            yield _batch(waiting, schema)
            waiting = []
    yield _batch(waiting, schema)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Distinct conversations: path, bytes of each turn's text, and the conversations that have it."""
    role, text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    turn = F.struct("turn", F.substring(digest, 1, 2 * TURN).alias("key"),
                    F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)
                                                     .alias("turn")))
    whole = (rows.where("conv_id is not null").groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.size").alias("sizes")))
    # ids are joined a thousand at a time, so that a path with very many conversations is few rows
    parts = (whole.groupBy("path", F.shiftright("conv_id", 10).alias("part"))
             .agg(F.first("sizes").alias("sizes"), F.count("conv_id").alias("n"), F.min("conv_id").alias("least"),
                  F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def paths() -> Iterator[tuple]:
            for path, same in groupby(_rows(batches), key=lambda row: row[0]):
                total, first, digest = 0, None, hashlib.sha256()
                for _, sizes, n, least, ids in same:
                    digest.update(("," * (first is not None) + ids).encode())
                    total, first = total + n, least if first is None else first
                yield path, sizes, total, first, digest.hexdigest()
        return _in_batches(paths(), PATHS)

    return (parts.repartition("path").sortWithinPartitions("path", "part")
            .select("path", "sizes", "n", "least", "ids").mapInArrow(fold, PATHS))


def sweep(container: Iterable[tuple]) -> list[tuple]:
    """The nodes of one container, given its rows (head depth, then as in PATHS) in order of their paths."""
    nodes: list[list] = []
    inner: list[list[int]] = []
    open_nodes: list[int] = []

    def close() -> None:
        at = open_nodes.pop()
        node = nodes[at]
        conv, depth, _, n, children, leaves, saved, _, _, sizes = node
        node[5] = leaves = leaves or 1
        node[6] = saved = saved + (n - 1) * sizes[depth - 1]
        for child in inner[at]:
            nodes[child][2] = conv
            nodes[child][8] = nodes[child][9] = None
        if open_nodes:
            above = nodes[open_nodes[-1]]
            above[0] = min(above[0], conv)
            for place, value in ((3, n), (4, 1), (5, leaves), (6, saved)):
                above[place] += value
            inner[open_nodes[-1]].append(at)

    before = b""
    for top, path, sizes, n, conv, ends in container:
        shared = top - 1
        if open_nodes:
            while path[TURN * shared:TURN * (shared + 1)] == before[TURN * shared:TURN * (shared + 1)]:
                shared += 1
        while len(open_nodes) > shared - top + 1:
            close()
        for depth in range(shared + 1, len(path) // TURN + 1):
            open_nodes.append(len(nodes))
            nodes.append([conv, depth, None, 0, 0, 0, 0, NO_IDS, path[:TURN * depth] if depth == top else None, sizes])
            inner.append([])
        last = nodes[open_nodes[-1]]
        last[0], last[3], last[7] = min(last[0], conv), last[3] + n, ends
        before = path
    while open_nodes:
        close()
    return [tuple(node) for node in nodes]


def _head(depth: Column) -> Column:
    """What the paths of a container have in common, given the depth of its head."""
    return F.substring(F.col("path"), F.lit(1), depth * TURN)


def _burst(paths: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """``paths`` with the depth of their container's head, and how many levels have burst.

    The depth is null for a path that ends at a burst head. Each round looks only at the
    containers that the one before it made; the list of burst heads is stored, so
    the join with it can be split where a container is hot.
    """
    placed = paths.withColumn("depth", F.when(F.length("path") > 0, F.lit(1)))
    level = 1
    while True:
        heads = placed.where(F.col("depth") == level).groupBy(_head(F.lit(level)).alias("head")).count()
        full = stored(heads.where(F.col("count") > limit).select("head", F.lit(True).alias("burst")), "burst-heads")
        if full.isEmpty():
            return placed, level
        moved = placed.withColumn("head", F.when(F.col("depth") == level, _head(F.lit(level)))).join(full, "head", "left")
        further = F.when(F.length("path") > level * TURN, F.lit(level + 1))
        placed = moved.withColumn("depth", F.when(F.col("burst"), further).otherwise(F.col("depth"))).drop("head", "burst")
        level += 1


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, limit: int = CONTAINER) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text; turns are in order of ``turn``, null first,
    and equal ones in a fixed order of their own. A null role or text counts as empty, rows
    without conv_id are left out, and other columns are ignored. ``conversations`` may list
    further conv_id values, which have no turns. Without any conversation there are no nodes.

    Columns: conv_id (the least one with this beginning), depth (turns), parent_conv_id
    (null for the root), n_convs, n_children, n_leaves (below or at the node), saved_tokens
    (bytes of text that conversations repeat here and below), ends_sha256 (of the ids of the
    conversations that end here, ascending, joined by commas). Up to ``limit`` distinct
    conversations are swept by one task at a time.
    """
    placed, levels = _burst(stored(conversation_paths(turns, conversations), "conversation-paths"), limit)

    def sweep_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes() -> Iterator[tuple]:
            for _, container in groupby(_rows(batches), key=lambda row: row[0]):
                yield from sweep(row[1:] for row in container)
        return _in_batches(nodes(), NODES)

    held = placed.where("depth is not null").withColumn("head", _head(F.col("depth")))
    swept = stored(held.repartition("head").sortWithinPartitions("head", "path")
                   .select("head", "depth", "path", "sizes", "n_convs", "conv_id", "ends_sha256")
                   .mapInArrow(sweep_all, NODES), "trie-nodes")

    # what burst heads are made of: paths that end there, and the nodes one level below
    above = F.expr(f"substring(head, 1, length(head) - {TURN})")
    parts = placed.where("depth is null").select(
        F.col("path").alias("head"), "sizes", "conv_id", "n_convs", "ends_sha256",
        *[F.lit(0).cast("long").alias(c) for c in SUMS[1:]])

    def passed_up(nodes: DataFrame) -> DataFrame:
        return nodes.select(above.alias("head"), "sizes", "conv_id", "n_convs", F.lit(None).cast("string").alias("ends_sha256"),
                            F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")

    heads = swept.where("head is not null")
    tops = None
    for depth in reversed(range(levels)):
        at_level = F.length("head") == depth * TURN
        below = passed_up(heads.where(F.length("head") == (depth + 1) * TURN))
        if tops is not None:
            below = below.unionByName(passed_up(tops.where(F.length("head") == (depth + 1) * TURN)))
        size = F.element_at("sizes", depth) if depth else F.lit(0)
        level = (parts.where(at_level).unionByName(below).groupBy("head")
                 .agg(F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"),
                      F.max("ends_sha256").alias("ends_sha256"), *[F.sum(c).alias(c) for c in SUMS])
                 .select("conv_id", F.lit(depth).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
                         "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
                         (F.col("saved_tokens") + (F.col("n_convs") - 1) * size).alias("saved_tokens"),
                         F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"), "head", "sizes"))
        tops = stored(level if tops is None else tops.unionByName(level), "trie-tops")

    parents = tops.select(F.col("head").alias("_above"), F.col("conv_id").alias("_parent"))
    linked = (heads.unionByName(tops.where("depth > 0")).withColumn("_above", above).join(parents, "_above")
              .withColumn("parent_conv_id", F.col("_parent")))
    return (swept.where("head is null").unionByName(linked.select(*swept.columns)).unionByName(tops.where("depth = 0"))
            .drop("head", "sizes"))
