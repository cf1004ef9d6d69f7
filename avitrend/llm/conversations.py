"""Prefix trie of conversations: what many of them have in common from the start on.

Every turn is known by a 128-bit id of its role and text, so a conversation is
a row of ids.  The rows are dealt out by range, and each task sorts its own as
padded matrices.  Where a column differs from the row before, new nodes start
there and in all columns after it, which gives the nodes of every depth and
their totals.  Only the nodes on the first and last path of a range can go on
in another one.  Their totals are parts that add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avitrend.session import materialize

#: Ids in one padded matrix at most, apart from the first turn of each row.
MATRIX_CELLS = 4_000_000
#: Stands where a conversation has no turn any more; no id is as small.
NO_TURN = -(1 << 63)

PART_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string, node binary, parent binary, ends array<long>")
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _common(left: str, right: str) -> Column:
    """Turns that two rows of ids share from the start on; -1 without a second row."""
    differs = F.zip_with(left, right, lambda a, b: ~a.eqNullSafe(b))
    at = F.array_position(differs, True)
    ids = F.when(at == 0, F.size(left)).otherwise(at - 1)
    return F.coalesce(F.floor(ids / 2), F.lit(-1)).cast("long")


def _conversation_rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ids = [F.greatest(h, F.lit(NO_TURN + 1)) for h in (F.xxhash64(role, text), F.xxhash64(F.lit(1), role, text))]
    turn = F.struct("turn", ids[0].alias("a"), ids[1].alias("b"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = (turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("one"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
            .select("conv_id", F.flatten(F.transform("all", lambda t: F.array(t.a, t.b))).alias("ids"),
                    F.transform("all", lambda t: t.words).alias("words")))
    if conversations is None:
        return rows
    named = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    none = F.array().cast("array<long>")
    return named.join(rows, "conv_id", "left").select("conv_id", F.coalesce("ids", none).alias("ids"),
                                                      F.coalesce("words", none).alias("words"))


def _ids_digest(ids: Iterable[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


class _Trie:
    """Nodes of the conversations of one range, parents before their children."""

    def __init__(self, table: pa.Table):
        ids, words = (pa.concat_arrays(table.column(name).chunks) for name in ("ids", "words"))
        self.conv = table.column("conv_id").to_numpy()
        self.length = pc.list_value_length(words).to_numpy().astype(np.int64)
        self.ids, self.words = ids.flatten().to_numpy().reshape(-1, 2), words.flatten().to_numpy()
        self.start = np.cumsum(self.length) - self.length
        self.levels: list[tuple[np.ndarray, ...]] = []
        self.ends: dict[int, list[int]] = {}
        self.size = 0
        self.node_of = np.full(len(self.conv), -1)  # the deepest node of each row so far
        self._build()
        self.first_conv, self.depth, self.parent, self.n_convs, self.last_words = map(np.concatenate, zip(*self.levels))

    def _matrix(self, rows: np.ndarray, depth: int, width: int) -> np.ndarray:
        """The ids of ``width`` turns after ``depth``, padded: rows x turns x 2."""
        at = depth + np.arange(width)
        there = at < self.length[rows][:, None]
        found = np.full((len(rows), width, 2), NO_TURN)
        found[there] = self.ids[(self.start[rows][:, None] + at)[there]]
        return found

    def _add_level(self, depth: int, rows: np.ndarray, starts: np.ndarray) -> None:
        heads = np.flatnonzero(starts)
        lead = rows[heads]
        words = self.words[self.start[lead] + depth - 1] if depth else np.zeros(len(heads), np.int64)
        self.levels.append((np.minimum.reduceat(self.conv[rows], heads), np.full(len(heads), depth), self.node_of[lead],
                            np.diff(heads, append=len(rows)), words))
        node = self.size + np.cumsum(starts) - 1
        self.node_of[rows] = node
        self.size += len(heads)
        done = self.length[rows] == depth
        if done.any():
            cuts = np.flatnonzero(np.diff(node[done])) + 1
            for one, convs in zip(node[done][np.append(0, cuts)].tolist(), np.split(self.conv[rows[done]], cuts)):
                self.ends[one] = np.sort(convs).tolist()

    def _build(self) -> None:
        rows, depth = np.arange(len(self.conv)), 0
        self._add_level(0, rows, rows == 0)
        while len(rows := rows[self.length[rows] > depth]):
            width = int(min(self.length[rows].max() - depth, max(1, MATRIX_CELLS // len(rows))))
            block = self._matrix(rows, depth, width)
            order = np.lexsort((*block.reshape(len(rows), -1).T[::-1], self.node_of[rows]))
            rows, block = rows[order], block[order]
            changed = np.ones((len(rows), width), bool)
            changed[1:] = (block[1:] != block[:-1]).any(axis=2)
            changed[1:, 0] |= np.diff(self.node_of[rows]) != 0
            new = np.logical_or.accumulate(changed, axis=1)
            for column in range(width):
                there = block[:, column, 0] != NO_TURN
                self._add_level(depth + column + 1, rows[there], new[there, column])
            depth += width

    def path(self, conv_id: int, depth: int) -> dict[int, bytes]:
        """The nodes of a conversation down to ``depth``, each with a digest of the turns that lead there."""
        row = int(np.flatnonzero(self.conv == conv_id)[0])
        digest = hashlib.blake2b(digest_size=16)
        names = [digest.digest()]
        for turn in self.ids[self.start[row]:self.start[row] + depth]:
            digest.update(turn.tobytes())
            names.append(digest.digest())
        node, found = int(self.node_of[row]), {}
        while node >= 0:
            if self.depth[node] <= depth:
                found[node] = names[self.depth[node]]
            node = int(self.parent[node])
        return found


def _range_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one range; those that go on in another range carry a name, and their totals are parts."""
    trie = _Trie(table)
    edge = {name: table.column(name)[0].as_py() for name in ("before", "after", "first", "last")}
    from_before = trie.path(edge["first"], edge["before"]) if edge["before"] >= 0 else {}
    goes_on = trie.path(edge["last"], edge["after"]) if edge["after"] >= 0 else {}
    names = from_before | goes_on
    begins, stops, shared = np.ones(trie.size, bool), np.ones(trie.size, bool), np.zeros(trie.size, bool)
    begins[list(from_before)], stops[list(goes_on)], shared[list(names)] = False, False, True

    parent, inner = trie.parent, trie.parent >= 0
    all_children, children = np.zeros(trie.size, np.int64), np.zeros(trie.size, np.int64)
    np.add.at(all_children, parent[inner], 1)
    np.add.at(children, parent[inner], begins[inner].astype(np.int64))
    leaves = ((all_children == 0) & stops).astype(np.int64)
    saved = (trie.n_convs - begins) * trie.last_words
    edges = np.append(np.flatnonzero(np.diff(trie.depth, prepend=-1)), trie.size)
    for a, b in zip(edges[1:-1][::-1].tolist(), edges[2:][::-1].tolist()):
        np.add.at(leaves, parent[a:b], leaves[a:b])
        np.add.at(saved, parent[a:b], saved[a:b])

    nobody, nodes = _ids_digest([]), range(trie.size)
    unknown = ~inner | shared[parent]
    return pa.table([
        pa.array(trie.first_conv), pa.array(trie.depth), pa.array(trie.first_conv[parent], mask=unknown), pa.array(trie.n_convs),
        pa.array(children), pa.array(leaves), pa.array(saved),
        pa.array([None if i in names else _ids_digest(trie.ends[i]) if i in trie.ends else nobody for i in nodes], pa.string()),
        pa.array(map(names.get, nodes), pa.binary()), pa.array(map(names.get, parent.tolist()), pa.binary()),
        pa.array([trie.ends.get(i) if i in names else None for i in nodes], pa.list_(pa.int64()))],
        names=[column.split()[0] for column in PART_SCHEMA.split(", ")])


def _digest_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same node, read as a stream."""
    node, digest = None, None
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        names, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        for name, conv_id in zip(names, ids):
            if name == node:
                digest.update(b",%d" % conv_id)
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(b"%d" % conv_id)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns of ``turns`` (conv_id, turn, role, text) as a node.

    A conversation's turns come in the order of ``turn``, null first; a null
    role or text counts as empty.  Turns without a conv_id belong to no
    conversation and are left out; a turn held twice counts twice.
    ``conversations`` names further conv_ids that may have no turns; these are
    members of the root only.  Without conversations there are no nodes.

    Returns for each node: conv_id, its smallest member; depth, its number of
    turns; parent_conv_id; n_convs, its members; n_children; n_leaves and
    saved_tokens, over the nodes below it and itself, where saved are the
    words that all members but one share; ends_sha256, a digest of the
    members that end here, in order.
    """
    rows = materialize(_conversation_rows(turns, conversations).repartitionByRange("ids", "conv_id")
                       .withColumn("range", F.spark_partition_id()), "conversation-ranges")
    in_order = Window.orderBy("range")
    one = F.struct("ids", "conv_id")
    edges = (rows.groupBy("range").agg(F.min(one).alias("first"), F.max(one).alias("last"))
             .select("range", F.col("first.ids").alias("a"), F.col("last.ids").alias("z"),
                     F.lag("last.ids").over(in_order).alias("y"), F.lead("first.ids").over(in_order).alias("b"),
                     F.col("first.conv_id").alias("first"), F.col("last.conv_id").alias("last"))
             .select("range", _common("a", "y").alias("before"), _common("z", "b").alias("after"), "first", "last"))
    parts = materialize(rows.join(edges, "range").groupBy("range").applyInArrow(_range_nodes, PART_SCHEMA), "conversation-nodes")

    split = parts.where(F.col("node").isNotNull())
    ends = (split.select("node", F.explode("ends").alias("conv_id")).repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_digest_runs, "node binary, ends_sha256 string"))
    totals = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    joined = materialize(split.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"),
                                                            *(F.sum(name).alias(name) for name in totals))
                         .join(ends, "node", "left")
                         .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
                         .withColumn("parent_conv_id", F.lit(None).cast("long")), "shared-nodes")
    columns = [*NODE_COLUMNS, "parent"]
    nodes = parts.where(F.col("node").isNull()).select(*columns).unionByName(joined.select(*columns))
    known = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    return (nodes.join(known, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
            .select(*NODE_COLUMNS))
