"""Balanced shards: groups of equal texts dealt out by largest differencing.

The differencing method of Karmarkar and Karp starts with one partial
partition per group.  It keeps taking the two whose shards differ most in
size and joins them in opposite order, largest shard of one with smallest of
the other, until one partition is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avitrend.llm.common import gapless_ranks
from avitrend.session import materialize

GROUP_SCHEMA = "text_key binary, part long, label int, bytes long"

#: Groups differenced at one time, which bounds what a task holds.
GROUPS_AT_ONCE = 200_000


def difference(partials: list[list[tuple[int, int]]], ways: int) -> dict[int, int]:
    """Join partial partitions into one; returns the shard of each item.

    A partial partition lists up to ``ways`` shards as (size, item); items
    are distinct non-negative numbers.
    """
    follow: dict[int, int] = {}
    heap = []
    for i, partial in enumerate(partials):
        bins = sorted(((size, item, item) for size, item in partial), key=itemgetter(0), reverse=True)
        bins += [(0, -1, -1)] * (ways - len(bins))
        heap.append((bins[-1][0] - bins[0][0], i, bins))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, wide = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        bins = []
        for (size, first, last), (more, first2, last2) in zip(wide, reversed(other)):
            if first < 0:
                first, last = first2, last2
            elif first2 >= 0:
                follow[last] = first2
                last = last2
            bins.append((size + more, first, last))
        bins.sort(key=itemgetter(0), reverse=True)
        heapq.heappush(heap, (bins[-1][0] - bins[0][0], i, bins))
    shard_of = {}
    for shard, (_, item, _) in enumerate(heap[0][2] if heap else []):
        while item >= 0:
            shard_of[item] = shard
            item = follow.get(item, -1)
    return shard_of


def _deal_parts(ways: int, at_once: int):
    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                room = at_once - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(held[-1].num_rows)
                if held[-1].num_rows == room:
                    yield pa.Table.from_batches(held)
                    held = []
        if held:
            yield pa.Table.from_batches(held)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for part, table in enumerate(parts(batches), first):
            labels = difference([[(size, i)] for i, size in enumerate(table["bytes"].to_pylist())], ways)
            yield from (table.add_column(1, "part", pa.array(np.full(len(table), part, np.int64)))
                        .add_column(2, "label", pa.array([labels[i] for i in range(len(table))], pa.int32()))
                        .to_batches(max_chunksize=50_000))
    return deal


def balanced_shards(documents: DataFrame, ways: int = 16, groups_at_once: int = GROUPS_AT_ONCE) -> DataFrame:
    """Put every document into one of ``ways`` shards of nearly equal bytes.

    Equal texts form one group and stay together.  A document weighs its
    UTF-8 bytes plus one; a null text counts as an empty one.  Tasks
    difference ``groups_at_once`` groups at a time; only the ``ways`` totals of
    each such part reach the driver, which differences those in turn.

    Returns doc_id, size, text_crc32, shard and slot (from 0 without gaps in
    each shard).  Every row is placed, repeated doc_ids and null doc_ids too.
    An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    sized = materialize(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("text_key")), "shard-sizes")
    groups = materialize(sized.groupBy("text_key").agg(F.sum("size").alias("bytes")).sortWithinPartitions("text_key")
                         .mapInArrow(_deal_parts(ways, groups_at_once), GROUP_SCHEMA), "shard-groups")
    totals = groups.groupBy("part", "label").agg(F.sum("bytes").alias("bytes")).collect()
    partials: dict[int, list[tuple[int, int]]] = {}
    for row in sorted(totals):
        partials.setdefault(row.part, []).append((row.bytes, row.part * ways + row.label))
    shard_of = difference(list(partials.values()), ways)
    spark = documents.sparkSession
    places = spark.createDataFrame([(item // ways, item % ways, shard) for item, shard in shard_of.items()],
                                   "part long, label int, shard int")
    dealt = groups.join(F.broadcast(places), ["part", "label"]).select("text_key", "shard")
    placed = materialize(sized.join(dealt, "text_key").drop("text_key"), "shard-places")
    return gapless_ranks(placed, ["shard"], ["doc_id", "text_crc32"], "slot")
