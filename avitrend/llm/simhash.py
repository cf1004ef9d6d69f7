"""SimHash near-duplicates, found through the pigeonring principle.

Cut two fingerprints into segments laid out on a ring.  If they differ in at
most ``k`` of all bits, then some segment starts a chain in which every run
of consecutive segments, however long, stays within its share of ``k``.  With
eight segments and three bits, the first two segments of that chain are equal
and the next three differ in one bit at most, so two of those three are equal
too.  Fingerprints meet where these 32 bits agree, are dropped where a chain
exceeds its share, and the full chain is the full Hamming distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avitrend.llm.common import packed, text_slices, unpacked
from avitrend.session import materialize

WORDS_IN_SHINGLE = 3
MAX_BITS = 3
SEGMENTS = 8
SEED = 42

_words = re.compile(rb"[^ \t-\r]+").findall


def fingerprint(text: str) -> int:
    """A bit is set if more than half of the shingles' hashes set it."""
    words = _words(text.encode().lower())
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(WORDS_IN_SHINGLE))) if len(words) >= WORDS_IN_SHINGLE else [words]
    hashes = np.array([xxhash.xxh64_intdigest(run, SEED) for run in map(b" ".join, runs)], "<u8")
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(hashes), bitorder="little").tobytes(), "little")


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        marks = np.array([fingerprint(text or "") for text in batch.column("text").to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), pa.array(marks.view(np.int64))],
                                         ["doc_id", "version", "mark"])


def simhash(documents: DataFrame) -> DataFrame:
    """doc_id, version and mark of every document.

    ``version`` is a hash that tells texts with one doc_id apart, ``mark`` the
    64-bit fingerprint as a signed number, 0 for a text without words.
    """
    return (documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
            .mapInArrow(_fingerprints, "doc_id long, version long, mark long"))


def _segment(values: np.ndarray, at: int) -> np.ndarray:
    return (values >> np.uint64(8 * (at % SEGMENTS))) & np.uint64(255)


#: The segments, counted from the start of the chain, in which fingerprints must agree.
CHAINS = [(start, equal) for start in range(SEGMENTS) for equal in ((2, 3), (2, 4), (3, 4))]


def _meeting_points(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = batch.column("mark").to_numpy().view(np.uint64)
        for at in range(0, len(marks), 50_000):
            some = marks[at:at + 50_000]
            for chain, (start, (one, other)) in enumerate(CHAINS):
                key = np.full(len(some), chain, np.uint64)
                for step in (0, 1, one, other):
                    key = key << np.uint64(8) | _segment(some, start + step)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(some.view(np.int64))], ["point", "mark"])


def _in_budget(differences: np.ndarray, start: int) -> np.ndarray:
    """Which differences keep every run from segment ``start`` within its share of the bits."""
    fits = np.ones(len(differences), bool)
    total = np.zeros(len(differences), np.int64)
    for length in range(1, SEGMENTS + 1):
        total += np.bitwise_count(_segment(differences, start + length - 1))
        fits &= total * SEGMENTS <= length * MAX_BITS
    return fits


def _spanning_links(marks: np.ndarray, start: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is near in a group, one for each mark reached.

    A mark that has been reached is never compared again, so a dense group of
    near copies takes few comparisons and gives one link for each member.
    """
    left = marks
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            mark = reached.pop()
            near = _in_budget(left ^ mark, start)
            if near.any():
                found = left[near]
                left = left[~near]
                for other in found:
                    yield int(mark), int(other)
                reached.extend(found)


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each meeting point; points arrive sorted and may cross batches."""
    def groups() -> Iterator[tuple[int, np.ndarray]]:
        point, parts = None, []
        for batch in batches:
            points, marks = batch.column("point").to_numpy(), batch.column("mark").to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.diff(points, prepend=points[:1] - 1))
            ends = np.append(starts[1:], len(points))
            for i in np.flatnonzero((ends - starts > 1) | (starts == 0) | (ends == len(points))):
                if points[starts[i]] != point:
                    if parts and sum(map(len, parts)) > 1:
                        yield point, np.concatenate(parts)
                    point, parts = points[starts[i]], []
                parts.append(marks[starts[i]:ends[i]])
        if parts and sum(map(len, parts)) > 1:
            yield point, np.concatenate(parts)

    links = []
    names = ["left", "right"]

    def batch_of() -> pa.RecordBatch:
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names)

    for point, marks in groups():
        links.extend(_spanning_links(marks, CHAINS[int(point) >> 32][0]))
        if len(links) > 100_000:
            yield batch_of()
            links = []
    yield batch_of()


def near_links(marks: DataFrame) -> DataFrame:
    """Links between distinct marks that connect all marks within ``MAX_BITS`` of each other.

    Returns left and right.  Marks that are near are connected, directly or
    through others that are near; not every near pair is listed.
    """
    points = marks.select("mark").distinct().mapInArrow(_meeting_points, "point long, mark long")
    return (points.repartition("point").sortWithinPartitions("point", "mark")
            .mapInArrow(_links, "left long, right long").distinct())


def connected(links: DataFrame) -> DataFrame:
    """The smallest member of each connected component: node and root.

    Large-star and small-star steps in turn: neighbours of a node are hung on
    its smallest neighbour until nothing changes.  Each round is stored, so a
    lost executor costs one round at most.
    """
    edges = materialize(links.select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("root"))
                        .where("node != root").distinct(), "links")
    before = None
    while True:
        both = edges.select("node", "root").union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = materialize(both.join(least, "node").where("root > node")
                            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct(), "large-star")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        joined = large.join(least, "node")
        edges = materialize(joined.select("node", F.col("least").alias("root"))
                            .union(joined.where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root")))
                            .distinct(), "small-star")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state


def _grouped(marked: DataFrame) -> DataFrame:
    """``marked`` with component_id, the smallest doc_id in reach of each row's mark."""
    marks = materialize(marked.groupBy("mark").agg(F.min("doc_id").alias("first")), "simhash-marks")
    tree = connected(near_links(marks))
    placed = marks.join(tree.withColumnRenamed("node", "mark"), "mark", "left").select(
        "mark", "first", F.coalesce("root", "mark").alias("root"))
    component = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = materialize(placed.join(component, "root").select("mark", "component_id"), "simhash-groups")
    return marked.join(groups, "mark")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The near-duplicate group of every document.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that can be reached through fingerprints that differ in at most
    three bits.  Equal fingerprints are compared once.  A null text counts as
    empty; texts without words share the fingerprint zero.  Rows with null or
    repeated doc_ids are kept.  An empty table gives no rows.
    """
    return _grouped(materialize(simhash(documents), "simhash")).select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(documents: DataFrame) -> DataFrame:
    """The documents without the near-duplicates of an earlier one: the smallest doc_id of each group stays.

    Where several texts share a doc_id, each is judged by its own group, so no
    group is lost.  Rows that repeat the doc_id that stays, and documents
    without doc_id, stay.  An empty table stays empty.
    """
    marked = materialize(simhash(documents), "simhash")
    extra = _grouped(marked).where("doc_id != component_id").select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_version")).distinct()
    kept = packed(documents, "doc_id", "text").join(
        extra, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_version")), "left_anti")
    return unpacked(kept, documents.columns, "doc_id", "text")
