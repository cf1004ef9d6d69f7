"""Removal of passages that repeat anywhere in a collection.

Every string of 100 bytes that also starts earlier in the collection is
removed.  Suffix arrays find such strings, each over one shard of the places
where a repeat is possible:

1. Each string of 100 bytes is marked by the least hashed 32 bytes in it.
   Neighbouring strings mostly share their mark and form a run; equal strings
   have equal marks, so a run whose mark occurs once has no repeats.
2. The runs left are cut out as pieces.  Equal pieces keep their earliest
   copy; the others are repeats as a whole.
3. Pieces with equal marks meet in one shard, whose suffix array puts equal
   strings side by side.  All but the earliest are repeats.

Marks found in very many places would make an unbounded shard, so their runs
are cut into single strings that are dealt out by their own bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from avitrend.llm.common import packed, text_slices, unpacked
from avitrend.llm.suffixes import gram_hashes, permuted_common_prefixes, suffix_array
from avitrend.session import materialize

#: Bytes in a string that must not repeat.
LENGTH = 100
#: Bytes in a mark; a power of two.
MARK = 32

#: Marks with more runs than this, and more than one in HOT_SHARE of all runs, are dealt out string by string.
HOT_RUNS = 20_000
HOT_SHARE = 100_000

#: Runs and pieces that a task gathers before it passes them on, and bytes sorted at one time.
TASK_RUNS = 4_000_000
TASK_PIECES = 200_000
SHARD_BYTES = 1 << 20

LOWEST = -(1 << 63)
KEY = ["place", "version"]
RUN_SCHEMA = "mark long, place long, version int, start int, strings int, known boolean"
PIECE_SCHEMA = "mark long, place long, version int, start int, strings int, piece binary"
SPAN_SCHEMA = "place long, version int, start int, strings int"
SUMMARY = T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                        T.StructField("kept_sha256", T.StringType())])


def _runs(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """mark, first start and number of strings of the runs in joined texts that end at ``ends``."""
    marks = gram_hashes(text, [MARK])[MARK]
    count = len(text) - LENGTH + 1
    if count <= 0:
        return (np.empty(0, np.int64),) * 3
    least = (marks & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(marks), dtype=np.uint64)
    width, window = 1, LENGTH - MARK + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:count], least[window - width:window - width + count])
    mark_at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Strings that would cross the end of a text belong to no run.
    outside = np.zeros(count + 1, np.int32)
    np.add.at(outside, np.clip(ends - LENGTH + 1, np.concatenate(([0], ends[:-1])), count), 1)
    np.add.at(outside, np.minimum(ends, count), -1)
    inside = np.cumsum(outside[:-1]) == 0
    change = np.flatnonzero((np.diff(mark_at, prepend=-1) != 0) | (np.diff(inside, prepend=False) != 0))
    length = np.diff(np.append(change, count))
    change, length = change[inside[change]], length[inside[change]]
    return marks[mark_at[change]].view(np.int64), change, length


def _mark_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of a task's texts; marks that occur twice in the task are known to repeat."""
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
    names = [part.split()[0] for part in RUN_SCHEMA.split(", ")]

    def passed_on(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        mark, place, version, start, strings = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(mark, kind="stable")
        new = np.append(True, mark[order][1:] != mark[order][:-1])
        group = np.cumsum(new) - 1
        known = np.zeros(len(mark), bool)
        known[order] = np.bincount(group)[group] > 1
        # One run without strings tells other tasks of each mark that is known here.
        told = order[new & known[order]]
        columns = [np.concatenate((own, more)) for own, more in (
            (mark, mark[told]), (place, place[told]), (version, version[told]), (start, start[told]),
            (strings, np.zeros(len(told), int)), (known, np.zeros(len(told), bool)))]
        for at in range(0, len(columns[0]), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 100_000], k) for c, k in zip(columns, kinds)], names)

    parts, held = [], 0
    for batch in text_slices(batches):
        texts = [(text or "").encode() for text in batch.column("text").to_pylist()]
        ends = np.cumsum([len(text) for text in texts])
        if len(ends) and ends[-1]:
            mark, at, strings = _runs(np.frombuffer(b"".join(texts), np.uint8), ends)
            owner = np.searchsorted(ends, at, side="right")
            parts.append((mark, batch.column("place").to_numpy()[owner], batch.column("version").to_numpy()[owner],
                          at - np.concatenate(([0], ends[:-1]))[owner], strings))
            held += len(mark)
        if held > TASK_RUNS:
            yield from passed_on(parts)
            parts, held = [], 0
    if held:
        yield from passed_on(parts)


def _cut_pieces(hot: frozenset[int]):
    """Cut repeated runs out of their texts; what equals an earlier piece of the task is settled."""
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    names = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[tuple, tuple] = {}
        settled: list[tuple] = []

        def passed_on() -> Iterator[pa.RecordBatch]:
            rows = [(mark, *where, strings, piece) for (mark, strings, piece), where in first.items()] + settled
            for at in range(0, len(rows), 20_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[at:at + 20_000]), kinds)], names)
            first.clear()
            settled.clear()

        for batch in batches:
            for place, version, text, runs in zip(*(batch.column(c) for c in (*KEY, "text", "runs"))):
                if not runs.is_valid:
                    continue
                data, place, version = text.as_py().encode(), place.as_py(), version.as_py()
                fields = runs.values
                for mark, start, strings in zip(*(fields.field(c).to_pylist() for c in ("mark", "start", "strings"))):
                    some = [(mark, start, strings)] if mark not in hot else [
                        (xxhash.xxh64_intdigest(data[at:at + LENGTH]) - (1 << 63), at, 1) for at in range(start, start + strings)]
                    gone = [place, version, start, 0]  # neighbouring repeats become one row
                    for mark_, at, count in some:
                        key, where = (mark_, count, data[at:at + count + LENGTH - 1]), (place, version, at)
                        other = first.setdefault(key, where)
                        if other > where:
                            first[key] = where
                            settled.append((None, *other, count, None))
                        elif other < where:
                            if gone[2] + gone[3] != at:
                                if gone[3]:
                                    settled.append((None, *gone, None))
                                gone[2:] = at, 0
                            gone[3] += count
                    if gone[3]:
                        settled.append((None, *gone, None))
                if len(first) + len(settled) > TASK_PIECES:
                    yield from passed_on()
        yield from passed_on()
    return cut


def _copies(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which pieces are the earliest of their bytes, and which equal one that starts earlier.

    Rows equal in doc_id and text have the same pieces at the same place,
    which count once; the others are neither.
    """
    piece = table["piece"].combine_chunks().dictionary_encode().indices.to_numpy()
    where = [table[c].to_numpy() for c in (*KEY, "start")]
    order = np.lexsort([*reversed(where), piece])
    new = np.any([np.diff(column[order], prepend=column[order[:1]] - 1) != 0 for column in (piece, *where)], axis=0)
    order = order[new]
    first, later = np.zeros((2, len(piece)), bool)
    first[order] = np.diff(piece[order], prepend=-1) != 0
    later[order] = ~first[order]
    return first, later


def _repeats(table: pa.Table) -> tuple[np.ndarray, ...]:
    """place, version, start and number of the repeated strings in the pieces of whole shards."""
    place, version, start, strings = (table[c].to_numpy() for c in (*KEY, "start", "strings"))
    size = strings + LENGTH
    ends = np.cumsum(size)
    text = np.frombuffer(b"\0".join(table["piece"].to_pylist()) + b"\0", np.uint8).astype(np.int64) + 2
    text[ends - 1] = 1  # between pieces
    text = np.append(text, 0)
    suffixes = suffix_array(text, LENGTH)
    shared = permuted_common_prefixes(text, suffixes, LENGTH)
    owner = np.repeat(np.arange(len(size)), size)
    offset = np.arange(len(owner)) - np.repeat(ends - size, size)
    # When a string starts, as one number: the rank of its text, then its place there.
    text_rank = np.unique(np.rec.fromarrays([place, version]), return_inverse=True)[1]
    when = (text_rank[owner] << 32) + start[owner] + offset
    suffixes = suffixes[suffixes < len(owner)]
    suffixes = suffixes[offset[suffixes] < strings[owner[suffixes]]]
    heads = np.flatnonzero(np.append(True, shared[suffixes[1:]] < LENGTH))
    earliest = np.minimum.reduceat(when[suffixes], heads)
    repeated = np.zeros(len(owner), bool)
    repeated[suffixes] = when[suffixes] > np.repeat(earliest, np.diff(np.append(heads, len(suffixes))))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], repeated, [False])).astype(np.int8)))
    at, past = edges[::2], edges[1::2]
    return place[owner[at]], version[owner[at]], start[owner[at]] + offset[at], past - at


def _search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of whole marks; rows arrive sorted by mark, settled ones first."""
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
    names = [part.split()[0] for part in SPAN_SCHEMA.split(", ")]

    def shared(table: pa.Table) -> pa.Table:
        """The pieces whose mark has others too; no piece repeats within itself."""
        marks = table["mark"].to_numpy()
        new = np.flatnonzero(np.diff(marks, prepend=marks[:1] - 1))
        count = np.diff(np.append(new, len(marks)))
        return table.filter(pa.array(np.repeat(count > 1, count)))

    def search(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = shared(table)
        first, later = _copies(table)
        yield from table.filter(pa.array(later)).select(names).to_batches()
        table = shared(table.filter(pa.array(first)))
        if len(table):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(_repeats(table), kinds)], names)

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        settled = batch.column("mark").null_count
        if settled:
            yield batch.slice(0, settled).select(names)
        for at in range(settled, batch.num_rows, 4096):
            held.append(batch.slice(at, 4096))
            size += held[-1].nbytes
            if size > SHARD_BYTES:
                table = pa.Table.from_batches(held)
                marks = table["mark"].to_numpy()
                whole = int(np.searchsorted(marks, marks[-1]))  # the last mark may go on
                yield from search(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                size = 0
    if held:
        yield from search(pa.Table.from_batches(held))


def _keyed(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.coalesce("doc_id", F.lit(LOWEST)).alias("place"), F.hash(text).alias("version"), text.alias("text"))


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """The repeated strings of each text (place, version, text) that has any.

    Returns place, version and spans: for each run of repeated strings its
    first start and the number of strings.
    """
    runs = keyed.mapInArrow(_mark_runs, RUN_SCHEMA).withColumn(
        "shard", F.when(F.col("known"), F.xxhash64(*KEY, "start")).otherwise(F.col("mark")))
    runs = materialize(runs.withColumn("met", F.expr("count(*) over (partition by shard)"))
                       .where("strings > 0 and (known or met > 1)").select("mark", *KEY, "start", "strings"), "repeated-runs")
    total = runs.count()
    counts = runs.groupBy("mark").count().where(F.col("count") > max(HOT_RUNS, total // HOT_SHARE))
    hot = frozenset(row.mark for row in counts.collect())  # fewer than HOT_SHARE
    of_text = runs.groupBy(*KEY).agg(F.collect_list(F.struct("mark", "start", "strings")).alias("runs"))
    pieces = (keyed.join(of_text, KEY, "left").select(*KEY, "text", "runs").mapInArrow(_cut_pieces(hot), PIECE_SCHEMA)
              .withColumn("shard", F.coalesce("mark", F.xxhash64(*KEY, "start"))))
    found = (pieces.repartition("shard").drop("shard").sortWithinPartitions(F.asc_nulls_first("mark"))
             .mapInArrow(_search_shards, SPAN_SCHEMA))
    return found.groupBy(*KEY).agg(F.collect_list(F.struct("start", "strings")).alias("spans"))


def removed_bytes(spans, size: int) -> list[tuple[int, int]]:
    """Start and end of the maximal removed runs in a text of ``size`` bytes."""
    merged: list[list[int]] = []
    for start, strings in sorted((span["start"], span["strings"]) for span in spans):
        end = min(start + strings + LENGTH - 1, size)
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [tuple(run) for run in merged]


def _keep(data: bytes, runs: list[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for start, end in runs:
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]])


@F.pandas_udf(SUMMARY)
def _summary(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans):
        data = text.encode()
        runs = removed_bytes(found, len(data)) if found is not None else []
        rows.append((sum(end - start for start, end in runs), len(runs), hashlib.sha256(_keep(data, runs)).hexdigest()))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256"])


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the repeated runs, which are narrowed to whole characters."""
    kept = []
    for text, found in zip(texts, spans):
        if found is None or text is None:
            kept.append(text)
            continue
        data = text.encode()
        runs = []
        for start, end in removed_bytes(found, len(data)):
            while start < end and data[start] & 0xC0 == 0x80:
                start += 1
            while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
                end -= 1
            runs.append((start, end))
        kept.append(_keep(data, runs).decode())
    return pd.Series(kept, dtype=object)


def repeat_summary(documents: DataFrame) -> DataFrame:
    """What is left of every document without strings of 100 bytes that also start earlier.

    Earlier means a smaller doc_id, or the same document and an earlier
    start.  Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256.  A
    null text counts as empty, and a null doc_id comes before all others.
    Rows equal in doc_id and text count as one document and get one result;
    those equal in doc_id only are ordered by a hash of the text.  Texts of
    fewer than 100 bytes stay whole.  An empty table gives no rows.
    """
    keyed = _keyed(documents)
    found = keyed.join(repeated_spans(keyed), KEY, "left").withColumn("left", _summary("text", "spans"))
    return found.select(F.nullif("place", F.lit(LOWEST)).alias("doc_id"),
                        F.octet_length("text").cast("long").alias("n_bytes"), "left.*")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """The documents with such strings cut from their texts, n_chars brought up to date.

    A cut that would split a character leaves it.  A text of repeats only
    becomes empty; null texts stay null.  An empty table stays empty.
    """
    keyed = _keyed(documents)
    spans = materialize(repeated_spans(keyed), "repeated-spans").select(
        F.col("place").alias("_place"), F.col("version").alias("_version"), F.col("spans").alias("_spans"))
    text = F.coalesce("text", F.lit(""))
    own = [name for name in ("doc_id", "text", "n_chars") if name in documents.columns]
    found = packed(documents, *own).join(spans, (F.coalesce("doc_id", F.lit(LOWEST)) == F.col("_place")) & (F.hash(text) == F.col("_version")), "left")
    cut = found.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(_without("text", "_spans")))
    if "n_chars" in documents.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast("long"))
    return unpacked(cut, documents.columns, *own)
