"""Records of delimited text whose quoted fields may hold line breaks.

Spark cuts large files into splits without regard to quotes, so a line may be
the middle of a field.  Whether it is depends on all lines before it, but only
through one bit: whether the split began inside a quoted field.  Each split is
therefore read for both cases first, the right case of each follows from the
splits before it, and then every split puts its own records together.  Only a
record that goes on in the next split meets its other part in a shuffle.

A quote opens a field only at the field's start and is doubled inside it;
elsewhere it is an ordinary character.  Empty lines between records are left
out.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_closing = re.compile(r'[^"]*+(?:""[^"]*+)*+"')


def quote_state(sep: str) -> Callable[[str, bool], bool]:
    """A function that tells whether a line ends inside a quoted field, given how it begins."""
    opening = re.compile(f'(?:^|{re.escape(sep)})"')

    def after(line: str, inside: bool) -> bool:
        at = 0
        while True:
            found = (_closing.match if inside else opening.search)(line, at)
            if found is None:
                return inside
            at, inside = found.end(), not inside
    return after


class _Lines:
    """Consecutive lines of one split; only those with a quote are looked at one by one."""

    def __init__(self, values: pa.Array):
        self.values = values
        self.filled = pc.greater(pc.binary_length(pc.utf8_rtrim(values, characters="\r")), 0).to_numpy(zero_copy_only=False)
        at = np.flatnonzero(pc.match_substring(values, '"').to_numpy(zero_copy_only=False))
        self.quoted = list(zip(at.tolist(), values.take(pa.array(at)).to_pylist()))

    def inside(self, begins: bool, after: Callable[[str, bool], bool]) -> np.ndarray:
        """Whether each line begins inside a quoted field, and last, whether the lines end in one."""
        turns = np.zeros(len(self.values) + 1, bool)
        turns[0] = state = begins
        for at, line in self.quoted:
            turns[at + 1] = after(line, state) != state
            state ^= bool(turns[at + 1])
        return np.logical_xor.accumulate(turns)


def _splits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, _Lines, dict]]:
    """Runs of lines of one split, with the split and the other columns of their first row."""
    for batch in batches:
        files, blocks = (batch.column(name).dictionary_encode().indices.to_numpy() for name in ("file", "block"))
        cuts = np.flatnonzero((np.diff(files, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0)).tolist()
        for start, end in zip(cuts, [*cuts[1:], batch.num_rows]):
            first = batch.slice(start, 1).to_pylist()[0]
            yield (first["file"], first["block"]), _Lines(batch.column("value").slice(start, end - start)), first


def _both_cases(sep: str):
    """For each split and beginning: records that start in it, and whether it ends inside a field."""
    after = quote_state(sep)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, list] = {}
        for split, lines, _ in _splits(batches):
            states, counts, header = found.setdefault(split, [[False, True], [0, 0], None])
            for case in (0, 1):
                inside = lines.inside(states[case], after)
                counts[case] += int((lines.filled & ~inside[:-1]).sum())
                states[case] = bool(inside[-1])
            if header is None and lines.filled.any():
                found[split][2] = lines.values[int(lines.filled.argmax())].as_py().rstrip("\r")
        yield pa.RecordBatch.from_pylist(
            [{"file": file, "block": block, "ends": states, "records": counts, "header": header}
             for (file, block), (states, counts, header) in found.items()],
            pa.schema([("file", pa.string()), ("block", pa.int64()), ("ends", pa.list_(pa.bool_())),
                       ("records", pa.list_(pa.int64())), ("header", pa.string())]))
    return read


def _right_case(splits: pa.Table) -> pa.Table:
    """Go through the splits of one file in order."""
    inside, number, rows, header = False, 0, [], None
    for row in splits.sort_by("block").to_pylist():
        header = header or row["header"]
        rows.append({"file": row["file"], "block": row["block"], "inside": inside, "number": number,
                     "cut": inside or row["ends"][inside]})
        number += row["records"][inside]
        inside = row["ends"][inside]
    for row in rows:
        row |= {"total": number, "header": header}
    return pa.Table.from_pylist(rows)


def _joined_lines(sep: str):
    """Records of each split: their number in the file and whether they lie wholly in the split."""
    after = quote_state(sep)
    schema = pa.schema([("file", pa.string()), ("block", pa.int64()), ("number", pa.int64()), ("record", pa.string()), ("whole", pa.bool_())])

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, inside, number, parts, whole = None, False, -1, [], True
        done: list[tuple] = []
        for now, lines, first in _splits(batches):
            if now != split:
                if parts:
                    done.append((*split, number, "\n".join(parts), False))
                split, inside, number, parts, whole = now, first["inside"], first["number"] - 1, [], not first["inside"]
            within = lines.inside(inside, after)
            starts = lines.filled & ~within[:-1]
            numbers = number + np.cumsum(starts)
            alone = starts & ~within[1:]
            for at in np.flatnonzero((starts | within[:-1]) & ~alone).tolist():
                parts.append(lines.values[at].as_py())
                if not within[at + 1]:
                    done.append((*split, int(numbers[at]), "\n".join(parts), whole))
                    parts, whole = [], True
            inside, number = bool(within[-1]), int(numbers[-1])
            count = int(alone.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(split[0], pa.string()), count), pa.repeat(pa.scalar(split[1], pa.int64()), count),
                 pa.array(numbers[alone], pa.int64()), lines.values.filter(pa.array(alone)).cast(pa.string()),
                 pa.repeat(True, count)], schema=schema)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
            done = []
        if parts:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*split, number, "\n".join(parts), False)))], schema)
    return join


def column_names(header: str, sep: str) -> list[str]:
    return next(csv.reader([header.removeprefix("\ufeff")], delimiter=sep))


def read_fields(spark: SparkSession, path: str, sep: str, types: dict[str, str] | None = None,
                position: str | None = None, **options: str) -> DataFrame:
    """The fields of all records in the files of ``path``, named by the files' headers.

    ``types`` gives the types of columns that are not text, ``position`` names
    a column for the place of each record over all files, from 0 and ordered
    by path, and ``options`` are those of Spark's reader for delimited text.
    Files may have their columns in different order.  A header is one line.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    cases = lines.mapInArrow(_both_cases(sep), "file string, block long, ends array<boolean>, records array<long>, header string")
    # One row for each split of the input: a few hundred bytes for 128 MB of text.
    splits = cases.groupBy("file").applyInArrow(
        _right_case, "file string, block long, inside boolean, number long, cut boolean, total long, header string").checkpoint()

    def parts(of: DataFrame) -> DataFrame:
        return lines.join(F.broadcast(of.select("file", "block", "inside", "number")), ["file", "block"]).mapInArrow(
            _joined_lines(sep), "file string, block long, number long, record string, whole boolean")
    cut = (parts(splits.where("cut")).where(~F.col("whole")).groupBy("file", "number")
           .agg(F.sort_array(F.collect_list(F.struct("block", "record"))).alias("parts"))
           .select("file", "number", F.array_join(F.transform("parts", lambda part: part.record), "\n").alias("record")))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = splits.groupBy("file").agg(F.max("total").alias("total"), F.max("header").alias("header")).select(
        "file", "header", F.coalesce(F.sum(F.greatest(F.col("total") - 1, F.lit(0))).over(earlier), F.lit(0)).alias("before"))
    records = (parts(splits).where("whole").select("file", "number", "record").unionByName(cut).where("number > 0")
               .join(F.broadcast(files), "file"))
    options = {"sep": sep, "quote": '"', "escape": '"', "maxColumns": "20480", **options}
    tables = []
    for header in sorted(row.header for row in files.where("header is not null").select("header").distinct().collect()):
        schema = ", ".join(f"`{name}` {(types or {}).get(name, 'string')}" for name in column_names(header, sep))
        fields = F.from_csv(F.rtrim("record", F.lit("\r")), schema, options).alias("fields")
        place = [(F.col("before") + F.col("number") - 1).alias(position)] if position else []
        tables.append(records.where(F.col("header") == header).select(fields, *place).select("fields.*", *([position] if position else [])))
    if not tables:
        return spark.createDataFrame([], ", ".join(f"`{n}` {t}" for n, t in {**(types or {}), **({position: "long"} if position else {})}.items()))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
