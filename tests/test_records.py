"""Delimited text with separators, quotes and line breaks inside its fields."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pytest
from avitrend.plans.census import Census
from avitrend.sources.delimited import read_delimited_export, write_delimited
from avitrend.sources.records import _Lines, quote_state, read_fields
from avitrend.sources.tables import EVENT_COLUMNS, OCCURRENCE_COLUMNS, ddl
from tests.oracle import spark_rows

# Made-up fields that are hard to take apart.
FIELDS = ["a", "x\ty", 'q"x', '"lead', 'tail"', "l1\nl2", "l1\r\nl2\n\n", "r\rx", "\n", "  pad ", "é鳥\x85", '""', 'a"\n"b\t"\n', "\\", "1\t\"2\"\n3"]


def _quoted(field: str) -> str:
    return '"' + field.replace('"', '""') + '"' if any(c in field for c in '\t\n\r"') else field


def test_state_after_a_line():
    after = quote_state("\t")
    assert not after('5" pipe\tx', False) and after('a\t"b', False) and not after('a\t"b"\t"c""d"', False)
    assert after("b", True) and not after('b"\tc', True) and after('b"\t"c', True) and after('b""', True)


@pytest.mark.parametrize("split_bytes", ["134217728", "16", "61"])
def test_records_across_splits_and_files(spark, tmp_path, split_bytes):
    draw = random.Random(7)
    expected = []
    for part in range(3):
        names = ["one", "two", "three"] if part < 2 else ["three", "one", "two"]
        rows = [[draw.choice(FIELDS) for _ in names] for _ in range(40 * (part != 1))]
        expected += [dict(zip(names, row)) for row in rows]
        text = "\n".join("\t".join(map(_quoted, row)) + "\n" * (i % 5 == 0) for i, row in enumerate([names, *rows]))
        (tmp_path / f"part-{part}.txt").write_text(text + "\n" * (part == 0), encoding="utf-8", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = read_fields(spark, str(tmp_path), "\t", position="at").orderBy("at").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["at"] for r in rows] == list(range(80))
    assert [{name: r[name] for name in ("one", "two", "three")} for r in rows] == expected


def test_lines_that_end_in_carriage_returns(spark, tmp_path):
    (tmp_path / "a.txt").write_text('n,v\r\n1,"x\r\ny"\r\n2,z\r\n', encoding="utf-8", newline="")
    rows = read_fields(spark, str(tmp_path), ",", {"n": "int"}).collect()
    assert sorted(map(tuple, rows)) == [(1, "x\r\ny"), (2, "z")]


def test_export_keeps_line_breaks_and_missing_values(spark, tmp_path):
    rows = spark.createDataFrame([(field, i / 3, None if i % 2 else "") for i, field in enumerate(FIELDS)], "name string, value double, gap string")
    write_delimited(rows, str(tmp_path / "out"))
    assert sorted(spark_rows(read_delimited_export(spark, str(tmp_path / "out"), rows.schema)), key=str) == sorted(spark_rows(rows), key=str)


@pytest.fixture(scope="module")
def odd_names(spark, tmp_path_factory):
    """A census with made-up names that are empty, all digits, or hold line breaks."""
    folder = str(tmp_path_factory.mktemp("odd-names"))
    day = dt.datetime(2020, 5, 6, 7, 8, 9, 123456)
    names = [("Avis\nuna", "007"), ('Avis "duo"', ""), ("Avis\ttres", None), ("Avis una", "12")]
    events = [(i, f"v{i}", "A1", f"{2010 + i % 4}/1/2", "30 observer-minutes", 1.5, "ha", 1.0, 2.0, None, "two\nlines, \"said\"", day) for i in range(12)]
    records = [(i, f"r{i}", f"v{i % 12}", "X、Y", i % 7, *names[i % 4], day, None) for i in range(60)]
    spark.createDataFrame(events, ddl(EVENT_COLUMNS)).write.parquet(f"{folder}/dwc_event.parquet")
    spark.createDataFrame(records, ddl(OCCURRENCE_COLUMNS)).write.parquet(f"{folder}/dwc_occurrence.parquet")
    for name, columns in {"dwc_measurement": "lineNumber long, eventID string", "site_alias": "locationID string, sampleAreaID string",
                          "site_history": "ruleOrder int, sampleAreaID string, fromYear int, toYear int, verbatimSiteNames string",
                          "site_habitat": "locationID string, targetHabitatScope string"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_lines_begin_inside_fields_where_reading_one_by_one_says_so():
    """Made-up lines; most have no quote and are never looked at alone."""
    chance = random.Random(5)
    after = quote_state("\t")
    for begins in (False, True):
        lines = ["".join(chance.choices(['"', "\t", "a", '""', "\r"], [1, 2, 8, 1, 1], k=chance.randrange(6))) for _ in range(500)]
        expected = [begins]
        for line in lines:
            expected.append(after(line, expected[-1]))
        found = _Lines(pa.array(lines))
        assert found.inside(begins, after).tolist() == expected
        assert found.filled.tolist() == [bool(line.rstrip("\r")) for line in lines]
        assert len(found.quoted) == sum('"' in line for line in lines) < len(lines)
