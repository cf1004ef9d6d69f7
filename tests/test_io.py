"""Delimited deliveries and exports round-trip their values."""

from __future__ import annotations

import os

from avitrend.sources.delimited import (
    read_delimited_events,
    read_delimited_export,
    read_delimited_measurements,
    with_file_order,
    write_delimited,
)


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_event_file_with_reordered_columns(spark, tmp_path):
    # Made-up visits: columns out of order, an extra column, NA, empty and
    # quoted fields, padded text.
    header = "locationID\teventID\textra\teventDate\tsamplingEffort\tsampleSizeValue\tmodified\n"
    rows = [
        "K1 \te1\tx\t2010/1/5\t60 observer-minutes\t10.5\t2020-01-01 00:00:00\n",
        "NA\te2\tx\t\t\"20\"\tNA\t2020-01-02 00:00:00\n",
        "鹽田\te3\tx\t 2011/2/3 \t1 hour\t7\t\n",
    ]
    path = tmp_path / "event.txt"
    _write(path, header + "".join(rows))
    df = read_delimited_events(spark, str(path)).orderBy("lineNumber")
    got = [(r.lineNumber, r.eventID, r.locationID, r.eventDate, r.samplingEffort,
            r.sampleSizeValue, r.eventRemarks) for r in df.collect()]
    assert got == [(0, "e1", "K1", "2010/1/5", "60 observer-minutes", 10.5, None),
                   (1, "e2", None, "", "20", None, None),
                   (2, "e3", "鹽田", "2011/2/3", "1 hour", 7.0, None)]


def test_measurements_stay_text(spark, tmp_path):
    path = tmp_path / "m.txt"
    _write(path, "measurementID,eventID,measurementType,measurementValue,measurementUnit\n"
                 "m1,e1,weather, Rain ,\nm2,e1,tide height,237,cm\n")
    df = read_delimited_measurements(spark, str(path), sep=",").orderBy("lineNumber")
    got = [(r.measurementID, r.measurementValue, r.measurementUnit) for r in df.collect()]
    assert got == [("m1", " Rain ", None), ("m2", "237", "cm")]


def test_file_order_across_splits(spark, tmp_path):
    folder = tmp_path / "many"
    os.makedirs(folder)
    for part in range(3):
        _write(folder / f"part-{part}.csv",
               "v\n" + "".join(f"{part * 1000 + i}\n" for i in range(1000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        df = with_file_order(spark.read.option("header", True).csv(str(folder)))
        got = [(r.lineNumber, int(r.v)) for r in df.orderBy("lineNumber").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i, (i // 1000) * 1000 + i % 1000) for i in range(3000)]


def test_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [("鳥, \"quoted\"", 0.1 + 0.2, None, ""), ("x", 4.0, 1, "  padded  ")],
        "name string, value double, n int, text string")
    out = str(tmp_path / "out")
    write_delimited(df, out, order_by=["name"])
    back = read_delimited_export(spark, out, df.schema).collect()
    assert sorted(back) == sorted(df.collect())
