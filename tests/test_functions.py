"""Column functions against a plain statement of their rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from avitrend.functions import (
    clean_text,
    composite_key,
    date_part,
    effort_value,
    event_duration,
    not_in,
    observer_count,
)


def python_observers(text):
    if text is None:
        return 1
    parts = text.split("、")
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return len(set(parts))


def python_date_part(text, i):
    if text is None:
        return None
    parts = text.split("/")
    if i > len(parts) or not re.fullmatch(r"[0-9]+", parts[i - 1]):
        return None
    value = int(parts[i - 1])
    return value if value < 2 ** 31 else None


def test_observer_count_cases(spark):
    rows = [("甲、乙",), ("甲、乙、甲",), ("甲、",), ("",), (None,), ("a,b",), ("、",),
            ("甲、、",), ("甲 、甲",)]
    df = spark.createDataFrame(rows, "r string")
    got = [r[0] for r in df.select(observer_count("r")).collect()]
    assert got == [2, 2, 1, 0, 1, 1, 1, 2, 2]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="甲乙丙、 ,a", max_size=8)),
                min_size=1, max_size=20))
def test_observer_count_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "r string")
    got = [r[0] for r in df.select(observer_count("r")).collect()]
    assert got == [python_observers(t) for t in texts]


def test_date_parts_cases(spark):
    rows = [("2010/02/05",), ("2010/5",), ("2010-05-01",), ("2010/2/31",), (None,),
            ("",), ("2010/5/3/9",), ("99999999999/1/1",), ("2010/ 5/3",)]
    df = spark.createDataFrame(rows, "d string")
    got = [tuple(r) for r in df.select(*[date_part("d", i) for i in (1, 2, 3)]).collect()]
    assert got == [(2010, 2, 5), (2010, 5, None), (None, None, None), (2010, 2, 31),
                   (None, None, None), (None, None, None), (2010, 5, 3),
                   (None, 1, 1), (2010, None, 3)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789/-x ", max_size=12)),
                min_size=1, max_size=20))
def test_date_parts_match_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [tuple(r) for r in df.select(*[date_part("d", i) for i in (1, 2, 3)]).collect()]
    assert got == [tuple(python_date_part(t, i) for i in (1, 2, 3)) for t in texts]


def test_effort_value(spark):
    rows = [("60 observer-minutes",), ("20",), ("1 hour",), ("about 60 observer-minutes",),
            ("",), (None,), ("7.5 observer-minutes",), ("60  observer-minutes",), ("60 min",)]
    df = spark.createDataFrame(rows, "e string")
    got = [r[0] for r in df.select(effort_value("e")).collect()]
    assert got == [60.0, 20.0, None, None, None, None, 7.5, None, None]


def test_event_duration(spark):
    df = spark.createDataFrame([(60.0, 2), (60.0, 0), (None, 2), (45.0, None), (45.0, 2)],
                               "e double, n long")
    got = [r[0] for r in df.select(event_duration("e", "n")).collect()]
    assert got == [30.0, None, None, None, 22.5]


def test_composite_key_writes_missing_parts(spark):
    df = spark.createDataFrame([(2010, "B4", "鳥"), (None, "B4", None)], "y int, a string, n string")
    got = [r[0] for r in df.select(composite_key("y", "a", "n")).collect()]
    assert got == ["2010_B4_鳥", "NA_B4_NA"]


def test_not_in_is_never_null(spark):
    df = spark.createDataFrame([(0.0,), (None,), (5.0,)], "v double")
    assert [r[0] for r in df.select(not_in("v", [0.0])).collect()] == [False, True, True]
    assert [r[0] for r in df.select(not_in("v", [0.0, None])).collect()] == [False, False, True]


def test_clean_text(spark):
    rows = [("  K1 \t",), ("NA",), (" NA ",), ("",), (None,), ("鳥　",), ("na",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(clean_text(F.col("t"))).collect()]
    assert got == ["K1", None, None, "", None, "鳥　", "na"]


def test_observer_names_keep_parts_exactly(spark):
    from avitrend.functions.survey import observer_names
    rows = spark.createDataFrame([("A、B、",), ("A、、B",), ("",), (None,), (" A",)], "t string")
    got = [r.n for r in rows.select(observer_names("t").alias("n")).collect()]
    assert got == [["A", "B"], ["A", "", "B"], [], None, [" A"]]


def test_typed_loader_cleans_like_clean_text(spark):
    from avitrend.functions.text import clean_text
    from avitrend.sources.tables import typed
    texts = ["\tA b ", " NA ", "NA", "na", "", "  ", "it's", "a\\b", "　x　", None, "\tNA\t"]
    raw = spark.createDataFrame([(t, str(i)) for i, t in enumerate(texts)], "t string, n string")
    got = typed(raw, [("t", "string"), ("n", "bigint"), ("absent", "double")]).collect()
    want = raw.select(clean_text("t").alias("t")).collect()
    assert [r.t for r in got] == [r.t for r in want]
    assert [r.n for r in got] == list(range(len(texts)))
    assert all(r.absent is None for r in got)
    assert [r.t for r in got][:3] == ["A b", None, None]
