"""Results of the skew-proof plans equal plain statements, also on hot keys.

Lineage is built from fragments of a fixed range of visit lines; a tiny
range forces every group across many fragments.  The hand-built tables give
one visit most of all records and one visit most of all copies, with odd
rows (missing counts, missing keys, null names) mixed in.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from avitrend.operators import revisions, survey, trend
from avitrend.plans.census import Census
from avitrend.plans import reference_sql
from avitrend.sources.tables import EVENT_COLUMNS, OCCURRENCE_COLUMNS, ddl
from tests.oracle import diff, duckdb_connection, spark_rows


@pytest.mark.parametrize("range_lines", [1, 7, 50])
def test_lineage_fragments_join_in_line_order(spark, small_dir, range_lines):
    c = Census(spark, small_dir)
    got = trend.event_lineage(c.area_survey, c.records, range_lines=range_lines)
    report = diff(got, duckdb_connection(small_dir), reference_sql.EVENT_LINEAGE_SQL)
    assert report is None, report


T0 = dt.datetime(2020, 1, 1)


def _events(spark):
    rows = []
    # Visit H1 is delivered 40 times; the copy on line 17 is the newest.
    for i in range(40):
        rows.append((i, "H1", "J1", "2010/5/1", "60 observer-minutes", 1.0, "ha",
                     None, None, None, None, T0 + dt.timedelta(days=1 if i == 17 else 0)))
    rows += [
        (40, "V2", "B4", "2010/6/1", "30", 1.0, "ha", None, None, None, None, T0),
        (41, None, "B4", "2010/6/2", "30", 1.0, "ha", None, None, None, None, T0),
        (42, "V3", "M7A", "2011/6/2", "", 1.0, "ha", None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, ddl(EVENT_COLUMNS))


def _occurrences(spark):
    rows = []
    # Visit H1 holds most of all records, split over two taxa, one count missing.
    for i in range(300):
        rows.append((i, f"O{i}", "H1", "A、B", None if i == 5 else 1,
                     "Sp a" if i % 3 else "Sp b", "a" if i % 3 else "b", T0, None))
    rows += [
        (300, "O300", "V2", "C", 4, "Sp a", "a", T0, None),
        (301, "O301", "V2", None, 2, None, None, T0, None),
        (302, None, "V2", "C", 9, "Sp a", "a", T0, None),
        (303, "O303", "NOVISIT", "C", 1, "Sp a", "a", T0, None),
    ]
    return spark.createDataFrame(rows, ddl(OCCURRENCE_COLUMNS))


def _aliases(spark):
    return spark.createDataFrame([("M7A", "M7")], "locationID string, sampleAreaID string")


def test_hot_visit_trend_equals_pairwise_count(spark):
    events, occ = _events(spark), _occurrences(spark)
    visits = survey.area_visits(revisions.current_visits(events), _aliases(spark))
    records = revisions.current_records(occ)
    got = {(r.year, r.sampleAreaID, r.scientificName): (r.yearSurveyCount, r.trendIndexValue,
                                                        r.rawEventID)
           for r in trend.trend_table(visits, records, None, "p").collect()}
    # Brute force over the visit-record pairs of the same current rows.
    pairs = trend.visit_records(visits, records).collect()
    groups = {}
    for p in pairs:
        g = groups.setdefault((p.year, p.sampleAreaID, p.scientificName), [])
        g.append(p)
    expected = {}
    for k, g in groups.items():
        visits_in = {p.eventID for p in g}
        counts = [p.individualCount for p in g]
        value = None if any(x is None for x in counts) else sum(counts) / len(visits_in)
        order = sorted(g, key=lambda p: (p.visitLine, p.recordLine if p.recordLine is not None else -1))
        expected[k] = (len(visits_in), value, ";".join(p.eventID for p in order))
    assert got == expected
    assert got[(2010, "J1", "Sp a")][0] == 1 and got[(2010, "J1", "Sp a")][1] is None
    assert got[(2010, "J1", "Sp b")] == (1, 100.0, ";".join(["H1"] * 100))


def test_hot_copies_count_and_quarantine(spark):
    events = _events(spark)
    latest = {r.eventID: (r.lineNumber, r.copies)
              for r in revisions.event_latest_revision(events).collect()}
    assert latest == {"H1": (17, 40), "V2": (40, 1), "V3": (42, 1)}
    quarantined = Counter((r.eventID, r.reason) for r in revisions.visit_quarantine(events).collect())
    assert quarantined == Counter({("H1", "superseded"): 39, (None, "null eventID"): 1})
    lines = {r.lineNumber for r in revisions.visit_quarantine(events).collect()}
    assert 17 not in lines and 41 in lines


def test_observer_effort_equals_brute_force(spark):
    from avitrend.operators import coverage
    # Made-up visits: repeated and empty names, a missing list, an unparsed
    # effort and a visit without a year.
    survey_rows = spark.createDataFrame(
        [("E1", "A", 2010, 60.0, 30.0), ("E2", "A", 2010, None, None),
         ("S2", "A", 2010, 90.0, 90.0), ("E4", "B", 2011, 20.0, 10.0),
         ("E5", "B", None, 50.0, 50.0), ("E6", None, 2011, 10.0, 5.0)],
        "eventID string, sampleAreaID string, year int, samplingEffortValue double, "
        "eventDurationValue double")
    names = spark.createDataFrame(
        [("E1", ["Ann", "Bo", "Ann"]), ("E2", ["Bo"]), ("S2", None),
         ("E4", []), ("E5", ["Cy"]), ("E6", ["Di", ""])],
        "eventID string, observerNames array<string>")
    got = {(r.sampleAreaID, r.year): tuple(r)[2:]
           for r in coverage.observer_effort(survey_rows, names).collect()}
    expected = {}
    by_id = {r.eventID: r.observerNames for r in names.collect()}
    for r in survey_rows.collect():
        if r.year is None:
            continue
        e = expected.setdefault((r.sampleAreaID, r.year), [0, 0, None, None, set()])
        e[0] += 1
        if r.samplingEffortValue is not None:
            e[1] += 1
            e[2] = (e[2] or 0) + r.samplingEffortValue
        if r.eventDurationValue is not None:
            e[3] = (e[3] or 0) + r.eventDurationValue
        e[4].update(by_id.get(r.eventID) or [])
    expected = {k: (v[0], v[1], v[2], v[3], len(v[4])) for k, v in expected.items()}
    assert got == expected
    assert got[("A", 2010)] == (3, 2, 150.0, 120.0, 2)


def test_visit_conditions_take_first_parsable_reading(spark):
    from avitrend.operators import conditions
    from avitrend.sources.tables import MEASUREMENT_COLUMNS
    visits = spark.createDataFrame([("V1",), ("V2",), ("V3",)], "eventID string")
    # Made-up readings: a hot visit with many repeats, an unparsable first
    # value, a wrong unit, a missing unit, padded and mixed-case text.
    rows = [(i, f"M{i}", "V1", "wind speed", str(i % 8), "Beaufort") for i in range(10, 200)]
    rows += [
        (1, "M1", "V1", "tide height", "high", "cm"),
        (2, "M2", "V1", "tide height", "120", "cm"),
        (3, "M3", "V1", "water level", "40", "m"),
        (4, "M4", "V1", "water level", "55", None),
        (5, "M5", " V2 ", "weather", " Sunny ", None),
        (6, "M6", "V2", "weather", "rain", None),
        (7, "M7", "V2", "air temperature", "NA", "°C"),
        (8, "M8", "NOVISIT", "tide height", "1", "cm"),
    ]
    m = spark.createDataFrame(rows, ddl(MEASUREMENT_COLUMNS))
    got = {r.eventID: tuple(r)[1:] for r in conditions.visit_conditions(visits, m).collect()}
    assert got == {
        "V1": (120.0, 55.0, 2.0, None, None, 194),
        "V2": (None, None, None, None, "sunny", 3),
        "V3": (None, None, None, None, None, 0),
    }


def test_months_through_fragments_equal_direct_count(spark, small_dir):
    c = Census(spark, small_dir)
    per_visit = trend.visit_taxon_totals(c.area_survey, c.records)
    keys = trend.GROUP_KEYS
    direct = spark_rows(trend.group_trend(per_visit, with_lineage=False, with_months=True)
                        .select(*keys, "numOfMonth"))
    fragments = spark_rows(trend.group_trend(per_visit, with_months=True, range_lines=5)
                           .select(*keys, "numOfMonth"))
    assert Counter(direct) == Counter(fragments)
