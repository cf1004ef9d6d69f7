"""Rows worked out by hand for reports on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from avitrend.operators import quality, revisions, trend
from avitrend.plans import jobs
from avitrend.plans.census import Census
from avitrend.sources.delimited import read_delimited_export, write_delimited
from avitrend.sources.tables import EVENT_COLUMNS, OCCURRENCE_COLUMNS
from tests.oracle import spark_rows

OLD, NEW = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)


def _ddl(columns):
    return ", ".join(f"{n} {t}" for n, t in columns)


@pytest.fixture(scope="module")
def events(spark):
    rows = [  # key, site, date, effort, latitude, changed
        ("v1", "A1", "2012/3/4", "30 observer-minutes", 10.0, OLD),
        ("v2", "A1", "2012-3-4", "one hour", 11.0, OLD),
        ("v2", "A1", "2012/3/5", "a while", 11.0, NEW),
        ("v3", "Q9", "2012/3", None, None, OLD),
        (None, "A1", "2012/3/6", "", 10.0, OLD)]
    return spark.createDataFrame([(i, key, site, date, effort, 1.0, "ha", latitude, 20.0, 5.0, None, changed)
                                  for i, (key, site, date, effort, latitude, changed) in enumerate(rows)], _ddl(EVENT_COLUMNS))


@pytest.fixture(scope="module")
def records(spark):
    rows = [  # key, visit, count, Latin name, common name, changed
        ("r1", "v1", 3, "Avis una", "tern", OLD),
        ("r1", "v1", 5, "Avis una", "tern", NEW),
        ("r2", "v1", None, "Avis duo", "tern", OLD),
        ("r3", "v8", 2, "Avis una", "tern", OLD),
        (None, "v2", 1, "Avis una", "tern", OLD),
        ("r4", None, 1, "Avis tres", "gull", None)]
    return spark.createDataFrame([(i, key, visit, "X", count, latin, common, changed, None)
                                  for i, (key, visit, count, latin, common, changed) in enumerate(rows)], _ddl(OCCURRENCE_COLUMNS))


def _column(rows, name):
    return {row[name] for row in rows.collect()}


def test_visit_reports(spark, events, records):
    visits = revisions.current_visits(events)
    assert _column(quality.empty_visits(visits, records), "eventID") == {"v3"}
    assert _column(quality.unparsed_event_dates(visits), "eventID") == {"v3"}
    assert _column(quality.unparsed_effort(visits), "eventID") == {"v2", "v3"}
    habitats = spark.createDataFrame([("A1", "Reed bed")], "locationID string, targetHabitatScope string")
    assert _column(quality.unknown_sites(events, habitats), "locationID") == {"Q9"}
    assert _column(quality.coordinate_conflicts(visits), "locationID") == {"A1"}


def test_record_reports(events, records):
    current = revisions.current_records(records)
    assert _column(quality.orphan_occurrences(records, events), "occurrenceID") >= {"r3"}
    assert _column(quality.null_count_records(current), "occurrenceID") == {"r2"}
    assert _column(quality.shared_common_names(current), "vernacularName") == {"tern"}
    left_out = revisions.record_quarantine(records, revisions.current_visits(events)).collect()
    assert {(r.lineNumber, r.reason) for r in left_out} == {
        (0, "superseded"), (3, "no visit"), (4, "null occurrenceID"), (5, "no visit")}


def test_deliveries_merge_in_any_order(events, records):
    for table, latest in ((events, revisions.event_latest_revision), (records, revisions.occurrence_latest_revision)):
        early, late = table.where("lineNumber < 2"), table.where("lineNumber >= 2")
        whole = sorted(map(str, latest(table).collect()))
        assert sorted(map(str, latest(late, latest(early)).collect())) == whole
        assert sorted(map(str, latest(early, latest(late)).collect())) == whole
    found = {r.eventID: (r.lineNumber, r.copies) for r in revisions.event_latest_revision(events).collect()}
    assert found == {"v1": (0, 1), "v2": (2, 2), "v3": (3, 1)}


def test_exports_are_headed_files(spark, small_dir, tmp_path):
    for job, first in ((jobs.times_export, "projectName"), (jobs.site_export, "sampleAreaID"), (jobs.bridge_export, "trendEventID")):
        path = str(tmp_path / job.__name__)
        rows = job(spark, small_dir, path=path)
        assert spark.read.text(path).first()[0].startswith(first)
        assert rows.count() == read_delimited_export(spark, path).count() > 0
    years = [r.year for r in read_delimited_export(spark, str(tmp_path / "times_export")).select("year").collect() if r.year]
    assert years == sorted(years)


def test_census_from_text_gives_the_same_trend(spark, small_dir, tmp_path):
    for name in ("event", "occurrence"):
        write_delimited(spark.read.parquet(f"{small_dir}/dwc_{name}.parquet").na.fill("NA"), str(tmp_path / f"{name}.txt"), sep="\t")
    from_text, plain = Census(spark, str(tmp_path), text_separator="\t"), Census(spark, small_dir)
    from_text.aliases, from_text.history = plain.aliases, plain.history
    assert sorted(map(str, spark_rows(from_text.trend()))) == sorted(map(str, spark_rows(plain.trend())))


def test_series_jobs_store_no_lineage(spark, small_dir):
    stored = Census(spark, small_dir).stored_trend(with_lineage=False)
    assert "rawEventID" not in spark.read.parquet(*stored.inputFiles()).columns


def test_name_spellings(spark):
    names = ["Avis una", "avis  una", "Avis una", "\u3000AVIS UNA ", " \u00a0", None]
    rows = spark.createDataFrame([(name, None) for name in names], "scientificName string, vernacularName string")
    found = {r.name: (r.rows, r.acceptedName) for r in quality.taxon_name_crosswalk(rows).collect()}
    assert found == {"Avis una": (2, "Avis una"), "avis  una": (1, "Avis una"),
                     "\u3000AVIS UNA ": (1, "Avis una"), " \u00a0": (1, None)}


def test_versions_of_one_record_are_numbered_across_tasks(spark):
    rows = [(i, "r1" if i % 4 else f"s{i % 12}", "v1", "X", i % 3 or None, "Avis una", "tern",
             OLD + dt.timedelta(days=i // 2) if i > 9 else None, None) for i in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        log = revisions.record_revision_log(spark.createDataFrame(rows, _ddl(OCCURRENCE_COLUMNS))).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = {(r.occurrenceID, r.version): r for r in log}
    assert len(found) == len(rows)
    for key in {row[1] for row in rows}:
        versions = sorted((row for row in rows if row[1] == key), key=lambda row: (row[7] or dt.datetime.min, -row[0]))
        before = None
        for nth, row in enumerate(versions, 1):
            r = found[key, nth]
            assert (r.lineNumber, r.isCurrent) == (row[0], nth == len(versions))
            assert r.previousCount == (before and before[4]) and r.previousModified == (before and before[7])
            assert r.changed == (None if before is None else ["individualCount"] if before[4] != row[4] else [])
            before = row


def test_index_changes(spark):
    columns = "year int, sampleAreaID string, scientificName string, vernacularName string, yearSurveyCount long, trendIndexValue double"
    old = spark.createDataFrame([(2001, "A", None, "tern", 2, 1.0), (2001, "B", "x", "y", 1, 1.0), (2002, "A", "x", "y", 1, None)], columns)
    new = spark.createDataFrame([(2001, "A", None, "tern", 2, 1.5), (2003, "B", "x", "y", 1, 1.0), (2002, "A", "x", "y", 1, None)], columns)
    found = {(r.year, r.change, r.oldIndex, r.newIndex) for r in trend.index_changes(old, new).collect()}
    assert found == {(2001, "changed", 1.0, 1.5), (2001, "removed", 1.0, None), (2003, "added", None, 1.0)}
