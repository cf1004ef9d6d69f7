"""The hand-checked census end to end: survey, trend, coverage, panel, exports."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from avitrend.operators import coverage, revisions, series, survey, trend
from tests import golden

PROJECT = "Test census"


@pytest.fixture(scope="module")
def census(spark):
    ev, oc = golden.events(spark), golden.occurrences(spark)
    visits = revisions.current_visits(ev)
    records = revisions.current_records(oc)
    surv = survey.survey_visits(ev, oc, golden.aliases(spark), golden.habitats(spark))
    area = survey.area_visits(visits, golden.aliases(spark))
    rows = trend.trend_table(area, records, golden.history(spark), PROJECT).cache()
    return {"events": ev, "occ": oc, "visits": visits, "records": records, "survey": surv,
            "area": area, "trend": rows}


def test_survey_rows(census):
    got = {r.eventID: (r.sampleAreaID, r.num_observer, r.eventDurationValue,
                       r.targetHabitatScope)
           for r in census["survey"].collect()}
    assert got == golden.EXPECTED_SURVEY


def test_survey_columns_and_constants(census):
    row = census["survey"].select(*survey.SURVEY_COLUMNS).where("eventID = 'e07'").first()
    assert row.verbatimSiteNames == "M7" and row.sampleAreaID == "M7"
    assert (row.targetTaxonomicScope, row.excludedTaxonomicScope) == ("Aves", "Passeriformes")
    assert (row.eventDurationUnit, row.samplingEffortUnit) == ("minutes", "observer-minutes")
    assert row.excludedHabitatScope is None
    assert (row.year, row.month, row.day, row.samplingEffortValue) == (2010, 1, 6, 20.0)


def test_trend_rows(census):
    got = {(r.year, r.sampleAreaID, r.vernacularName):
           (r.rawEventID, r.yearSurveyCount, r.trendIndexValue, r.verbatimSiteNames, r.occID)
           for r in census["trend"].collect()}
    assert got == golden.EXPECTED_TREND


def test_trend_constants(census):
    row = census["trend"].where("year = 2011 AND sampleAreaID = 'B4'").first()
    assert row.trendEventID == "2011_B4" and row.timeID == "B4_一號鳥"
    assert row.projectName == PROJECT and row.trendIndexType == "Individual"
    assert row.trendTaxonRank == "species"


def test_coverage_counts(census):
    years = {r.sampleAreaID: r.n_year
             for r in coverage.area_year_coverage(census["area"]).collect()}
    assert years == {"B4": 4, "M7": 4, "S2": 3}
    taxa = {(r.vernacularName, r.sampleAreaID): r.n_year
            for r in coverage.taxon_year_coverage(census["trend"]).collect()}
    assert taxa == {("一號鳥", "B4"): 4, ("一號鳥", "M7"): 4, ("一號鳥", "S2"): 2,
                    ("二號鳥", "B4"): 1, (None, "S2"): 1}
    eligible = {(r.timeID, r.N) for r in coverage.eligible_series(census["trend"]).collect()}
    assert eligible == {("B4_一號鳥", 4), ("M7_一號鳥", 4)}
    roster = census["area"].select("year", "sampleAreaID").distinct().count()
    assert roster == 11


def test_panel(census):
    panel = series.trend_panel(census["trend"], ["一號鳥"])
    got = {(r.sampleAreaID, r.year): (r.trendIndexValue, r.trendIndexPercentage)
           for r in panel.collect()}
    assert got == golden.EXPECTED_PANEL
    above = {(r.sampleAreaID, r.year) for r in series.above_baseline(panel).collect()}
    assert above == {("B4", 2011), ("M7", 2013)}
    assert series.panel_peak(panel).first().peakPercentage == 250.0


def test_thin_series_rows_are_marked(census):
    panel = series.trend_panel(census["trend"], ["一號鳥"])
    e3 = panel.where("sampleAreaID = 'S2'").collect()
    assert all(r.trendEventID is None and r.scientificName is None for r in e3)
    d1_gap = panel.where("sampleAreaID = 'B4' AND year = 2012").first()
    assert d1_gap.trendEventID == "2012_B4" and d1_gap.rawEventID is None


def test_single_series_equals_panel_slice(census):
    one = series.series_trend(census["trend"], "一號鳥", "M7")
    slice_ = series.trend_panel(census["trend"], ["一號鳥"]).where("sampleAreaID = 'M7'")
    assert Counter(one.collect()) == Counter(slice_.collect())
    assert series.series_trend(census["trend"], "一號鳥", "S2").count() == 0


def test_positional_habitats(spark, census):
    events = census["events"].unionByName(
        census["events"].limit(1).withColumns({"locationID": F.lit("zz9"), "lineNumber": F.lit(-5).cast("long")}))
    labels, sites = golden.habitat_labels(spark), golden.habitats(spark)
    got = {r.locationID: r.targetHabitatScope for r in survey.habitat_by_first_seen(events, sites, labels).collect()}
    assert got == {**dict(golden.SITE_HABITATS), "ZZ9": None}
    with pytest.raises(Exception, match="6 listed sites but 5 habitat labels"):
        survey.habitat_by_first_seen(events, sites, golden.habitat_labels(spark, 5)).collect()


def test_all_zero_eligible_series_has_no_baseline(spark):
    ev = golden.events(spark).where("eventID IN ('e11', 'e12', 'e13')")
    oc = golden.occurrences(spark).where("eventID IN ('e11', 'e12')") \
        .withColumn("individualCount", F.lit(0).cast("bigint"))
    extra = spark.createDataFrame(
        [(15, "o15", "e13", "甲", 0, "Avis prima", "一號鳥", golden.STAMP, None)],
        oc.schema)
    area = survey.area_visits(revisions.current_visits(ev), golden.aliases(spark))
    rows = trend.trend_table(area, revisions.current_records(oc.unionByName(extra)),
                             None, PROJECT)
    panel = series.trend_panel(rows, ["一號鳥"]).collect()
    assert panel and all(r.trendIndexPercentage is None for r in panel)


def test_shared_common_name_counts_rows(spark):
    ev = golden.events(spark).where("eventID IN ('e11', 'e12')")
    oc = golden.occurrences(spark).where("eventID IN ('e11', 'e12')")
    other = spark.createDataFrame(
        [(20, "o20", "e11", "甲", 3, "Avis tertia", "一號鳥", golden.STAMP, None)], oc.schema)
    area = survey.area_visits(revisions.current_visits(ev), golden.aliases(spark))
    rows = trend.trend_table(area, revisions.current_records(oc.unionByName(other)),
                             None, PROJECT)
    assert [r.N for r in coverage.eligible_series(rows).collect()] == [3]
    panel = series.trend_panel(rows, ["一號鳥"]).where("year = 2010").collect()
    assert len(panel) == 2
    assert {r.trendIndexPercentage for r in panel} == {100.0, 3 / 8 * 100}


def test_overlapping_history_rules(spark, census):
    rules = golden.history(spark).unionByName(spark.createDataFrame(
        [(8, "B4", 2013, 2013, "B4A-east")], golden.history(spark).schema))
    rows = trend.trend_table(census["area"], census["records"], rules, PROJECT)
    assert rows.count() == 12
    assert rows.where("year = 2013 AND sampleAreaID = 'B4'").first().verbatimSiteNames \
        == "B4A-east"


def test_key_violations_and_quarantine(spark):
    ev = golden.events(spark)
    copy = ev.where("eventID = 'e01'").withColumn("lineNumber", F.lit(14).cast("bigint"))
    keyless = ev.where("eventID = 'e02'").withColumn("lineNumber", F.lit(15).cast("bigint")) \
        .withColumn("eventID", F.lit(None).cast("string"))
    later = ev.where("eventID = 'e03'").withColumn("lineNumber", F.lit(16).cast("bigint")) \
        .withColumn("modified", F.lit("2021-01-01").cast("timestamp")) \
        .withColumn("eventDate", F.lit("2011/1/6"))
    dirty = ev.unionByName(copy).unionByName(keyless).unionByName(later)
    got = {(r.eventID, r.rows, r.distinctRows)
           for r in revisions.event_key_violations(dirty).collect()}
    assert got == {("e01", 2, 1), (None, 1, 1), ("e03", 2, 2)}
    reasons = {(r.lineNumber, r.reason) for r in revisions.visit_quarantine(dirty).collect()}
    assert reasons == {(14, "superseded"), (15, "null eventID"), (3, "superseded")}
    current = revisions.current_visits(dirty).where("eventID = 'e03'").first()
    assert current.eventDate == "2011/1/6"


def test_empty_inputs_give_empty_outputs(spark):
    ev = golden.events(spark).limit(0)
    oc = golden.occurrences(spark).limit(0)
    area = survey.area_visits(revisions.current_visits(ev), golden.aliases(spark))
    rows = trend.trend_table(area, revisions.current_records(oc), golden.history(spark),
                             PROJECT)
    assert rows.count() == 0
    assert series.trend_panel(rows).count() == 0
    bounds = coverage.year_bounds(rows).first()
    assert (bounds.firstYear, bounds.lastYear) == (None, None)
