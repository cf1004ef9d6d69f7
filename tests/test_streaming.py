"""Streaming jobs end equal to the batch tables, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from avitrend.operators import revisions, survey, trend
from avitrend.streaming import survey_ingest
from tests import golden
from tests.oracle import spark_rows

LATE = dt.datetime(2021, 6, 1)


def _revised_records(spark):
    oc = golden.occurrences(spark)
    # Made-up revisions appended later: a changed count and a record moved
    # to another visit.
    later = spark.createDataFrame(
        [(15, "o05", "e04", "甲、乙", 20, "Avis prima", "一號鳥", LATE, None),
         (16, "o13", "e12", "甲", 8, "Avis prima", "一號鳥", LATE, None)], oc.schema)
    return oc.unionByName(later)


def _deliver(df, folder, lo, hi):
    df.where((F.col("lineNumber") >= lo) & (F.col("lineNumber") < hi)) \
        .coalesce(1).write.parquet(folder)


def test_survey_ingest_matches_batch(spark, tmp_path):
    ev = golden.events(spark)
    # Made-up re-deliveries: a corrected copy, an older copy, a keyless row.
    extra = spark.createDataFrame(
        [(14, "e02", "B4", "2010/02/06", "120 observer-minutes", 10.0, "hectare", 23.125,
          120.125, 100.0, None, LATE),
         (15, "e03", "B4", "2011/1/9", "60 observer-minutes", 10.0, "hectare", 23.125,
          120.125, 100.0, None, dt.datetime(2019, 1, 1)),
         (16, None, "S2", "2012/1/8", "10 observer-minutes", 10.0, "hectare", 23.125,
          120.125, 100.0, None, LATE)], ev.schema)
    events = ev.unionByName(extra)
    oc = golden.occurrences(spark)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _deliver(events, f"{landing}/a", 0, 8)
    survey_ingest.start_survey_ingest(spark, oc, golden.aliases(spark), golden.habitats(spark),
                                      landing, state).awaitTermination()
    _deliver(events, f"{landing}/b", 8, 100)
    survey_ingest.start_survey_ingest(spark, oc, golden.aliases(spark), golden.habitats(spark),
                                      landing, state).awaitTermination()
    streamed = survey_ingest.current_survey(spark, state)
    batch = survey.survey_table(events, oc, golden.aliases(spark), golden.habitats(spark))
    assert Counter(spark_rows(streamed)) == Counter(spark_rows(batch))
    assert streamed.where("eventID = 'e02'").first().samplingEffortValue == 120.0
    reasons = Counter(r.reason for r in survey_ingest.ingest_quarantine(spark, state).collect())
    assert reasons == {"null eventID": 1, "superseded": 2}


def test_deliveries_that_number_their_lines_alike(spark, tmp_path):
    events = golden.events(spark)
    oc = golden.occurrences(spark)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    renumbered = events.withColumn("part", F.col("lineNumber") > 7).withColumn(
        "lineNumber", F.col("lineNumber") - F.when(F.col("lineNumber") > 7, 7).otherwise(0))
    for part in (False, True):
        renumbered.where(F.col("part") == part).drop("part").write.parquet(f"{landing}/{part}")
    survey_ingest.start_survey_ingest(spark, oc, golden.aliases(spark), golden.habitats(spark),
                                      landing, state).awaitTermination()
    batch = survey.survey_table(events, oc, golden.aliases(spark), golden.habitats(spark))
    assert Counter(spark_rows(survey_ingest.current_survey(spark, state))) == Counter(spark_rows(batch))
