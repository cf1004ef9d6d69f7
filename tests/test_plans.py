"""Plan shape: built-in operators only, pruned scans, few shuffles."""

from __future__ import annotations

import re

from avitrend.operators import revisions
from avitrend.plans import jobs
from avitrend.plans.census import Census
from tests import golden


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, small_dir):
    for name in ("survey_table", "trend_table", "trend_panel", "bridge_export"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_trend_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.trend_table(spark, small_dir))
    assert "occurrenceRemarks" not in plan and "eventRemarks" not in plan
    assert "recordedBy" not in plan


def _exchanges(plan: str, *keys: str) -> int:
    """Number of hash exchanges on exactly ``keys``, in order."""
    cols = ", ".join(rf"{k}#\d+L?" for k in keys)
    return len(re.findall(rf"Exchange hashpartitioning\({cols}, \d+\)", plan))


def test_trend_shuffles(spark, small_dir):
    # Lookups (a few rows) still broadcast; visit and record tables do not,
    # as at full size.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        plan = _plan(jobs.trend_table(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Raw records cross the network once, by record version; after that only
    # per-(visit, taxon) totals move: once to combine, once to meet the
    # visits.  Visits shuffle once (versions), and the pair join and the rule
    # window reuse that partitioning.
    assert _exchanges(plan, "occurrenceID") == 1
    assert _exchanges(plan, "eventID", "scientificName", "vernacularName") == 1
    assert _exchanges(plan, "eventID") == 2
    # Trend groups: by line range for lineage fragments, then by group.
    group = ("year", "sampleAreaID", "scientificName", "vernacularName", "siteLabel")
    assert _exchanges(plan, *group) == 1
    assert _exchanges(plan, *group, "_groupingexpression") == 1
    assert plan.count("Exchange hashpartitioning") == 6


def test_versions_are_dealt_out_before_they_are_sorted(spark):
    """No task sorts all records that it read, however large the files are."""
    latest = revisions.occurrence_latest_revision(golden.occurrences(spark))
    steps = _plan(latest)
    assert steps.count("Exchange") == 1 and "Sort" in steps
    assert "Sort" not in steps.rpartition("Exchange")[2]
