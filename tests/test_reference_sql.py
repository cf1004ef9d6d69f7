"""Every job with a reference statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from avitrend.plans import jobs, reference_sql
from tests.oracle import diff, duckdb_connection

BATCH_JOBS = sorted(
    name[: -len("_SQL")].lower() for name in dir(reference_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower()))


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": (small_dir, duckdb_connection(small_dir)),
            "odd": (odd_dir, duckdb_connection(odd_dir))}


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference(spark, connections, tables, name):
    data_dir, con = connections[tables]
    df = getattr(jobs, name)(spark, data_dir)
    # Least squares add up squares in an order that changes the last digits.
    report = diff(df, con, getattr(reference_sql, name.upper() + "_SQL"), digits=9 if name == "taxon_growth_rate" else 12)
    assert report is None, report


def test_every_batch_job_has_a_statement():
    assert len(BATCH_JOBS) >= 55


def test_approximate_richness_within_bound(spark, small_dir):
    exact = {(r.sampleAreaID, r.year): r.taxa
             for r in jobs.area_richness(spark, small_dir).collect()}
    approx = {(r.sampleAreaID, r.year): r.taxaEstimate
              for r in jobs.approx_area_richness(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    close = sum(1 for k, v in exact.items()
                if (v == 0 and approx[k] == 0) or (v and abs(approx[k] - v) <= 0.05 * v))
    assert close >= 0.95 * len(exact)


def test_approximate_quantiles_within_rank_bound(spark, small_dir):
    trend_rows = jobs.trend_table(spark, small_dir).where("trendIndexValue IS NOT NULL")
    values = {}
    for r in trend_rows.select("vernacularName", "trendIndexValue").collect():
        values.setdefault(r.vernacularName, []).append(r.trendIndexValue)
    got = {r.vernacularName: (r.p50, r.p90)
           for r in jobs.approx_index_quantiles(spark, small_dir).collect()}
    assert got.keys() == values.keys()
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.9), got[name]):
            lo = [i for i, x in enumerate(vals) if x == v]
            assert lo, (name, v)
            target = q * n
            assert min(abs(i + 1 - target) for i in lo) <= max(1, 0.01 * n) + 1, (name, q)
