"""Population change: fitted estimates, growth, the indicator, turning points and resampled limits."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from avitrend.plans import jobs

TREND = "sampleAreaID string, vernacularName string, scientificName string, year int, trendIndexValue double"


def _grown(factor=1.05, skip=()):
    return [(area, name, "x", 2000 + y, scale * factor ** y) for scale, (area, name) in enumerate(
        [("A", "tern"), ("B", "tern"), (None, "gull"), ("B", "gull")], 1) for y in range(10) if (scale, y) not in skip]


def test_imputed_series_keeps_sums_and_product_law(spark, odd_dir):
    names = defaultdict(list)
    for row in jobs.imputed_series(spark, odd_dir).collect():
        names[row.vernacularName].append(row)
    assert len(names) > 100
    for rows in names.values():
        total = sum(r.observedIndex or 0 for r in rows)
        expected = {(r.sampleAreaID, r.year): r.expectedIndex for r in rows}
        for key in ("sampleAreaID", "year"):
            gap, seen = Counter(), set()
            for r in rows:
                if r.observedIndex is not None:
                    gap[r[key]] += r.observedIndex - r.expectedIndex
                    seen.add(r[key])
            assert all(abs(g) <= 0.001 * total + 1e-12 for g in gap.values())
            assert all((r.expectedIndex is None) >= (r[key] not in seen) for r in rows)
        areas, years = sorted({a for a, _ in expected}, key=str), sorted({y for _, y in expected})
        for a, b in zip(areas, areas[1:]):
            for s, t in zip(years, years[1:]):
                four = [expected[cell] for cell in ((a, s), (b, t), (a, t), (b, s))]
                if None not in four:
                    assert four[0] * four[1] == pytest.approx(four[2] * four[3], rel=1e-9, abs=1e-12)


def _plain_cut(years, values, min_points=4, gain=0.4):
    """Every way to cut the series, with lines fitted one by one."""
    spread = float(((values - values.mean()) ** 2).sum())
    best = []
    for runs in range(1, max(1, len(years) // min_points) + 1):
        for ends in itertools.combinations(range(min_points, len(years) - min_points + 1), runs - 1):
            cuts = [0, *ends, len(years)]
            if runs > 1 and min(b - a for a, b in zip(cuts, cuts[1:])) < min_points:
                continue
            cost = gain * spread * runs
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1:
                    line = np.polynomial.Polynomial.fit(years[a:b], values[a:b], 1)
                    cost += float(((line(years[a:b]) - values[a:b]) ** 2).sum())
            best.append((cost, runs, cuts[1:]))
    least = min(cost for cost, *_ in best)
    return min((runs, ends) for cost, runs, ends in best if cost <= least + spread / 1e9)[1]


def test_limits_of_all_groups(spark, odd_dir):
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.trend_index_limits(spark, odd_dir).collect()}
    assert {k: v[:2] for k, v in rows.items()} == {tuple(r)[:4]: tuple(r)[4:] for r in jobs.trend_index(spark, odd_dir).collect()}
    for visits, index, lower, upper in rows.values():
        assert (lower is None and upper is None) if index is None else lower <= upper
        assert visits > 1 or index is None or lower == upper == index or math.isnan(index)
    shuffled = jobs.limits.trend_index_limits(*(df.repartition(7) for df in (
        jobs.Census(spark, odd_dir).area_survey, jobs.Census(spark, odd_dir).records)))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in shuffled.collect()} == rows
