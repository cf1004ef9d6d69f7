"""Sites pooled by position, site history from visits, and richness and calendar on small tables."""

from __future__ import annotations

from itertools import combinations
from math import asin, comb, cos, pi, radians, sin, sqrt

import numpy as np
import pytest

from avitrend.operators import coverage, places

VISIT = "eventID string, locationID string, decimalLatitude double, decimalLongitude double"
ALIAS = "locationID string, sampleAreaID string"
SURVEY = "eventID string, sampleAreaID string, verbatimSiteNames string, year int, month int"
RECORD = "eventID string, vernacularName string, individualCount long"


def metres(a, b):
    up, other = radians(a[0]), radians(b[0])
    square = sin((up - other) / 2) ** 2 + cos(up) * cos(other) * sin(radians(a[1] - b[1]) / 2) ** 2
    return 2 * 6_371_000 * asin(min(1.0, sqrt(square)))


def groups_by_brute_force(positions, max_distance):
    """Smallest site in reach of each site, from all pairs of positions."""
    root = {site: site for site, _ in positions}
    links = [(s, t) for (s, a), (t, b) in combinations(positions, 2) if metres(a, b) <= max_distance]
    for _ in root:
        for s, t in links:
            root[s] = root[t] = min(root[s], root[t])
    return root


def scattered_sites():
    """Sites around places where degrees mislead: the date line, both poles and the equator."""
    draw = np.random.default_rng(5)
    rows = []
    for centre in ((10.0, 180.0), (90.0, 0.0), (-90.0, 50.0), (0.0, 0.0), (60.0, -30.0)):
        for _ in range(24):
            away, turn = draw.uniform(0, 2500) / 111_195, draw.uniform(0, 2 * pi)
            if abs(centre[0]) == 90:
                at = (centre[0] - away if centre[0] > 0 else centre[0] + away, draw.uniform(-180, 180))
            else:
                around = centre[1] + away * sin(turn) / cos(radians(centre[0]))
                at = (centre[0] + away * cos(turn), around - 360 if around > 180 else around)
            rows.append((f"S{draw.integers(0, 90):02d}", at))
    return rows


@pytest.mark.parametrize("max_distance", [150, 500])
def test_groups_equal_those_of_all_pairs(spark, max_distance):
    positions = scattered_sites()
    visits = spark.createDataFrame([(f"v{i}", site, *at) for i, (site, at) in enumerate(positions)], VISIT)
    found = places.sites_pooled_by_position(visits, spark.createDataFrame([], ALIAS), max_distance).collect()
    root = groups_by_brute_force(positions, max_distance)
    assert 5 < len(set(root.values())) < len(root)
    count = {site: sum(s == site for s, _ in positions) for site in root}
    members = {site: [s for s in root if root[s] == root[site]] for site in root}
    assert {tuple(r) for r in found} == {
        (site, count[site], site, min(members[site], key=lambda s: (-count[s], s)), len(members[site])) for site in root}


def test_sites_without_a_possible_position_stay_alone(spark):
    odd = [None, float("nan"), 91.0]
    rows = [(f"v{i}", f"S{i}", latitude, 120.0) for i, latitude in enumerate(odd)]
    rows += [("a", None, 10.0, 10.0), ("b", "T", 10.0, 180.5), ("c", "U", 10.0, 180.0), ("d", "U2", 10.0, -180.0)]
    found = places.sites_pooled_by_position(spark.createDataFrame(rows, VISIT), spark.createDataFrame([("U2", "A")], ALIAS), 1)
    assert {r.locationID: (r.sampleAreaID, r.pooledSite, r.groupSites) for r in found.collect()} == {
        "S0": ("S0", "S0", 1), "S1": ("S1", "S1", 1), "S2": ("S2", "S2", 1), "T": ("T", "T", 1),
        "U": ("U", "U", 2), "U2": ("A", "U", 2)}
    with pytest.raises(ValueError):
        places.sites_pooled_by_position(spark.createDataFrame(rows, VISIT), spark.createDataFrame([], ALIAS), 0.5)


def test_long_chain_of_sites_is_one_group(spark):
    rows = [(f"v{i}", f"S{i * 37 % 200:03d}", 0.0, i * 0.004) for i in range(200)]
    found = places.sites_pooled_by_position(spark.createDataFrame(rows, VISIT), spark.createDataFrame([], ALIAS), 450)
    assert {(r.pooledSite, r.groupSites) for r in found.collect()} == {("S000", 200)}


def test_history_lists_runs_gaps_and_rule_conflicts(spark):
    visits = [("A", "K1", 2006), ("A", "K1", 2006), ("A", "K1", 2009), ("A", "K2", 2010), ("A", "K1", 2010),
              ("A", "K1", 2012), ("B", "B", 2010), (None, "C", 2010), ("A", "K1", None)]
    survey = spark.createDataFrame([(str(i), area, site, year, 1) for i, (area, site, year) in enumerate(visits)], SURVEY)
    rules = spark.createDataFrame(
        [(1, "A", 2006, 2009, "K1"), (2, "A", 2009, 2010, "K2;K1"), (3, "A", 2012, None, "K9")],
        "ruleOrder int, sampleAreaID string, fromYear int, toYear int, verbatimSiteNames string")
    assert {tuple(map(str, r)) for r in places.site_history_from_visits(survey, rules).collect()} == {
        ("A", "2006", "2009", "K1", "3", "[2009]", "[2009]"), ("A", "2010", "2010", "K1;K2", "2", "[]", "[]"),
        ("A", "2012", "2012", "K1", "1", "[2012]", "[]"), ("B", "2010", "2010", "B", "1", "[]", "[]")}


def test_expected_taxa_equal_the_mean_over_all_choices(spark):
    named = {0: "xy", 1: "x", 2: "", 3: "xxz", 4: "x", 5: "y"}
    survey = spark.createDataFrame([(str(v), None, "S", 2010, 1) for v in named] + [("z", "Z", "Z", 2010, 1)], SURVEY)
    records = spark.createDataFrame([(str(v), name, None) for v, names in named.items() for name in names], RECORD)
    for effort in range(1, 8):
        rows = {r.sampleAreaID: r for r in coverage.rarefied_richness(survey, records, effort).collect()}
        choices = [len(set("".join(named[v] for v in chosen))) for chosen in combinations(named, effort)]
        assert len(choices) == comb(6, effort) and rows[None].taxa == 3 and rows["Z"].taxa == 0
        expected = sum(choices) / len(choices) if choices else None
        assert rows[None].expectedTaxa == (None if expected is None else pytest.approx(expected, rel=1e-12))
        assert rows["Z"].expectedTaxa == (0 if effort == 1 else None)


def test_calendar_counts_visits_that_missed_the_name(spark):
    survey = spark.createDataFrame(
        [("1", "A", "A", 2010, 3), ("2", "A", "A", 2011, 3), ("3", "B", "B", None, 4), ("4", "B", "B", 2010, 13)], SURVEY)
    records = spark.createDataFrame([("1", "x", 4), ("1", "x", None), ("4", "y", 1), ("2", None, 9)], RECORD)
    rows = {r.month: tuple(r)[2:] for r in coverage.seasonal_calendar(survey, records).collect() if r.vernacularName == "x"}
    assert coverage.seasonal_calendar(survey, records).count() == len(rows) == 12
    assert rows[3] == (2, 1, 0.5, 2.0) and rows[4] == (1, 0, 0.0, 0.0) and rows[5] == (0, 0, None, None)
