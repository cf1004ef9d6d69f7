"""Where sites stand and which sites an area had, worked out from the visits.

Both check what the hand-kept lookups say: sites at one place under several
codes belong together, and an area's sites per year should be those that the
relocation rules name.
"""

from __future__ import annotations

from itertools import product
from math import pi, sin, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avitrend.operators.survey import pool_sites
from avitrend.session import materialize

#: Radius of the sphere on which distances are measured, in metres.
EARTH_RADIUS = 6_371_000.0

#: Steps from a cell to half of the cells that may hold a close position; the others step to it.
_STEPS = [step for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)]


def distance(latitude: str, longitude: str, other_latitude: str, other_longitude: str) -> Column:
    """Metres along the great circle between two positions in degrees."""
    rise = F.sin(F.radians(F.col(other_latitude) - F.col(latitude)) / 2)
    turn = F.sin(F.radians(F.col(other_longitude) - F.col(longitude)) / 2)
    square = rise * rise + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * turn * turn
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def _cell(max_distance: float) -> Column:
    """The cube in space that holds a position; two positions in one cube are never further apart than allowed.

    Cubes know neither a date line nor poles.  Close positions are at most two cubes apart in each direction.
    """
    chord = 2 * EARTH_RADIUS * sin(min(max_distance / EARTH_RADIUS, pi) / 2)
    side = chord * (1 - 1e-6) / sqrt(3)
    up, around = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(up) * F.cos(around), "y": F.cos(up) * F.sin(around), "z": F.sin(up)}
    return F.struct(*(F.floor(axis * EARTH_RADIUS / side).alias(name) for name, axis in axes.items()))


def _close_cells(positions: DataFrame, max_distance: float) -> DataFrame:
    """Pairs of different cells (cell, other) that hold positions close to each other."""
    places = positions.select("cell", "latitude", "longitude").distinct()
    step = F.explode(F.array(*(F.struct(*(F.lit(n).alias(axis) for axis, n in zip("xyz", s))) for s in _STEPS)))
    cells = places.select("cell").distinct()
    near = (cells.select("cell", step.alias("step"))
            .select("cell", F.struct(*((F.col(f"cell.{a}") + F.col(f"step.{a}")).alias(a) for a in "xyz")).alias("other"))
            .join(cells.select(F.col("cell").alias("other")), "other", "left_semi"))
    others = places.select(F.col("cell").alias("other"), F.col("latitude").alias("otherLatitude"),
                           F.col("longitude").alias("otherLongitude"))
    return (near.join(places, "cell").join(others, "other")
            .where(distance("latitude", "longitude", "otherLatitude", "otherLongitude") <= max_distance)
            .select("cell", "other").distinct())


def linked_groups(links: DataFrame) -> DataFrame:
    """The group of each node: ``node`` and ``root``, a member that stands for all in reach.

    ``links`` holds pairs (``node``, ``other``); a node without partners is linked
    to itself.  Each round draws a new random order, merges every node into the
    first of its partners and that one's own first partner, and goes on with the
    links between what is left.  A constant share of nodes goes in each round,
    however long the chains are.
    """
    both = materialize(links.select("node", "other").union(links.select("other", "node")).distinct(), "site-links")
    groups = both.select("node", F.col("node").alias("root")).distinct()
    open_links, turn = both.where("node != other"), 0
    while not open_links.isEmpty():
        def drawn(node: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))

        first = materialize(open_links.groupBy("node").agg(F.least(F.min(drawn("other")), drawn("node")).alias("first"))
                            .select("node", F.col("first.node").alias("first")), "site-merges")
        merged = materialize(first.join(first.select(F.col("node").alias("first"), F.col("first").alias("root")), "first")
                             .select("node", "root"), "site-merges")
        groups = materialize(groups.withColumnRenamed("root", "old")
                             .join(merged.withColumnRenamed("node", "old"), "old", "left")
                             .select("node", F.coalesce("root", "old").alias("root")), "site-groups")
        others = merged.select(F.col("node").alias("other"), F.col("root").alias("otherRoot"))
        open_links = materialize(open_links.join(merged, "node").join(others, "other").where("root != otherRoot")
                                 .select(F.col("root").alias("node"), F.col("otherRoot").alias("other")).distinct(), "site-links")
        turn += 1
    return groups


def sites_pooled_by_position(visits: DataFrame, aliases: DataFrame, max_distance: float = 500.0) -> DataFrame:
    """Every recorded site with the site that stands for all codes used at its place.

    Two sites are at one place if positions of theirs are at most
    ``max_distance`` metres apart (one metre at least), directly or through other
    sites.  The most visited site of a group, ties to the lowest code, is its
    ``pooledSite``.  Positions that are missing or impossible link nothing.

    All sites in one cell are linked through the cell, so many codes at one
    place need no comparison; distinct positions are compared between
    neighbouring cells only.
    """
    if not max_distance >= 1:
        raise ValueError("max_distance must be one metre or more")
    recorded = materialize(
        visits.where("locationID is not null")
        .groupBy("locationID", F.col("decimalLatitude").alias("latitude"), F.col("decimalLongitude").alias("longitude"))
        .agg(F.count(F.lit(1)).alias("visits")), "site-positions")
    positions = (recorded.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
                 .withColumn("cell", _cell(max_distance)))
    as_cell = F.struct(F.col("cell"), F.lit(None).cast("string").alias("site"))
    as_site = F.struct(F.lit(None).cast("struct<x:bigint,y:bigint,z:bigint>").alias("cell"), F.col("locationID").alias("site"))
    links = (positions.select(as_cell.alias("node"), as_site.alias("other"))
             .union(_close_cells(positions, max_distance).select(
                 as_cell.alias("node"), F.struct(F.col("other").alias("cell"), F.lit(None).cast("string").alias("site")).alias("other")))
             .union(recorded.select(as_site.alias("node"), as_site.alias("other"))))
    groups = linked_groups(links).where("node.site is not null").select(F.col("node.site").alias("locationID"), "root")
    sites = pool_sites(recorded.groupBy("locationID").agg(F.sum("visits").alias("visits")), aliases).join(groups, "locationID")
    chosen = sites.groupBy("root").agg(
        F.min_by("locationID", F.struct(-F.col("visits"), F.col("locationID"))).alias("pooledSite"),
        F.count(F.lit(1)).alias("groupSites"))
    return sites.join(chosen, "root").select("locationID", "visits", "sampleAreaID", "pooledSite", "groupSites")


def site_history_from_visits(survey: DataFrame, rules: DataFrame) -> DataFrame:
    """The sites of each area over the years, as visited, and where the relocation rules differ.

    One row per area and longest stretch of visited years with the same sites;
    years without a visit do not end it.  ``differingYears`` are those whose site
    label names other sites, ``overlappingYears`` those that several rules cover.
    Visits without an area or a year are left out.
    """
    rule = rules.select(F.col("sampleAreaID").alias("_area"), "fromYear", "toYear", "ruleOrder",
                        F.col("verbatimSiteNames").alias("_label"))
    covered = ((F.col("sampleAreaID") == F.col("_area")) & (F.col("year") >= F.col("fromYear"))
               & (F.col("toYear").isNull() | (F.col("year") <= F.col("toYear"))))
    years = (survey.where("sampleAreaID is not null and year is not null").groupBy("sampleAreaID", "year")
             .agg(F.sort_array(F.collect_set("verbatimSiteNames")).alias("sites"), F.count(F.lit(1)).alias("visits"))
             .join(rule, covered, "left").groupBy("sampleAreaID", "year", "sites", "visits")
             .agg(F.coalesce(F.max_by("_label", "ruleOrder"), "sampleAreaID").alias("label"), F.count("_area").alias("rules")))
    in_order = Window.partitionBy("sampleAreaID").orderBy("year")
    named = F.sort_array(F.array_distinct(F.split("label", ";")))
    return (years.withColumn("moved", (~F.col("sites").eqNullSafe(F.lag("sites").over(in_order))).cast("int"))
            .withColumn("run", F.sum("moved").over(in_order))
            .groupBy("sampleAreaID", "run").agg(
                F.min("year").alias("fromYear"), F.max("year").alias("toYear"),
                F.array_join(F.first("sites"), ";").alias("verbatimSiteNames"), F.sum("visits").alias("visits"),
                F.sort_array(F.collect_list(F.when(named != F.col("sites"), F.col("year")))).alias("differingYears"),
                F.sort_array(F.collect_list(F.when(F.col("rules") > 1, F.col("year")))).alias("overlappingYears"))
            .drop("run"))
