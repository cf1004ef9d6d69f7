"""Yearly abundance index per sample area and taxon, with lineage.

A trend group is ``(year, sampleAreaID, scientificName, vernacularName)``;
null parts form their own group.  Each current visit is paired with its
current taxon records (a visit with none gives one pair with a null taxon).

* ``yearSurveyCount`` is the number of distinct visits in the group - only
  the visits that recorded the taxon, not every visit of the area-year.
* ``trendIndexValue`` is the sum of counts divided by ``yearSurveyCount``,
  and is null when any count of the group is missing.
* ``rawEventID`` lists one eventID per pair, joined by ``;`` in visit line
  order (then record line order), so a visit with three records of the
  taxon appears three times.

Plan shape: current records are first reduced to one row per (visit, Latin
name, common name) - partial counts and sums combine map-side, so a visit
holding a large share of all records shrinks to one row per taxon before
any shuffle.  Only these totals are joined to the visits on ``eventID``.
The visit-taxon rows then go to the trend groups: counts and sums combine
map-side, and a dominant taxon sends at most one row per visit to its
group.  The lineage string is built in two steps: pieces are sorted and
joined per group and range of visit lines (many tasks share a large group),
then the few range fragments of a group are joined in range order.  Only
the final string, which is the output itself, grows with the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avitrend.constants import (
    EXCLUDED_TAXONOMIC_SCOPE,
    TARGET_TAXONOMIC_SCOPE,
    TREND_INDEX_TYPE,
    TREND_TAXON_RANK,
)
from avitrend.functions.survey import composite_key

GROUP_KEYS = ["year", "sampleAreaID", "scientificName", "vernacularName"]

# Visit lines per lineage fragment: the pieces of one group within one range
# of this many lines are sorted and joined by one task.
LINEAGE_RANGE_LINES = 100_000

# Trend table columns, in publication order.
TREND_COLUMNS = [
    "year", "sampleAreaID", "scientificName", "vernacularName", "rawEventID",
    "yearSurveyCount", "trendIndexValue", "trendIndexType", "trendEventID", "occID",
    "timeID", "projectName", "targetTaxonomicScope", "excludedTaxonomicScope",
    "trendTaxonRank", "verbatimSiteNames",
]


def visit_records(survey: DataFrame, records: DataFrame) -> DataFrame:
    """Pairs of survey visits and their current records (left join on eventID).

    Records naming no current visit are dropped; a visit without records
    keeps one pair whose record columns are null.
    """
    label = [c for c in ("siteLabel",) if c in survey.columns]
    v = survey.select("eventID", F.col("lineNumber").alias("visitLine"), "year",
                      "month", "sampleAreaID", *label)
    r = records.select("eventID", F.col("lineNumber").alias("recordLine"),
                       "occurrenceID", "individualCount", "scientificName",
                       "vernacularName")
    return v.join(r, "eventID", "left")


def linked_records(survey: DataFrame, records: DataFrame) -> DataFrame:
    """Current records that name a survey visit, with the visit's line, year and area.

    Stored once, this serves all that needs records by visit without another
    join.  The visits are the smaller side, so each task looks them up in a
    hash table and no record is sorted.
    """
    v = survey.select("eventID", F.col("lineNumber").alias("visitLine"), "year", "sampleAreaID")
    r = records.where(F.col("eventID").isNotNull()).select(
        "eventID", "lineNumber", "occurrenceID", "recordedBy", "individualCount", "scientificName", "vernacularName")
    return r.join(v.hint("shuffle_hash"), "eventID")


def linked_totals(linked: DataFrame, empty: DataFrame) -> DataFrame:
    """What :func:`visit_taxon_totals` gives, from :func:`linked_records` and the visits without records.

    Rows are dealt out by group and range of visit lines before lineage is
    gathered.  Tasks that hold a row or two of each group would otherwise make a
    list for nearly every row.
    """
    none = F.lit(None).cast("string")
    pairs = linked.select("eventID", "visitLine", *GROUP_KEYS, "individualCount").unionByName(empty.select(
        "eventID", F.col("lineNumber").alias("visitLine"), "year", "sampleAreaID", none.alias("scientificName"),
        none.alias("vernacularName"), F.lit(None).cast("bigint").alias("individualCount")))
    totals = pairs.groupBy("eventID", "visitLine", *GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("individualCount").alias("total"), F.count("individualCount").alias("counted"))
    return totals.withColumn("lineRange", _line_range(LINEAGE_RANGE_LINES)).repartition(*GROUP_KEYS, "lineRange")


def _label_key(df: DataFrame) -> list[str]:
    return ["siteLabel"] if "siteLabel" in df.columns else []


def record_totals(records: DataFrame) -> DataFrame:
    """Current records reduced to one row per (visit, Latin name, common name).

    ``pairs`` is the number of records, ``total`` the sum of their counts and
    ``counted`` how many of them have a count.  Records without an eventID
    can match no visit and are left out.
    """
    return (records.where(F.col("eventID").isNotNull())
            .groupBy("eventID", "scientificName", "vernacularName")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.sum("individualCount").alias("total"),
                 F.count("individualCount").alias("counted")))


def visit_taxon_totals(survey: DataFrame, records: DataFrame) -> DataFrame:
    """One row per (visit, trend group) with record count, sum and counted.

    A visit without records keeps one row with null taxon, one pair and no
    counted record, exactly as its single null pair of :func:`visit_records`.
    """
    v = survey.select("eventID", F.col("lineNumber").alias("visitLine"), "year",
                      "month", "sampleAreaID", *_label_key(survey))
    joined = v.join(record_totals(records), "eventID", "left")
    return joined.select(
        "eventID", "visitLine", "month", *GROUP_KEYS, *_label_key(survey),
        F.coalesce("pairs", F.lit(1).cast("bigint")).alias("pairs"),
        "total",
        F.coalesce("counted", F.lit(0).cast("bigint")).alias("counted"))


def _line_range(range_lines: int) -> Column:
    return F.floor(F.col("visitLine") / F.lit(range_lines))


def _lineage_piece() -> F.Column:
    repeated = F.array_join(F.array_repeat(F.col("eventID"), F.col("pairs").cast("int")), ";")
    return F.when(F.col("pairs") == 1, F.col("eventID")).otherwise(repeated)


def _joined_in_order(pieces: str, text: str) -> F.Column:
    """``;``-join the ``text`` fields of an array of structs sorted by their first field."""
    return F.array_join(F.transform(F.sort_array(F.col(pieces)), lambda p: p[text]), ";")


def lineage_fragments(per_visit: DataFrame, keys: list[str],
                      range_lines: int = LINEAGE_RANGE_LINES) -> DataFrame:
    """Partial trend groups: one row per group and range of visit lines.

    Each row carries the visit count, sums and the ``;``-joined lineage of
    its visits in line order.  Ranges never interleave, so joining a group's
    fragments in range order gives its lineage in line order.  Visits that
    have a ``lineRange`` keep it.
    """
    known = "lineRange" in per_visit.columns
    line_range = (F.col("lineRange") if known else _line_range(range_lines)).alias("_range")
    piece = F.struct(F.col("visitLine"), _lineage_piece().alias("piece"))
    months = [F.collect_set("month").alias("_months")] if "month" in per_visit.columns else []
    return per_visit.groupBy(*keys, line_range).agg(
        F.count(F.lit(1)).alias("_visits"),
        F.sum("total").alias("_total"),
        F.sum("counted").alias("_counted"),
        F.sum("pairs").alias("_pairs"),
        F.collect_list(piece).alias("_pieces"),
        *months,
    ).select(*keys, "_visits", "_total", "_counted", "_pairs", *(["_months"] if months else []),
             F.struct("_range", _joined_in_order("_pieces", "piece").alias("text"))
             .alias("_fragment"))


def group_trend(per_visit: DataFrame, with_lineage: bool = True,
                with_months: bool = False,
                range_lines: int = LINEAGE_RANGE_LINES) -> DataFrame:
    """Aggregate per-visit totals into trend groups.

    ``range_lines`` sets how many visit lines share one lineage fragment.
    """
    # The site label depends only on (year, area), so it never splits a group.
    keys = [*GROUP_KEYS, *_label_key(per_visit)]
    if with_lineage:
        parts = lineage_fragments(per_visit, keys, range_lines)
        aggs = [F.sum("_visits").alias("yearSurveyCount"),
                F.sum("_total").alias("_total"),
                F.sum("_counted").alias("_counted"),
                F.sum("_pairs").alias("_pairs"),
                F.collect_list("_fragment").alias("_pieces")]
        months = F.array_distinct(F.flatten(F.collect_list("_months")))
    else:
        parts = per_visit
        aggs = [F.count(F.lit(1)).alias("yearSurveyCount"),
                F.sum("total").alias("_total"),
                F.sum("counted").alias("_counted"),
                F.sum("pairs").alias("_pairs")]
        months = F.collect_set("month")
    if with_months:
        aggs.append(F.size(months).cast("bigint").alias("numOfMonth"))
    grouped = parts.groupBy(*keys).agg(*aggs)
    value = F.when(F.col("_counted") == F.col("_pairs"),
                   F.col("_total").cast("double") / F.col("yearSurveyCount").cast("double"))
    grouped = grouped.withColumn("trendIndexValue", value)
    if with_lineage:
        grouped = grouped.withColumn("rawEventID", _joined_in_order("_pieces", "text"))
    return grouped.drop("_total", "_counted", "_pairs", "_pieces")


def trend_index(survey: DataFrame, records: DataFrame) -> DataFrame:
    """Individuals counted per visit that recorded the taxon, per group."""
    grouped = group_trend(visit_taxon_totals(survey, records),
                          with_lineage=False)
    return grouped.select(*GROUP_KEYS, "yearSurveyCount", "trendIndexValue")


def index_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trend groups whose index or visits differ between two results of :func:`trend_index`.

    ``change`` is ``'added'`` or ``'removed'`` for a group that only one of
    them has, else ``'changed'``.  Both are stacked and grouped, so missing
    key parts match each other and one shuffle does.
    """
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))

    def value(column: str, side: bool) -> Column:
        return F.max(F.when(F.col("_new") == side, F.col(column)))

    changes = both.groupBy(*GROUP_KEYS).agg(
        F.when(F.every("_new"), "added").when(~F.some("_new"), "removed").otherwise("changed").alias("change"),
        value("trendIndexValue", False).alias("oldIndex"), value("trendIndexValue", True).alias("newIndex"),
        value("yearSurveyCount", False).alias("oldVisits"), value("yearSurveyCount", True).alias("newVisits"))
    same = F.col("oldIndex").eqNullSafe(F.col("newIndex")) & F.col("oldVisits").eqNullSafe(F.col("newVisits"))
    return changes.where((F.col("change") != "changed") | ~same)


def event_lineage(survey: DataFrame, records: DataFrame,
                  range_lines: int = LINEAGE_RANGE_LINES) -> DataFrame:
    """Raw visit IDs behind each trend group, in file order, repeats kept."""
    grouped = group_trend(visit_taxon_totals(survey, records), range_lines=range_lines)
    return grouped.select(*GROUP_KEYS, "rawEventID")


def month_coverage(survey: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct non-null survey months behind each trend group."""
    grouped = group_trend(visit_taxon_totals(survey, records),
                          with_lineage=False, with_months=True)
    return grouped.select(*GROUP_KEYS, "numOfMonth")


def site_labels(area_years: DataFrame, rules: DataFrame) -> DataFrame:
    """Historical site label per (sampleAreaID, year) from ordered rules.

    A rule applies when its area matches and ``fromYear <= year <= toYear``
    (a null ``toYear`` is open-ended); the highest ``ruleOrder`` wins, so
    overlapping rules never add rows.  Pairs that no rule covers keep the
    area code as their label.  ``area_years`` should be distinct pairs; the
    rules join is a range join against a lookup of a few rows.
    """
    r = rules.select(F.col("sampleAreaID").alias("_ruleArea"), "fromYear", "toYear",
                     "ruleOrder", F.col("verbatimSiteNames").alias("_label"))
    cond = ((area_years["sampleAreaID"] == r["_ruleArea"])
            & (area_years["year"] >= r["fromYear"])
            & (r["toYear"].isNull() | (area_years["year"] <= r["toYear"])))
    matched = (area_years.join(r, cond, "inner")
               .groupBy("sampleAreaID", "year")
               .agg(F.max_by("_label", "ruleOrder").alias("_label")))
    return (area_years.join(matched, ["sampleAreaID", "year"], "left")
            .select("year", "sampleAreaID",
                    F.coalesce("_label", "sampleAreaID").alias("verbatimSiteNames")))


def label_visits(visits: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``siteLabel``: the historical site label of each visit's area-year.

    The rules are a lookup of a few rows joined by area with a year-range
    condition; where rules overlap, a window over the visit (already
    partitioned by eventID from de-duplication, so no new shuffle) keeps the
    highest ``ruleOrder``.  Visits no rule covers keep their area code.
    """
    r = rules.select(F.col("sampleAreaID").alias("_ruleArea"), "fromYear", "toYear",
                     F.col("ruleOrder").alias("_ruleOrder"),
                     F.col("verbatimSiteNames").alias("_label"))
    cond = ((F.col("sampleAreaID") == F.col("_ruleArea"))
            & (F.col("year") >= F.col("fromYear"))
            & (F.col("toYear").isNull() | (F.col("year") <= F.col("toYear"))))
    w = Window.partitionBy("eventID").orderBy(F.col("_ruleOrder").desc_nulls_last())
    return (visits.join(r, cond, "left")
            .withColumn("_ruleRank", F.row_number().over(w))
            .where(F.col("_ruleRank") == 1)
            .withColumn("siteLabel", F.coalesce("_label", "sampleAreaID"))
            .drop("_ruleArea", "fromYear", "toYear", "_ruleOrder", "_label", "_ruleRank"))


def trend_metadata(grouped: DataFrame, project_name: str) -> DataFrame:
    """Add keys, project name, scope and rank constants to trend groups."""
    return grouped.withColumns({
        "trendIndexType": F.lit(TREND_INDEX_TYPE),
        "trendEventID": composite_key("year", "sampleAreaID"),
        "occID": composite_key("year", "sampleAreaID", "vernacularName"),
        "timeID": composite_key("sampleAreaID", "vernacularName"),
        "projectName": F.lit(project_name),
        "targetTaxonomicScope": F.lit(TARGET_TAXONOMIC_SCOPE),
        "excludedTaxonomicScope": F.lit(EXCLUDED_TAXONOMIC_SCOPE),
        "trendTaxonRank": F.lit(TREND_TAXON_RANK),
        "verbatimSiteNames": F.col("sampleAreaID"),
    })


def trend_table(survey: DataFrame, records: DataFrame, rules: DataFrame | None,
                project_name: str, with_lineage: bool = True) -> DataFrame:
    """The full trend table; ``rules=None`` keeps the area code as site label.

    Without lineage ``rawEventID`` is null and no visit IDs are gathered.
    """
    if rules is not None:
        survey = label_visits(survey, rules)
    grouped = group_trend(visit_taxon_totals(survey, records), with_lineage)
    if not with_lineage:
        grouped = grouped.withColumn("rawEventID", F.lit(None).cast("string"))
    trend = trend_metadata(grouped, project_name)
    if rules is not None:
        trend = trend.withColumn("verbatimSiteNames", F.col("siteLabel"))
    return trend.select(*TREND_COLUMNS)


def label_groups(groups: DataFrame, rules: DataFrame) -> DataFrame:
    """Set ``verbatimSiteNames`` of trend groups by the rules of :func:`label_visits`.

    The rules of an area are one row, highest ``ruleOrder`` first, so overlapping
    rules add no rows.
    """
    ranked = F.sort_array(F.collect_list(F.struct("ruleOrder", "fromYear", "toYear", "verbatimSiteNames")), asc=False)
    of_area = rules.groupBy(F.col("sampleAreaID").alias("_ruleArea")).agg(ranked.alias("_rules"))
    fitting = F.filter("_rules", lambda r: (F.col("year") >= r["fromYear"]) & (r["toYear"].isNull() | (F.col("year") <= r["toYear"])))
    return (groups.join(of_area, F.col("sampleAreaID") == F.col("_ruleArea"), "left")
            .withColumn("verbatimSiteNames", F.coalesce(F.get(fitting, F.lit(0))["verbatimSiteNames"], "sampleAreaID"))
            .drop("_ruleArea", "_rules"))


def linked_trend(linked: DataFrame, empty: DataFrame, rules: DataFrame, project_name: str) -> DataFrame:
    """The trend table from :func:`linked_records` and the visits without records."""
    groups = trend_metadata(group_trend(linked_totals(linked, empty)), project_name)
    return label_groups(groups, rules).select(*TREND_COLUMNS)


def area_year_roster(survey: DataFrame, project_name: str) -> DataFrame:
    """Distinct (year, area) of the trend groups, labelled with the area code.

    Every current visit yields at least one trend group (a visit without
    records gives the null-taxon group), so the pairs are those of the
    visits and no record is read.
    """
    pairs = survey.select("year", "sampleAreaID").distinct()
    return pairs.select("year", "sampleAreaID",
                        F.col("sampleAreaID").alias("verbatimSiteNames"),
                        F.lit(project_name).alias("projectName"))


def area_year_site_label(survey: DataFrame, rules: DataFrame) -> DataFrame:
    """Historical site label of each (year, area) pair of the trend groups."""
    return site_labels(survey.select("sampleAreaID", "year").distinct(), rules)
