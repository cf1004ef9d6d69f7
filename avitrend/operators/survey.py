"""Survey rows: one per current visit, with area, effort, duration and habitat.

The visit table is enriched in the order the census workflow defines:

1. the observer count comes from the visit's first current taxon record,
2. the habitat is attached by the recorded site, before sites are pooled,
3. the date, effort and duration are parsed,
4. relocated sites are pooled into stable sample areas.

Lookup tables (aliases, habitats) are a few rows; Spark's planner
broadcasts them because their scanned size is under the broadcast
threshold, and falls back to a shuffle join if a lookup ever grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from avitrend.constants import (
    DURATION_UNIT,
    EFFORT_UNIT,
    EXCLUDED_TAXONOMIC_SCOPE,
    TARGET_TAXONOMIC_SCOPE,
)
from avitrend.functions.survey import (
    date_part,
    effort_value,
    event_duration,
    observer_count,
    observer_names,
)
from avitrend.operators.revisions import current_records, current_visits

# Survey table columns, in publication order.
SURVEY_COLUMNS = [
    "eventID", "sampleAreaID", "verbatimSiteNames", "targetTaxonomicScope",
    "excludedTaxonomicScope", "geospatialScopeAreaValue", "geospatialScopeAreaUnit",
    "totalAreaSampledValue", "totalAreaSampledUnit", "eventDurationValue",
    "eventDurationUnit", "year", "month", "day", "samplingEffortValue",
    "samplingEffortUnit", "targetHabitatScope", "excludedHabitatScope",
]


def first_per_key(df: DataFrame, key: str, order: str = "lineNumber") -> DataFrame:
    """The row with the lowest ``order`` value for each ``key``."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn("_first", F.row_number().over(w)) \
        .where(F.col("_first") == 1).drop("_first")


def visit_observers(records: DataFrame) -> DataFrame:
    """Observer count per visit from its current record with the lowest line.

    ``records`` must already be current versions.  A missing ``recordedBy``
    on that record counts as one observer.
    """
    # Counted before the first is chosen: numbers combine in each task without a sort.
    line = F.coalesce("lineNumber", F.lit(2**63 - 1))
    return (records.where(F.col("eventID").isNotNull()).groupBy("eventID")
            .agg(F.min_by(observer_count("recordedBy"), line).alias("num_observer")))


def visit_observer_names(records: DataFrame) -> DataFrame:
    """Observer names per visit from its current record with the lowest line.

    ``records`` must already be current versions; a missing ``recordedBy``
    gives a null list.
    """
    first = first_per_key(records.select("eventID", "lineNumber", "recordedBy")
                          .where(F.col("eventID").isNotNull()), "eventID")
    return first.select("eventID", observer_names("recordedBy").alias("observerNames"))


def attach_observers(visits: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``num_observer``; null only for a visit without any current record."""
    return visits.join(visit_observers(records), "eventID", "left")


def attach_habitat(visits: DataFrame, habitats: DataFrame) -> DataFrame:
    """Add ``targetHabitatScope`` by exact match of the recorded site code."""
    return visits.join(
        habitats.select("locationID", "targetHabitatScope"), "locationID", "left")


def pool_sites(visits: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``sampleAreaID``: the alias area of the site, else the site itself."""
    a = aliases.select(F.col("locationID").alias("_aliasSite"),
                       F.col("sampleAreaID").alias("_aliasArea"))
    return (visits.join(a, visits["locationID"] == a["_aliasSite"], "left")
            .withColumn("sampleAreaID", F.coalesce("_aliasArea", "locationID"))
            .drop("_aliasSite", "_aliasArea"))


def parse_visit_fields(visits: DataFrame) -> DataFrame:
    """Add year, month, day, sampling effort and duration columns."""
    return visits.withColumns({
        "year": date_part("eventDate", 1),
        "month": date_part("eventDate", 2),
        "day": date_part("eventDate", 3),
        "samplingEffortValue": effort_value("samplingEffort"),
    }).withColumn("eventDurationValue",
                  event_duration("samplingEffortValue", "num_observer"))


def survey_visits(events: DataFrame, occurrences: DataFrame, aliases: DataFrame,
                  habitats: DataFrame, records: DataFrame | None = None,
                  visits: DataFrame | None = None) -> DataFrame:
    """Survey rows plus ``lineNumber`` and ``num_observer`` for later steps.

    ``events`` and ``occurrences`` are loaded delivered rows; the current
    versions are taken here.  Pass ``records`` or ``visits`` to reuse current
    versions that were already computed; visits that have ``num_observer``
    need no records.
    """
    current = visits if visits is not None else current_visits(events)
    needed = ["eventID", "lineNumber", "locationID", "eventDate", "samplingEffort",
              "sampleSizeValue", "sampleSizeUnit"]
    if "num_observer" in current.columns:
        observed = current.select(*needed, "num_observer")
    else:
        recs = records if records is not None else current_records(occurrences)
        observed = attach_observers(current.select(*needed), recs)
    enriched = parse_visit_fields(attach_habitat(observed, habitats))
    pooled = pool_sites(enriched, aliases)
    return survey_projection(pooled, ["lineNumber", "num_observer"])


def survey_projection(visits: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Select the survey columns from enriched, pooled visits.

    ``visits`` carries the delivered visit fields plus ``num_observer``,
    ``targetHabitatScope``, the parsed date and effort and ``sampleAreaID``;
    ``extra`` columns are kept after the survey columns.
    """
    return visits.select(
        "eventID",
        "sampleAreaID",
        F.col("locationID").alias("verbatimSiteNames"),
        F.lit(TARGET_TAXONOMIC_SCOPE).alias("targetTaxonomicScope"),
        F.lit(EXCLUDED_TAXONOMIC_SCOPE).alias("excludedTaxonomicScope"),
        F.col("sampleSizeValue").alias("geospatialScopeAreaValue"),
        F.col("sampleSizeUnit").alias("geospatialScopeAreaUnit"),
        F.col("sampleSizeValue").alias("totalAreaSampledValue"),
        F.col("sampleSizeUnit").alias("totalAreaSampledUnit"),
        "eventDurationValue",
        F.lit(DURATION_UNIT).alias("eventDurationUnit"),
        "year", "month", "day",
        "samplingEffortValue",
        F.lit(EFFORT_UNIT).alias("samplingEffortUnit"),
        "targetHabitatScope",
        F.lit(None).cast("string").alias("excludedHabitatScope"),
        *(extra or []),
    )


def area_visits(visits: DataFrame, aliases: DataFrame) -> DataFrame:
    """Current visits with area, date parts and plot size, without observers."""
    parsed = visits.select(
        "eventID", "lineNumber", "locationID", "sampleSizeValue", "sampleSizeUnit",
        date_part("eventDate", 1).alias("year"), date_part("eventDate", 2).alias("month"),
        date_part("eventDate", 3).alias("day"))
    return pool_sites(parsed, aliases).select(
        "eventID", "lineNumber", "sampleAreaID",
        F.col("locationID").alias("verbatimSiteNames"), "year", "month", "day",
        F.col("sampleSizeValue").alias("geospatialScopeAreaValue"),
        F.col("sampleSizeUnit").alias("geospatialScopeAreaUnit"),
        F.col("sampleSizeValue").alias("totalAreaSampledValue"),
        F.col("sampleSizeUnit").alias("totalAreaSampledUnit"))


def survey_table(events: DataFrame, occurrences: DataFrame, aliases: DataFrame,
                 habitats: DataFrame) -> DataFrame:
    """One survey row per current visit, in the published column order."""
    return survey_visits(events, occurrences, aliases, habitats).select(*SURVEY_COLUMNS)


def site_first_seen(events: DataFrame) -> DataFrame:
    """Recorded sites in the order they first appear in the visit file.

    The ordering window runs over the distinct sites only (one row each),
    never over visits.
    """
    sites = (events.where(F.col("locationID").isNotNull())
             .groupBy("locationID")
             .agg(F.min("lineNumber").alias("firstLine"),
                  F.count(F.lit(1)).alias("visits")))
    return sites.withColumn(
        "seenOrder", F.row_number().over(Window.orderBy("firstLine", "locationID")))


def habitat_by_first_seen(events: DataFrame, habitats: DataFrame, labels: DataFrame) -> DataFrame:
    """Give the n-th listed site in file order the n-th positional label.

    Sites are compared in upper case and listed where ``habitats`` holds them;
    others keep null.  The query fails when the number of listed sites differs
    from the number of labels, since every label could then be a wrong one.
    """
    sites = (events.where(F.col("locationID").isNotNull()).groupBy(F.upper("locationID").alias("locationID"))
             .agg(F.min("lineNumber").alias("_first")))
    listed = habitats.select(F.upper("locationID").alias("locationID")).distinct()
    numbered = sites.join(listed, "locationID", "left_semi").select(
        "locationID", F.row_number().over(Window.orderBy("_first", "locationID")).alias("position"))
    counts = numbered.agg(F.count(F.lit(1)).alias("_sites")).crossJoin(labels.agg(F.count(F.lit(1)).alias("_labels")))
    checked = F.when(F.col("_sites") == F.col("_labels"), F.col("position")).otherwise(
        F.raise_error(F.format_string("%d listed sites but %d habitat labels", "_sites", "_labels")).cast("int"))
    return (sites.select("locationID").join(numbered, "locationID", "left").crossJoin(counts)
            .select("locationID", checked.alias("position"))
            .join(labels.select("position", "targetHabitatScope"), "position", "left")
            .select("locationID", "position", "targetHabitatScope"))
