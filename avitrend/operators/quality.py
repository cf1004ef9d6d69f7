"""Data quality reports over the delivered tables.

Each report returns the offending rows (or keys) so a data team can fix the
delivery; none of them changes what the survey and trend tables compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from avitrend.functions.survey import date_part, effort_value

POSITION_COLUMNS = ["decimalLatitude", "decimalLongitude", "coordinateUncertaintyInMeters"]


def empty_visits(visits: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Current visits whose eventID no delivered taxon record names."""
    named = occurrences.select("eventID").where(F.col("eventID").isNotNull())
    return visits.join(named, "eventID", "left_anti").select(
        "eventID", "locationID", "eventDate")


def orphan_occurrences(occurrences: DataFrame, events: DataFrame) -> DataFrame:
    """Taxon record rows whose eventID is null or names no delivered visit."""
    known = events.select("eventID").where(F.col("eventID").isNotNull())
    return occurrences.join(known, "eventID", "left_anti").select(
        "lineNumber", "occurrenceID", "eventID")


def null_count_records(records: DataFrame) -> DataFrame:
    """Current taxon records without a count; they void their group's index."""
    return records.where(F.col("individualCount").isNull()).select(
        "occurrenceID", "eventID", "scientificName", "vernacularName")


def event_date_parts(visits: DataFrame) -> DataFrame:
    """Year, month and day of each current visit, split by position."""
    return visits.select("eventID", date_part("eventDate", 1).alias("year"),
                         date_part("eventDate", 2).alias("month"),
                         date_part("eventDate", 3).alias("day"))


def unparsed_event_dates(visits: DataFrame) -> DataFrame:
    """Current visits whose date does not give three numeric parts."""
    parts = visits.select("eventID", "eventDate",
                          date_part("eventDate", 1).alias("year"),
                          date_part("eventDate", 2).alias("month"),
                          date_part("eventDate", 3).alias("day"))
    return parts.where(F.col("year").isNull() | F.col("month").isNull()
                       | F.col("day").isNull())


def sampling_effort_value(visits: DataFrame) -> DataFrame:
    """Observer-minutes read from each current visit's effort text."""
    return visits.select("eventID", effort_value("samplingEffort").alias("samplingEffortValue"))


def unparsed_effort(visits: DataFrame) -> DataFrame:
    """Current visits whose effort text yields no number."""
    return visits.where(effort_value("samplingEffort").isNull()).select(
        "eventID", "samplingEffort")


def unknown_sites(events: DataFrame, habitats: DataFrame) -> DataFrame:
    """Recorded site codes (null included) without a habitat entry."""
    known = habitats.select("locationID").where(F.col("locationID").isNotNull())
    per_site = events.groupBy("locationID").agg(F.count(F.lit(1)).alias("visits"))
    return per_site.join(known, "locationID", "left_anti")


def site_coordinates(visits: DataFrame) -> DataFrame:
    """Distinct position tuples of each site, with the visits recorded there."""
    return visits.groupBy("locationID", *POSITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("visits"))


def coordinate_conflicts(visits: DataFrame) -> DataFrame:
    """Sites recorded with more than one position tuple."""
    return (site_coordinates(visits).groupBy("locationID")
            .agg(F.count(F.lit(1)).alias("tuples"))
            .where(F.col("tuples") >= 2))


def shared_common_names(records: DataFrame) -> DataFrame:
    """Common names carried by two or more Latin names, which merge series.

    Distinct (common, Latin) pairs are reduced before grouping, so a common
    name's list is bounded by its Latin names, not by its records.
    """
    pairs = (records.where(F.col("vernacularName").isNotNull()
                           & F.col("scientificName").isNotNull())
             .select("vernacularName", "scientificName").distinct())
    return (pairs.groupBy("vernacularName")
            .agg(F.sort_array(F.collect_list("scientificName")).alias("latinNames"))
            .where(F.size("latinNames") >= 2))


def measurement_summary(measurements: DataFrame) -> DataFrame:
    """Values per measurement type and unit, with missing values and visits."""
    return measurements.groupBy("measurementType", "measurementUnit").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(F.col("measurementValue").isNull()).cast("bigint").alias("missing"),
        F.count_distinct("eventID").cast("bigint").alias("events"))


def taxon_name_crosswalk(delivered: DataFrame) -> DataFrame:
    """The accepted spelling of every delivered Latin and common name.

    Spellings that differ only in case or white space are one name; the one
    with most rows is accepted, ties going to the lowest in code point order.
    A name of white space only has none.  Rows are counted per distinct name
    first, so the windows see one row for each.
    """
    names = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("name"))
                      for kind in ("scientificName", "vernacularName")))
    counted = (delivered.select(F.explode(names).alias("_named")).select("_named.*")
               .where(F.col("name").isNotNull())
               .groupBy("kind", "name").agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("_spelling", F.btrim(F.regexp_replace("name", r"(?U)\s+", " "))))
    same_spelling = Window.partitionBy("kind", "_spelling")
    same_name = Window.partitionBy("kind", F.lower("_spelling")).orderBy(F.desc("_total"), "_spelling")
    return (counted.withColumn("_total", F.sum("rows").over(same_spelling))
            .select("kind", "name", "rows",
                    F.nullif(F.first("_spelling").over(same_name), F.lit("")).alias("acceptedName")))
