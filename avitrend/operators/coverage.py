"""Coverage counts over survey and trend rows, and series eligibility.

A series is ``(sampleAreaID, vernacularName)``; the null common name is a
series too.  Eligibility counts trend *rows*, not years: two Latin names
sharing a common name in one year count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avitrend.constants import DEFAULT_MIN_RECORDS, DEFAULT_PLANNED_VISITS
from avitrend.functions.survey import composite_key

SERIES_KEYS = ["sampleAreaID", "vernacularName"]


def distinct_with_null(col: str) -> F.Column:
    """Distinct values of ``col`` where a null counts as one more value."""
    return F.count_distinct(F.struct(F.col(col))).cast("bigint")


def area_year_coverage(survey: DataFrame) -> DataFrame:
    """Distinct surveyed years per sample area (a null year is one value)."""
    return survey.groupBy("sampleAreaID").agg(distinct_with_null("year").alias("n_year"))


def taxon_year_coverage(trend: DataFrame) -> DataFrame:
    """Distinct recorded years per common name and area."""
    return trend.groupBy("vernacularName", "sampleAreaID").agg(
        distinct_with_null("year").alias("n_year"))


def series_counts(trend: DataFrame) -> DataFrame:
    """Trend rows per series as ``N``."""
    return trend.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("N"))


def eligible_series(trend: DataFrame, min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Series with at least ``min_records`` trend rows."""
    return (series_counts(trend).where(F.col("N") >= min_records)
            .select(composite_key(*SERIES_KEYS).alias("timeID"), *SERIES_KEYS, "N"))


def ineligible_series(trend: DataFrame, min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Series with trend rows but fewer than ``min_records`` of them."""
    return series_counts(trend).where(F.col("N") < min_records).select(*SERIES_KEYS, "N")


def filter_eligible(df: DataFrame, eligible: DataFrame, keep: bool = True) -> DataFrame:
    """Keep (or with ``keep=False`` drop) rows of ``df`` in an eligible series."""
    cond = (df["sampleAreaID"].eqNullSafe(eligible["sampleAreaID"])
            & df["vernacularName"].eqNullSafe(eligible["vernacularName"]))
    return df.join(eligible, cond, "left_semi" if keep else "left_anti")


def year_bounds(trend: DataFrame) -> DataFrame:
    """One row: first and last non-null year of the whole trend table."""
    return trend.agg(F.min("year").cast("int").alias("firstYear"),
                     F.max("year").cast("int").alias("lastYear"))


def area_list(trend: DataFrame) -> DataFrame:
    """Distinct sample areas (null included) with their first year."""
    return trend.groupBy("sampleAreaID").agg(F.min("year").cast("int").alias("firstYear"))


def series_peak(trend: DataFrame) -> DataFrame:
    """Highest non-null index of each series."""
    return trend.groupBy(*SERIES_KEYS).agg(F.max("trendIndexValue").alias("peakIndex"))


def area_richness(trend: DataFrame) -> DataFrame:
    """Distinct non-null common names per area and year of the trend table."""
    return trend.groupBy("sampleAreaID", "year").agg(
        F.count_distinct("vernacularName").cast("bigint").alias("taxa"))


def approx_area_richness(pairs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct common names per area and year.

    Works on visit-taxon rows directly: each task builds a HyperLogLog++
    sketch per group and only the sketches are shuffled, so neither the
    trend table nor the distinct names are materialised.
    """
    return pairs.groupBy("sampleAreaID", "year").agg(
        F.approx_count_distinct("vernacularName", relative_error)
        .cast("bigint").alias("taxaEstimate"))


def approx_index_quantiles(trend: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the index per common name."""
    q = F.percentile_approx("trendIndexValue", [0.5, 0.9], accuracy)
    return (trend.where(F.col("trendIndexValue").isNotNull())
            .groupBy("vernacularName").agg(q.alias("_q"))
            .select("vernacularName",
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def visit_plan_shortfall(survey: DataFrame,
                         planned: int = DEFAULT_PLANNED_VISITS) -> DataFrame:
    """Visits per area and year against a planned number per year.

    Survey rows are one per current visit, so counting rows counts distinct
    visits without a distinct aggregation.
    """
    visits = (survey.where(F.col("year").isNotNull())
              .groupBy("sampleAreaID", "year")
              .agg(F.count(F.lit(1)).alias("visits")))
    return visits.withColumn("shortfall", (F.lit(planned) - F.col("visits")).cast("bigint"))


def observer_effort(survey: DataFrame, names: DataFrame) -> DataFrame:
    """Survey effort per sample area and year, to weigh the index by effort.

    ``survey`` holds survey rows (one per current visit) and ``names`` the
    observer names of each visit (:func:`avitrend.operators.survey.
    visit_observer_names`).  Visits without a year are left out.  Per
    (sampleAreaID, year): ``visits``; ``effortVisits``, the visits whose
    effort parsed; ``observerMinutes`` and ``visitMinutes``, the summed
    effort and duration; ``observers``, the distinct names over the visits.

    One shuffle: each visit is exploded into one row per name, and only its
    first row carries the visit's effort and duration, so the sums count
    each visit once while the distinct names combine map-side.
    """
    rows = (survey.where(F.col("year").isNotNull())
            .select("eventID", "sampleAreaID", "year", "samplingEffortValue",
                    "eventDurationValue")
            .join(names, "eventID", "left")
            .select("sampleAreaID", "year", "samplingEffortValue", "eventDurationValue",
                    F.posexplode_outer("observerNames").alias("_pos", "_name")))
    first = F.coalesce(F.col("_pos") == 0, F.lit(True))
    return rows.groupBy("sampleAreaID", "year").agg(
        F.count_if(first).cast("bigint").alias("visits"),
        F.count(F.when(first, F.col("samplingEffortValue"))).alias("effortVisits"),
        F.sum(F.when(first, F.col("samplingEffortValue"))).alias("observerMinutes"),
        F.sum(F.when(first, F.col("eventDurationValue"))).alias("visitMinutes"),
        F.count_distinct("_name").alias("observers"),
    )


def rarefied_richness(survey: DataFrame, records: DataFrame, effort: int = DEFAULT_PLANNED_VISITS) -> DataFrame:
    """Common names to expect per area and year from the same number of visits everywhere.

    ``expectedTaxa`` is the mean number of names over every choice of ``effort``
    of the area-year's visits: each name counts with the chance that the choice
    holds a visit that recorded it.  It is null where there were fewer visits.
    """
    if effort < 1:
        raise ValueError("effort must be one visit or more")
    visits = survey.groupBy("sampleAreaID", "year").agg(F.count(F.lit(1)).alias("visits"))
    named = records.where("eventID is not null and vernacularName is not null").select("eventID", "vernacularName").distinct()
    recorded = (survey.select("eventID", "sampleAreaID", "year").join(named, "eventID")
                .groupBy(F.col("sampleAreaID").alias("_area"), F.col("year").alias("_year"), "vernacularName")
                .agg(F.count(F.lit(1)).alias("_with")))
    # Visits drawn one by one, none of which recorded the name.
    missed = F.aggregate(F.sequence(F.lit(0), F.lit(effort - 1)), F.lit(1.0), lambda chance, drawn: chance * F.greatest(
        F.col("visits") - F.col("_with") - drawn, F.lit(0)) / (F.col("visits") - drawn))
    same = F.col("sampleAreaID").eqNullSafe(F.col("_area")) & F.col("year").eqNullSafe(F.col("_year"))
    return (visits.join(recorded, same, "left").groupBy("sampleAreaID", "year", "visits").agg(
        F.count("vernacularName").alias("taxa"),
        F.sum(F.when(F.col("visits") >= effort, F.when(F.col("_with").isNull(), 0.0).otherwise(1 - missed))).alias("expectedTaxa")))


def seasonal_calendar(survey: DataFrame, records: DataFrame) -> DataFrame:
    """How often and how numerous each common name is in every month, over all years and areas.

    Visits that missed the name count as well, so months with many visits do not
    stand out.  Only visits with a month from 1 to 12 are used.  ``frequency`` and
    ``meanCount`` are null in months without any visit.
    """
    dated = survey.where(F.col("month").between(1, 12)).select("eventID", "month")
    per_visit = (records.where("eventID is not null and vernacularName is not null").groupBy("eventID", "vernacularName")
                 .agg(F.sum("individualCount").alias("total")))
    seen = (dated.join(per_visit, "eventID").groupBy("vernacularName", "month")
            .agg(F.count(F.lit(1)).alias("recorded"), F.coalesce(F.sum("total"), F.lit(0)).alias("total")))
    calendar = (seen.groupBy("vernacularName")
                .agg(F.map_from_entries(F.collect_list(F.struct("month", F.struct("recorded", "total")))).alias("_months"))
                .select("vernacularName", "_months", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
                .select("vernacularName", "month", F.try_element_at("_months", F.col("month")).alias("_seen")))
    visits = F.coalesce("_visits", F.lit(0))
    recorded, total = (F.coalesce(F.col(f"_seen.{name}"), F.lit(0)) for name in ("recorded", "total"))
    return calendar.join(dated.groupBy("month").agg(F.count(F.lit(1)).alias("_visits")), "month", "left").select(
        "vernacularName", "month", visits.alias("visits"), recorded.alias("recorded"),
        (recorded / F.col("_visits")).alias("frequency"), (total / F.col("_visits")).alias("meanCount"))
