"""Gap-filled, rebased series and the all-area panel of a taxon.

For an eligible series (enough trend rows) every year between the first and
last year of the *whole* trend table is present; a year without a trend row
is filled with index 0.  The series is rebased to its baseline: the value of
the row with the smallest year whose index is non-zero (ties by the smallest
Latin name, nulls last), so the baseline row is exactly 100.  A series with
only zeros has no baseline and a null percentage.

The panel of a taxon holds its series in every area of the trend table.  A
series too thin to chart is shown as zeros in every year, even where the
trend table has values; :func:`avitrend.operators.coverage.filter_eligible`
tells those rows apart from true zeros.

Plan shape: the per-series count and baseline come from one aggregation over
the trend table; the year spine is generated from a one-row bounds table;
the trend values join onto the spine by (area, name, year).  No loop over
areas or taxa runs on the driver, so the plan does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avitrend.constants import BASELINE_PERCENT, DEFAULT_MIN_RECORDS
from avitrend.functions.survey import composite_key
from avitrend.operators.coverage import SERIES_KEYS, year_bounds

PANEL_COLUMNS = [
    "year", "sampleAreaID", "vernacularName", "occID", "trendEventID",
    "scientificName", "rawEventID", "trendIndexValue", "trendIndexType",
    "trendIndexPercentage",
]


def _baseline_order() -> F.Column:
    """Ordering of baseline candidates; null for rows that cannot be one."""
    candidate = (F.col("year").isNotNull() & F.col("trendIndexValue").isNotNull()
                 & (F.col("trendIndexValue") != 0))
    return F.when(candidate, F.struct(F.col("year"),
                                      F.col("scientificName").isNull(),
                                      F.col("scientificName")))


def series_stats(trend: DataFrame) -> DataFrame:
    """Per series: trend row count ``N`` and its baseline year and value."""
    order = _baseline_order()
    return trend.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("N"),
        F.min_by("year", order).cast("int").alias("baselineYear"),
        F.min_by("trendIndexValue", order).alias("baselineValue"),
    )


def year_spine(keys: DataFrame, trend: DataFrame) -> DataFrame:
    """Each row of ``keys`` once per year from the trend table's year bounds.

    The bounds are a single-row aggregate, so attaching them is a one-row
    broadcast; the years are generated per key row with ``sequence``.
    """
    bounds = year_bounds(trend)
    return (keys.crossJoin(bounds)
            .withColumn("year", F.explode(F.sequence("firstYear", "lastYear")))
            .drop("firstYear", "lastYear"))


def _null_safe_keys(left: DataFrame, right: DataFrame, cols: Iterable[str]) -> F.Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def _trend_values(trend: DataFrame) -> DataFrame:
    return trend.select(
        F.col("sampleAreaID").alias("_tArea"), F.col("vernacularName").alias("_tName"),
        F.col("year").alias("_tYear"), "scientificName", "rawEventID",
        "trendIndexType", F.col("trendIndexValue").alias("_tValue"))


def series_year_spine(trend: DataFrame, min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """One row per eligible series (null name included) and year."""
    stats = series_stats(trend).where(F.col("N") >= min_records).select(*SERIES_KEYS)
    spine = year_spine(stats, trend)
    return spine.select(
        *SERIES_KEYS, F.col("year").cast("int").alias("year"),
        composite_key("year", "sampleAreaID", "vernacularName").alias("occID"),
        composite_key("year", "sampleAreaID").alias("trendEventID"))


def _fill(spine: DataFrame, trend: DataFrame, match: F.Column | None = None) -> DataFrame:
    """Left-join trend rows onto a spine by (area, name, year), null-safe."""
    t = _trend_values(trend)
    cond = (spine["sampleAreaID"].eqNullSafe(t["_tArea"])
            & spine["vernacularName"].eqNullSafe(t["_tName"])
            & (spine["year"] == t["_tYear"]))
    if match is not None:
        cond = cond & match
    return spine.join(t, cond, "left").withColumn("filled", F.col("_tYear").isNull())


def series_gap_fill(trend: DataFrame, min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Eligible series with every year present and missing indices set to 0."""
    filled = _fill(series_year_spine(trend, min_records), trend)
    return filled.select(
        *SERIES_KEYS, "year", "scientificName", "rawEventID", "trendIndexType",
        F.coalesce("_tValue", F.lit(0.0)).alias("trendIndexValue"), "filled")


def series_baseline(trend: DataFrame, min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Baseline year and value of each eligible series (null when all zero)."""
    return (series_stats(trend).where(F.col("N") >= min_records)
            .select(*SERIES_KEYS, "baselineYear", "baselineValue"))


def _percentage(value: F.Column, baseline: F.Column) -> F.Column:
    return F.when(baseline.isNotNull(), value / baseline * F.lit(BASELINE_PERCENT))


def relative_index(trend: DataFrame, min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Each eligible series rebased so that its baseline year is 100."""
    filled = series_gap_fill(trend, min_records)
    base = series_baseline(trend, min_records)
    joined = filled.join(base, _null_safe_keys(filled, base, SERIES_KEYS), "left")
    return joined.select(
        filled["sampleAreaID"], filled["vernacularName"], "year", "scientificName",
        "trendIndexValue",
        _percentage(F.col("trendIndexValue"), F.col("baselineValue"))
        .alias("trendIndexPercentage"))


def gap_years(trend: DataFrame, min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Years filled in with zero inside eligible series."""
    return (series_gap_fill(trend, min_records).where(F.col("filled"))
            .select(*SERIES_KEYS, "year"))


def rising_falling_areas(trend: DataFrame, min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Per common name, how many series stand mostly above or below baseline.

    A series is rising when more than half of its rebased rows are above
    100 and falling when more than half are below (filled zeros count as
    below); rows without a percentage are ignored.
    """
    rel = relative_index(trend, min_records).where(F.col("trendIndexPercentage").isNotNull())
    per_series = rel.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("trendIndexPercentage") > BASELINE_PERCENT).alias("_above"),
        F.count_if(F.col("trendIndexPercentage") < BASELINE_PERCENT).alias("_below"))
    return per_series.groupBy("vernacularName").agg(
        F.count_if(F.col("_above") * 2 > F.col("_rows")).cast("bigint").alias("rising"),
        F.count_if(F.col("_below") * 2 > F.col("_rows")).cast("bigint").alias("falling"))


def panel_axes(trend: DataFrame, taxa: Iterable[str] | None = None) -> DataFrame:
    """Every (taxon, area, year) of the panel.

    Areas and years come from the whole trend table before any taxon filter,
    so choosing taxa never shrinks the panel.  The product of taxa and areas
    is the panel itself; the area list is the distinct areas of the census.
    """
    names = trend.select("vernacularName").where(F.col("vernacularName").isNotNull())
    if taxa is not None:
        names = names.where(F.col("vernacularName").isin(list(taxa)))
    names = names.distinct()
    areas = trend.select("sampleAreaID").distinct()
    return year_spine(names.crossJoin(areas), trend)


def panel_rows(axes: DataFrame, trend: DataFrame,
               min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Panel rows for the (area, name, year) rows of ``axes``.

    Eligible series take their trend values (0 where a year is missing) and
    are rebased; thin series are zeros with null descriptive columns.
    """
    stats = series_stats(trend)
    with_stats = axes.join(stats, _null_safe_keys(axes, stats, SERIES_KEYS), "left").select(
        axes["sampleAreaID"], axes["vernacularName"], axes["year"],
        (F.coalesce(stats["N"], F.lit(0)) >= min_records).alias("_eligible"),
        stats["baselineValue"])
    filled = _fill(with_stats, trend, match=with_stats["_eligible"])
    eligible = F.col("_eligible")
    value = F.when(eligible, F.coalesce("_tValue", F.lit(0.0))).otherwise(F.lit(0.0))
    return filled.select(
        F.col("year").cast("int").alias("year"),
        "sampleAreaID", "vernacularName",
        composite_key("year", "sampleAreaID", "vernacularName").alias("occID"),
        F.when(eligible, composite_key("year", "sampleAreaID")).alias("trendEventID"),
        "scientificName", "rawEventID",
        value.alias("trendIndexValue"),
        "trendIndexType",
        F.when(eligible, _percentage(value, F.col("baselineValue")))
         .otherwise(F.lit(0.0)).alias("trendIndexPercentage"),
    )


def trend_panel(trend: DataFrame, taxa: Iterable[str] | None = None,
                min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Filled, rebased series of each taxon in every area; thin series are 0."""
    return panel_rows(panel_axes(trend, taxa), trend, min_records)


def series_rows(trend: DataFrame, keys: DataFrame,
                min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Filled, rebased rows of the eligible series listed in ``keys``.

    ``keys`` holds (sampleAreaID, vernacularName) pairs; only those series
    are expanded over the years, so one chart never builds the whole panel.
    """
    eligible = series_stats(trend).where(F.col("N") >= min_records).select(*SERIES_KEYS)
    wanted = keys.select(*SERIES_KEYS).join(
        eligible, _null_safe_keys(keys, eligible, SERIES_KEYS), "left_semi")
    return panel_rows(year_spine(wanted, trend), trend, min_records)


def series_trend(trend: DataFrame, taxon: str, area: str,
                 min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """One filled, rebased series; no rows when the series is too thin."""
    keys = trend.sparkSession.createDataFrame(
        [(area, taxon)], "sampleAreaID string, vernacularName string")
    return series_rows(trend, keys, min_records)


def placeholder_series(trend: DataFrame, min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """All-zero panel rows of every series too thin to chart.

    Includes areas where the taxon never appeared (their ``N`` is 0).
    """
    axes = panel_axes(trend)
    stats = series_stats(trend).where(F.col("N") >= min_records).select(*SERIES_KEYS)
    thin = axes.join(stats, _null_safe_keys(axes, stats, SERIES_KEYS), "left_anti")
    return thin.select(
        "sampleAreaID", "vernacularName", F.col("year").cast("int").alias("year"),
        composite_key("year", "sampleAreaID", "vernacularName").alias("occID"),
        F.lit(0.0).alias("trendIndexValue"), F.lit(0.0).alias("trendIndexPercentage"))


def above_baseline(panel: DataFrame, threshold: float = BASELINE_PERCENT) -> DataFrame:
    """Panel rows whose percentage is strictly above ``threshold``."""
    return panel.where(F.col("trendIndexPercentage").isNotNull()
                       & (F.col("trendIndexPercentage") > threshold))


def panel_peak(panel: DataFrame) -> DataFrame:
    """Highest rebased percentage of each taxon's panel across all areas."""
    return panel.groupBy("vernacularName").agg(
        F.max("trendIndexPercentage").alias("peakPercentage"))
