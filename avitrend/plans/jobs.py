"""One job per table or report, each over a folder of delivered tables.

Every function takes a session and ``data_dir``, the folder holding
``dwc_event``, ``dwc_occurrence``, ``dwc_measurement`` and the site lookups
as Parquet, plus optional parameters, and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avitrend.constants import (
    BASELINE_PERCENT,
    DEFAULT_MIN_RECORDS,
    DEFAULT_PLANNED_VISITS,
    DEFAULT_PROJECT_NAME,
    DEFAULT_PUBLISHED,
)
from avitrend.operators import (
    change,
    conditions,
    coverage,
    limits,
    observers,
    places,
    publish,
    quality,
    revisions,
    series,
    survey,
    trend,
)
from avitrend.plans.census import Census
from avitrend.session import materialize, scratch_path
from avitrend.sources import tables


# Loads -------------------------------------------------------------------

def event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered visit row, typed, trimmed, in file order."""
    return Census(spark, data_dir).events


def occurrence_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered taxon record row, typed, trimmed, in file order."""
    return Census(spark, data_dir).occurrences


def measurement_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement row, all values kept as delivered text."""
    return Census(spark, data_dir).measurements


# Versions and validation -------------------------------------------------

def event_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each visit and its number of delivered copies."""
    return revisions.event_latest_revision(Census(spark, data_dir).events)


def occurrence_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each taxon record and its number of revisions."""
    return revisions.occurrence_latest_revision(Census(spark, data_dir).occurrences)


def event_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit keys that are null or delivered more than once."""
    return revisions.event_key_violations(Census(spark, data_dir).events)


def visit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows left out of the survey, with the reason."""
    return revisions.visit_quarantine(Census(spark, data_dir).events)


def record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxon record rows that the trend does not count, with the reason."""
    delivered = tables.read_table(spark, data_dir, "dwc_occurrence", tables.OCCURRENCE_COLUMNS)
    return revisions.record_quarantine(delivered, Census(spark, data_dir).visits)


def record_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of each taxon record, with what changed."""
    return revisions.record_revision_log(tables.read_table(spark, data_dir, "dwc_occurrence", tables.OCCURRENCE_COLUMNS))


def taxon_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted spelling of every delivered Latin and common name."""
    return quality.taxon_name_crosswalk(tables.read_table(spark, data_dir, "dwc_occurrence", tables.OCCURRENCE_COLUMNS))


def empty_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current visits with no taxon record."""
    c = Census(spark, data_dir)
    return quality.empty_visits(c.visits, c.occurrences)


def orphan_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxon records naming a visit that was never delivered."""
    c = Census(spark, data_dir)
    return quality.orphan_occurrences(c.occurrences, c.events)


def null_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current taxon records without a count."""
    return quality.null_count_records(Census(spark, data_dir).records)


def unparsed_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current visits whose date does not split into three numbers."""
    return quality.unparsed_event_dates(Census(spark, data_dir).visits)


def unparsed_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current visits whose effort text yields no number."""
    return quality.unparsed_effort(Census(spark, data_dir).visits)


def unknown_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded site codes without a habitat entry."""
    c = Census(spark, data_dir)
    return quality.unknown_sites(c.events, c.habitats)


def shared_common_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common names carried by more than one Latin name."""
    return quality.shared_common_names(Census(spark, data_dir).records)


def coordinate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites recorded with more than one position tuple."""
    return quality.coordinate_conflicts(Census(spark, data_dir).visits)


def site_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct position tuples per site with their visits."""
    return quality.site_coordinates(Census(spark, data_dir).visits)


def measurement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement values per type and unit with missing values."""
    return quality.measurement_summary(Census(spark, data_dir).measurements)


# Survey steps --------------------------------------------------------------

def survey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One survey row per current visit."""
    return Census(spark, data_dir).survey.select(*survey.SURVEY_COLUMNS)


def event_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day of each current visit."""
    return quality.event_date_parts(Census(spark, data_dir).visits)


def sampling_effort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observer-minutes of each current visit."""
    return quality.sampling_effort_value(Census(spark, data_dir).visits)


def event_observer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observers of each current visit from its first record."""
    c = Census(spark, data_dir)
    return survey.attach_observers(c.visits.select("eventID"), c.records)


def event_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes each current visit lasted."""
    return Census(spark, data_dir).survey.select("eventID", "eventDurationValue")


def event_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Habitat of each current visit by its recorded site."""
    c = Census(spark, data_dir)
    return survey.attach_habitat(c.visits.select("eventID", "locationID"), c.habitats) \
        .select("eventID", "locationID", "targetHabitatScope")


def event_sample_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable sample area of each current visit."""
    return Census(spark, data_dir).area_survey.select(
        "eventID", "sampleAreaID", "verbatimSiteNames")


def site_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded sites in order of first appearance in the visit file."""
    return survey.site_first_seen(Census(spark, data_dir).events)


def habitat_by_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional habitat labels given to listed sites in first-seen order."""
    c = Census(spark, data_dir)
    return survey.habitat_by_first_seen(c.events, c.habitats, c.habitat_labels)


def area_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct surveyed years per sample area."""
    return coverage.area_year_coverage(Census(spark, data_dir).area_survey)


def visit_plan_shortfall(spark: SparkSession, data_dir: str,
                         planned: int = DEFAULT_PLANNED_VISITS) -> DataFrame:
    """Visits per area and year against the plan."""
    return coverage.visit_plan_shortfall(Census(spark, data_dir).area_survey, planned)


# Trend -------------------------------------------------------------------

def trend_table(spark: SparkSession, data_dir: str,
                project_name: str = DEFAULT_PROJECT_NAME) -> DataFrame:
    """The yearly abundance index table with lineage and site labels."""
    return Census(spark, data_dir, project_name).trend()


def trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individuals per visit that recorded the taxon, per trend group."""
    c = Census(spark, data_dir)
    return trend.trend_index(c.area_survey, c.records)


def trend_index_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend index with 95% limits from resampled visits."""
    c = Census(spark, data_dir)
    return limits.trend_index_limits(c.area_survey, c.records)


def publication_changes(spark: SparkSession, data_dir: str, published: str = DEFAULT_PUBLISHED) -> DataFrame:
    """Trend indices that deliveries and revisions since ``published`` added, removed or changed."""
    now = Census(spark, data_dir)
    then = now.as_of(published)
    return trend.index_changes(trend.trend_index(then.area_survey, then.records),
                               trend.trend_index(now.area_survey, now.records))


def event_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw visit IDs behind each trend group."""
    c = Census(spark, data_dir)
    return trend.event_lineage(c.area_survey, c.records)


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct survey months behind each trend group."""
    c = Census(spark, data_dir)
    return trend.month_coverage(c.area_survey, c.records)


def visit_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tide, water level, wind, temperature and weather per current visit."""
    c = Census(spark, data_dir)
    return conditions.visit_conditions(c.visits, c.measurements)


def observer_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, observer-minutes, visit minutes and distinct observers per area and year."""
    c = Census(spark, data_dir)
    return coverage.observer_effort(c.survey, survey.visit_observer_names(c.records))


def area_year_roster(spark: SparkSession, data_dir: str,
                     project_name: str = DEFAULT_PROJECT_NAME) -> DataFrame:
    """Distinct (year, area) pairs of the trend groups with the project name."""
    return trend.area_year_roster(Census(spark, data_dir).area_survey, project_name)


def area_year_site_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical site label of each (year, area) pair."""
    c = Census(spark, data_dir)
    return trend.area_year_site_label(c.area_survey, c.history)


def site_history_from_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's sites over the years as visited, with the years in which the relocation rules differ."""
    c = Census(spark, data_dir)
    return places.site_history_from_visits(c.area_survey, c.history)


def sites_pooled_by_position(spark: SparkSession, data_dir: str, max_distance: float = 500.0) -> DataFrame:
    """Recorded sites grouped by place; ``max_distance`` is in metres."""
    c = Census(spark, data_dir)
    return places.sites_pooled_by_position(c.visits, c.aliases, max_distance)


def rarefied_richness(spark: SparkSession, data_dir: str, effort: int = DEFAULT_PLANNED_VISITS) -> DataFrame:
    """Common names to expect per area and year from ``effort`` visits."""
    c = Census(spark, data_dir)
    return coverage.rarefied_richness(c.area_survey, c.records, effort)


def seasonal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and mean count of each common name by month."""
    c = Census(spark, data_dir)
    return coverage.seasonal_calendar(c.area_survey, c.records)


def observer_name_variants(spark: SparkSession, data_dir: str, times_rarer: int = 10) -> DataFrame:
    """Spellings of observer names with the accepted one of each person."""
    c = Census(spark, data_dir)
    return observers.observer_name_variants(c.visits, c.records, times_rarer)


def taxon_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct recorded years per common name and area."""
    return coverage.taxon_year_coverage(Census(spark, data_dir).trend(False, with_lineage=False))


def eligible_series(spark: SparkSession, data_dir: str,
                    min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Series with enough trend rows to chart."""
    return coverage.eligible_series(Census(spark, data_dir).trend(False, with_lineage=False), min_records)


def ineligible_series(spark: SparkSession, data_dir: str,
                      min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Series too thin to chart."""
    return coverage.ineligible_series(Census(spark, data_dir).trend(False, with_lineage=False), min_records)


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year of the trend table.

    Every current visit yields a trend row, so the trend years are the
    survey years and the bounds need no record scan.
    """
    return coverage.year_bounds(Census(spark, data_dir).area_survey)


def area_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sample areas with their first year (survey areas = trend areas)."""
    return coverage.area_list(Census(spark, data_dir).area_survey)


def series_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest index of each series."""
    return coverage.series_peak(Census(spark, data_dir).trend(False, with_lineage=False))


def area_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct common names per area and year."""
    return coverage.area_richness(Census(spark, data_dir).trend(False, with_lineage=False))


def approx_area_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct common names per area and year."""
    c = Census(spark, data_dir)
    return coverage.approx_area_richness(trend.visit_taxon_totals(c.area_survey, c.records))


def approx_index_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the index per common name."""
    return coverage.approx_index_quantiles(Census(spark, data_dir).trend(False, with_lineage=False))


# Series and panel ------------------------------------------------------------

def series_year_spine(spark: SparkSession, data_dir: str,
                      min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Eligible series x years of the trend table."""
    return series.series_year_spine(Census(spark, data_dir).stored_trend(with_lineage=False), min_records)


def series_gap_fill(spark: SparkSession, data_dir: str,
                    min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Eligible series with missing years filled with zero."""
    return series.series_gap_fill(Census(spark, data_dir).stored_trend(), min_records)


def series_baseline(spark: SparkSession, data_dir: str,
                    min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Baseline year and value of each eligible series."""
    return series.series_baseline(Census(spark, data_dir).stored_trend(with_lineage=False), min_records)


def relative_index(spark: SparkSession, data_dir: str,
                   min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Eligible series rebased to their baseline year."""
    return series.relative_index(Census(spark, data_dir).stored_trend(with_lineage=False), min_records)


def gap_years(spark: SparkSession, data_dir: str,
              min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Years filled with zero inside eligible series."""
    return series.gap_years(Census(spark, data_dir).stored_trend(with_lineage=False), min_records)


def rising_falling_areas(spark: SparkSession, data_dir: str,
                         min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Per common name, the areas trending up and down."""
    return series.rising_falling_areas(Census(spark, data_dir).stored_trend(with_lineage=False), min_records)


def trend_panel(spark: SparkSession, data_dir: str, taxa: Iterable[str] | None = None,
                min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Rebased series of every taxon in every area."""
    return series.trend_panel(Census(spark, data_dir).stored_trend(), taxa, min_records)


def placeholder_series(spark: SparkSession, data_dir: str,
                       min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """All-zero panel rows of series too thin to chart."""
    return series.placeholder_series(Census(spark, data_dir).stored_trend(with_lineage=False), min_records)


def above_baseline(spark: SparkSession, data_dir: str,
                   threshold: float = BASELINE_PERCENT) -> DataFrame:
    """Panel rows above the baseline."""
    return series.above_baseline(series.trend_panel(Census(spark, data_dir).stored_trend()),
                                 threshold)


def panel_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest rebased percentage of each taxon's panel."""
    return series.panel_peak(series.trend_panel(Census(spark, data_dir).stored_trend(with_lineage=False)))


def imputed_series(spark: SparkSession, data_dir: str, min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """Every year of each eligible series with an estimate from area and year effects."""
    return change.imputed_series(Census(spark, data_dir).stored_trend(with_lineage=False), min_records)


def multispecies_indicator(spark: SparkSession, data_dir: str, min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """One yearly figure for all taxa: their average relative change, chained from 100."""
    return change.multispecies_indicator(Census(spark, data_dir).stored_trend(with_lineage=False), min_records)


def taxon_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly growth factor of each taxon over all areas, with 95% limits."""
    return change.taxon_growth_rate(trend_index(spark, data_dir))


def series_turning_points(spark: SparkSession, data_dir: str, min_records: int = DEFAULT_MIN_RECORDS,
                          min_points: int = change.MIN_POINTS, gain: float = change.GAIN) -> DataFrame:
    """The runs of years in which each series keeps its course."""
    return change.series_turning_points(Census(spark, data_dir).stored_trend(with_lineage=False), min_records, min_points, gain)


def most_recorded_series(trend_rows: DataFrame) -> DataFrame:
    """The series with the most trend rows (ties by area, then name): one row.

    Used as the default subject of single-series and single-taxon charts.
    """
    counts = coverage.series_counts(trend_rows.where(F.col("vernacularName").isNotNull()))
    return counts.orderBy(F.col("N").desc(), F.col("sampleAreaID").asc_nulls_last(),
                          F.col("vernacularName").asc()).limit(1)


def series_trend(spark: SparkSession, data_dir: str, taxon: str | None = None,
                 area: str | None = None,
                 min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """One filled, rebased series; defaults to the most recorded series."""
    c = Census(spark, data_dir)
    rows = c.stored_trend(with_lineage=False)
    if taxon is not None and area is not None:
        return _with_lineage(c, series.series_trend(rows, taxon, area, min_records))
    return _with_lineage(c, series.series_rows(rows, most_recorded_series(rows), min_records))


def taxon_panel_slice(spark: SparkSession, data_dir: str, taxon: str | None = None,
                      min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """The panel of one taxon; defaults to the most recorded common name."""
    c = Census(spark, data_dir)
    rows = c.stored_trend(with_lineage=False)
    if taxon is not None:
        return _with_lineage(c, series.trend_panel(rows, [taxon], min_records))
    chosen = most_recorded_series(rows).select(F.col("vernacularName").alias("_name"))
    panel = series.trend_panel(rows, None, min_records)
    return _with_lineage(c, panel.join(chosen, panel["vernacularName"] == chosen["_name"], "left_semi"))


def _with_lineage(c: Census, chosen: DataFrame) -> DataFrame:
    """Fill in ``rawEventID`` for few series from the visits that recorded them."""
    chosen = materialize(chosen, "chosen-series")
    names = chosen.where("vernacularName is not null").select("vernacularName").distinct()
    records = c.records.join(names, "vernacularName", "left_semi")
    areas = chosen.select("sampleAreaID").distinct()
    visits = c.area_survey.join(areas, c.area_survey["sampleAreaID"].eqNullSafe(areas["sampleAreaID"]), "left_semi")
    lineage = trend.event_lineage(visits.join(records.select("eventID"), "eventID", "left_semi"), records)
    same = F.lit(True)
    for key in trend.GROUP_KEYS:
        same = same & chosen[key].eqNullSafe(lineage[key])
    return chosen.join(lineage, same, "left").select(
        *(lineage[name] if name == "rawEventID" else chosen[name] for name in chosen.columns))


# Publication ----------------------------------------------------------------

def _exported(rows: DataFrame, write, path: str | None) -> DataFrame:
    """Write an export into the new folder ``path``; returns its rows from a stored copy."""
    stored = materialize(rows, "exported-rows")
    write(stored, path or scratch_path(rows.sparkSession, "export"))
    return stored


def times_export(spark: SparkSession, data_dir: str,
                 project_name: str = DEFAULT_PROJECT_NAME, path: str | None = None) -> DataFrame:
    """Write the times table as text, ordered by year, area and Latin name; return its rows.

    ``path`` is a new folder, by default one below the checkpoint folder.
    """
    rows = Census(spark, data_dir, project_name).trend(with_lineage=False)
    return _exported(publish.times_table(rows), publish.write_times, path)


def site_export(spark: SparkSession, data_dir: str, distinct: bool = False,
                path: str | None = None) -> DataFrame:
    """Write the site table as text and return its rows."""
    c = Census(spark, data_dir)
    # Both the rows and the site positions come from the current visits.
    c.visits = materialize(c.visits.drop("eventRemarks"), "current-visits")
    return _exported(publish.site_table(c.area_survey, c.visits, distinct), publish.write_sites, path)


def bridge_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the visit-record bridge table as text and return its rows."""
    c = Census(spark, data_dir)
    return _exported(publish.bridge_table(c.area_survey, c.records), publish.write_bridge, path)
