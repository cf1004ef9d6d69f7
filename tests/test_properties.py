"""Properties that hold for any census, checked on the test tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from avitrend.plans import jobs
from avitrend.plans.census import Census
from avitrend.operators import series
from tests.oracle import spark_rows


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = Counter(spark_rows(jobs.trend_table(spark, small_dir)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = Counter(spark_rows(jobs.trend_table(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_baseline_rows_are_exactly_100(spark, small_dir):
    rel = jobs.relative_index(spark, small_dir)
    base = jobs.series_baseline(spark, small_dir).where(F.col("baselineYear").isNotNull())
    joined = rel.join(base.withColumnRenamed("baselineYear", "year"),
                      ["sampleAreaID", "vernacularName", "year"])
    values = [r.trendIndexPercentage for r in
              joined.where(F.col("trendIndexValue") == F.col("baselineValue")).collect()]
    assert values and all(v == 100.0 for v in values)


def test_panel_has_every_taxon_area_and_year(spark, small_dir):
    c = Census(spark, small_dir)
    rows = c.stored_trend()
    panel = series.trend_panel(rows)
    taxa = rows.where("vernacularName IS NOT NULL").select("vernacularName").distinct().count()
    areas = rows.select("sampleAreaID").distinct().count()
    bounds = rows.agg(F.min("year"), F.max("year")).first()
    keys = panel.select("vernacularName", "sampleAreaID", "year").distinct().count()
    assert keys == taxa * areas * (bounds[1] - bounds[0] + 1)


def test_series_trend_is_a_panel_slice(spark, small_dir):
    one = jobs.series_trend(spark, small_dir)
    first = one.first()
    assert first is not None
    panel = jobs.taxon_panel_slice(spark, small_dir, taxon=first.vernacularName)
    slice_ = panel.where(F.col("sampleAreaID") == first.sampleAreaID)
    assert Counter(spark_rows(one)) == Counter(spark_rows(slice_))


def test_placeholders_are_the_zero_rows_of_thin_series(spark, small_dir):
    c = Census(spark, small_dir)
    rows = c.stored_trend()
    thin = series.placeholder_series(rows).count()
    panel_thin = series.trend_panel(rows).where(F.col("trendEventID").isNull()).count()
    assert thin == panel_thin > 0
