"""Visit conditions: the measurements taken on each visit as typed columns.

The measurement file holds one row per reading (tide, water level, wind,
temperature, weather) keyed by the visit's eventID, delivered as text.  A
visit may carry several readings of one kind; the one delivered first (lowest
``lineNumber``) among those that parse is used.  A reading counts when its
unit is the expected one or missing.  Text is trimmed and ``NA`` is missing,
as in the visit table, so IDs match the current visits.

Plan shape: one aggregation by eventID, with a map-side partial step, so a
visit with very many readings collapses before the shuffle; the result is
partitioned like the current visits it is joined to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avitrend.functions.text import clean_text

# Numeric readings: measurement type, expected unit, output column.
NUMERIC_READINGS = [
    ("tide height", "cm", "tideHeightCm"),
    ("water level", "cm", "waterLevelCm"),
    ("wind speed", "Beaufort", "windSpeedBeaufort"),
    ("air temperature", "°C", "airTemperatureC"),
]

# Text reading: measurement type and output column (lower-cased text).
WEATHER_READING = ("weather", "weather")

CONDITION_COLUMNS = ["eventID", *[c for _, _, c in NUMERIC_READINGS],
                     WEATHER_READING[1], "readings"]


def visit_conditions(visits: DataFrame, measurements: DataFrame) -> DataFrame:
    """One row per current visit with its readings; missing readings are null.

    ``readings`` is the number of measurement rows naming the visit (0 when
    none).  Measurement rows naming no current visit are left out.
    """
    m = measurements.select(
        "lineNumber",
        clean_text(F.col("eventID")).alias("eventID"),
        clean_text(F.col("measurementType")).alias("_type"),
        clean_text(F.col("measurementUnit")).alias("_unit"),
        clean_text(F.col("measurementValue")).alias("_text"),
    ).where(F.col("eventID").isNotNull())
    aggs = []
    for mtype, unit, name in NUMERIC_READINGS:
        value = F.col("_text").try_cast("double")
        usable = ((F.col("_type") == mtype)
                  & (F.col("_unit").isNull() | (F.col("_unit") == unit))
                  & value.isNotNull())
        aggs.append(F.min_by(F.when(usable, value), F.when(usable, F.col("lineNumber")))
                    .alias(name))
    wtype, wname = WEATHER_READING
    text = F.lower(F.col("_text"))
    usable = (F.col("_type") == wtype) & text.isNotNull()
    aggs.append(F.min_by(F.when(usable, text), F.when(usable, F.col("lineNumber")))
                .alias(wname))
    aggs.append(F.count(F.lit(1)).alias("readings"))
    per_visit = m.groupBy("eventID").agg(*aggs)
    joined = visits.select("eventID").join(per_visit, "eventID", "left")
    return joined.select(
        *[c for c in CONDITION_COLUMNS if c != "readings"],
        F.coalesce("readings", F.lit(0).cast("bigint")).alias("readings"))
