"""Typed loaders for the delivered tables stored as Parquet.

Each loader selects columns by name and casts them to a declared type, so a
reordered or widened delivery still loads.  Text columns go through
:func:`avitrend.functions.clean_text` (ASCII blanks trimmed, ``NA`` read as
missing) unless the table is meant to stay as delivered.  ``lineNumber`` is
the position of a row in the delivered file and is the only notion of file
order the library uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from avitrend.functions.text import ASCII_BLANKS, MISSING_TEXT

# Visit (event) columns and their types, in delivered order.
EVENT_COLUMNS = [
    ("lineNumber", "bigint"),
    ("eventID", "string"),
    ("locationID", "string"),
    ("eventDate", "string"),
    ("samplingEffort", "string"),
    ("sampleSizeValue", "double"),
    ("sampleSizeUnit", "string"),
    ("decimalLatitude", "double"),
    ("decimalLongitude", "double"),
    ("coordinateUncertaintyInMeters", "double"),
    ("eventRemarks", "string"),
    ("modified", "timestamp"),
]

# Taxon record (occurrence) columns and their types, in delivered order.
OCCURRENCE_COLUMNS = [
    ("lineNumber", "bigint"),
    ("occurrenceID", "string"),
    ("eventID", "string"),
    ("recordedBy", "string"),
    ("individualCount", "bigint"),
    ("scientificName", "string"),
    ("vernacularName", "string"),
    ("modified", "timestamp"),
    ("occurrenceRemarks", "string"),
]

# Visit measurement columns; every value stays text.
MEASUREMENT_COLUMNS = [
    ("lineNumber", "bigint"),
    ("measurementID", "string"),
    ("eventID", "string"),
    ("measurementType", "string"),
    ("measurementValue", "string"),
    ("measurementUnit", "string"),
]

SITE_ALIAS_COLUMNS = [("locationID", "string"), ("sampleAreaID", "string")]
SITE_HISTORY_COLUMNS = [
    ("ruleOrder", "int"),
    ("sampleAreaID", "string"),
    ("fromYear", "int"),
    ("toYear", "int"),
    ("verbatimSiteNames", "string"),
]
SITE_HABITAT_COLUMNS = [("locationID", "string"), ("targetHabitatScope", "string")]
HABITAT_LABEL_COLUMNS = [("position", "int"), ("targetHabitatScope", "string")]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string for ``(name, type)`` pairs."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``data_dir``.

    With ``columns`` the declared schema is used as is, so no job runs to
    discover the schema from file footers and a column the files lack
    reads as null.
    """
    reader = spark.read if columns is None else spark.read.schema(ddl(columns))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def typed(df: DataFrame, columns: list[tuple[str, str]], clean: bool = True) -> DataFrame:
    """Select ``columns`` by name, cast them, and clean text columns.

    A declared column the input lacks is added as a typed null, so a
    delivery that drops an optional column still loads.  Cleaning is the
    rule of :func:`avitrend.functions.clean_text` (ASCII blanks trimmed,
    ``NA`` missing).  The projection is one ``selectExpr``, so loading a
    wide table costs one plan step.
    """
    present = set(df.columns)
    exprs = []
    for name, dtype in columns:
        c = f"CAST(`{name}` AS {dtype})" if name in present else f"CAST(NULL AS {dtype})"
        if clean and dtype == "string":
            c = f"nullif(btrim({c}, '{_sql_text(ASCII_BLANKS)}'), '{_sql_text(MISSING_TEXT)}')"
        exprs.append(f"{c} AS `{name}`")
    return df.selectExpr(*exprs)


def _sql_text(text: str) -> str:
    """``text`` escaped for a single-quoted Spark SQL literal."""
    return text.replace("\\", "\\\\").replace("'", "\\'").replace("\t", "\\t")


def _load(spark: SparkSession, data_dir: str, name: str,
          columns: list[tuple[str, str]], clean: bool = True) -> DataFrame:
    return typed(read_table(spark, data_dir, name, columns), columns, clean)


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered visit row, typed and trimmed, duplicates included."""
    return _load(spark, data_dir, "dwc_event", EVENT_COLUMNS)


def load_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered taxon record row, typed and trimmed, revisions included."""
    return _load(spark, data_dir, "dwc_occurrence", OCCURRENCE_COLUMNS)


def load_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit measurement row, all columns but lineNumber kept as text."""
    return _load(spark, data_dir, "dwc_measurement", MEASUREMENT_COLUMNS, clean=False)


def load_site_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relocated recorded sites and the stable sample area each belongs to."""
    return _load(spark, data_dir, "site_alias", SITE_ALIAS_COLUMNS)


def load_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site label rules of an area over an inclusive year range."""
    return _load(spark, data_dir, "site_history", SITE_HISTORY_COLUMNS)


def load_site_habitats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Habitat label of each recorded site code."""
    return _load(spark, data_dir, "site_habitat", SITE_HABITAT_COLUMNS)


def load_habitat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Habitat labels by position, for assigning labels in file order."""
    return _load(spark, data_dir, "habitat_label", HABITAT_LABEL_COLUMNS)
