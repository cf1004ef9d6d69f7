"""Delimited-text deliveries (tab- or comma-separated, with a header).

Field delivery tools often send ``event.txt``, ``occurrence.txt`` and a
measurement file as UTF-8 text.  These readers load every field as text,
select and cast columns by name (a text schema applied by position would
silently shift columns), and keep file order in ``lineNumber``.  An empty
field reads as empty text and the text ``NA`` as missing.  Quoted fields may
hold separators and line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from avitrend.functions.text import clean_text
from avitrend.sources.records import read_fields
from avitrend.sources.tables import EVENT_COLUMNS, MEASUREMENT_COLUMNS, OCCURRENCE_COLUMNS

POSITION = "_position"


def _read_text_table(spark: SparkSession, path: str, sep: str) -> DataFrame:
    return read_fields(spark, path, sep, position=POSITION)


def with_file_order(df: DataFrame, column: str = "lineNumber") -> DataFrame:
    """Add the 0-based position of each row across the files it was read from.

    Files are ordered by path and rows by their offset in the file.  Each
    input split counts its rows once; a window over the (few) splits turns the
    counts into offsets, so no task ever sees more than one split of rows.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = tagged.groupBy("_file", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(offsets, ["_file", "_block"])
            .withColumn(column, F.col("_offset") + F.col("_row") - F.col("_first"))
            .drop("_file", "_block", "_row", "_first", "_offset"))


def _typed_text(df: DataFrame, columns: list[tuple[str, str]], clean: bool) -> DataFrame:
    if "lineNumber" not in df.columns:
        df = df.withColumnRenamed(POSITION, "lineNumber")
    present = set(df.columns)
    exprs = []
    for name, dtype in columns:
        if name not in present:
            exprs.append(F.lit(None).cast(dtype).alias(name))
            continue
        raw = F.col(name)
        if dtype == "string":
            c = clean_text(F.coalesce(raw, F.lit(""))) if clean else raw
        else:
            c = F.nullif(F.btrim(raw, F.lit(" \t")), F.lit("NA")).try_cast(dtype)
        exprs.append(c.alias(name))
    return df.select(*exprs)


def read_delimited_events(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read a delimited visit file into the typed visit schema."""
    return _typed_text(_read_text_table(spark, path, sep), EVENT_COLUMNS, clean=True)


def read_delimited_occurrences(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read a delimited taxon record file into the typed record schema."""
    return _typed_text(_read_text_table(spark, path, sep), OCCURRENCE_COLUMNS, clean=True)


def read_delimited_measurements(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read a delimited measurement file; every column except lineNumber stays text."""
    return _typed_text(_read_text_table(spark, path, sep), MEASUREMENT_COLUMNS, clean=False)


def write_delimited(df: DataFrame, path: str, sep: str = ",",
                    order_by: list | None = None) -> None:
    """Write ``df`` as headed delimited text into the new folder ``path``.

    Missing values are written as empty fields and empty text as ``""``, so
    both read back as they were.  Doubles use the shortest text that reads
    back to the same value.  ``order_by`` sorts the rows across the output
    parts (part files are numbered in that order).  The folder must not
    exist yet; nothing is overwritten.
    """
    if order_by:
        df = df.orderBy(*order_by)
    (df.write.mode("errorifexists")
       .option("header", True)
       .option("sep", sep)
       .option("quote", '"')
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_delimited_export(spark: SparkSession, path: str, schema=None,
                          sep: str = ",") -> DataFrame:
    """Read a file written by :func:`write_delimited` back to the same values.

    An empty field reads as missing and ``""`` as empty text (the default
    reader would turn both into missing).  Pass ``schema`` to get the
    written types back; otherwise every column is text.
    """
    types = {field.name: field.dataType.simpleString() for field in schema or []}
    rows = read_fields(spark, path, sep, types, nullValue="\u0000")
    return rows.select(*schema.names) if schema else rows
