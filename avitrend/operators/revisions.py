"""Current versions of re-delivered visits and revised taxon records.

Deliveries repeat rows: a visit may be re-delivered (an exact copy or a
corrected one with a later ``modified``), and a taxon record may be revised
with a changed count.  The current version of a key is the row with the
latest ``modified``; ties go to the lowest ``lineNumber``.  A missing
``modified`` counts as older than any timestamp.

The ranking is one ``row_number`` window partitioned by the key, keeping
rank 1 only.  Spark plans it with a partial per-task top-1 before the
shuffle, so copies of a key that was delivered many times collapse to one
row per task before they cross the network; even a key holding a large
share of all rows cannot overload the task that ranks it.  Reports that
need more than the winner (copy counts, superseded rows) join back to that
one row per key instead of ranking every copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avitrend.functions.text import clean_text
from avitrend.session import materialize

COPY_RANK = "_copyRank"

# What the revision log of a taxon record compares between versions.
COMPARED_COLUMNS = ["eventID", "recordedBy", "individualCount", "scientificName", "vernacularName",
                    "occurrenceRemarks"]


def version_order(key: str) -> Window:
    """Window over the copies of ``key``: current version first."""
    return Window.partitionBy(key).orderBy(
        F.col("modified").desc_nulls_last(), F.col("lineNumber").asc_nulls_last())


def latest_versions(df: DataFrame, key: str) -> DataFrame:
    """One row per non-null ``key``: its current version."""
    ranked = df.where(F.col(key).isNotNull()) \
        .withColumn(COPY_RANK, F.row_number().over(version_order(key)))
    return ranked.where(F.col(COPY_RANK) == 1).drop(COPY_RANK)


def current_visits(events: DataFrame) -> DataFrame:
    """Visits with a non-null eventID, one current row per eventID."""
    return latest_versions(events, "eventID")


def current_records(occurrences: DataFrame) -> DataFrame:
    """Taxon records with a non-null occurrenceID, one current row per ID.

    A record without an occurrenceID cannot be matched to its revisions and
    is left out, as a visit without an eventID is.
    """
    return latest_versions(occurrences, "occurrenceID")


def merge_revisions(current: DataFrame | None, incoming: DataFrame, key: str, columns: list[str],
                    copies: str, bucket: Column | None = None) -> DataFrame:
    """Upsert delivered rows into a table of current versions.

    Per non-null ``key`` the latest of the current row and the incoming ones
    stays, and ``copies`` counts all rows ever merged.  Deliveries may come in
    any order.  One scan, one shuffle.  Comparing versions sorts the rows, so
    they are dealt out first: a task then sorts its share of the keys and not
    all that it read.

    With ``bucket``, which must follow from the key, rows are dealt out by it.
    The result then has it as a column, and ``previous`` with the values of the
    current row that was merged, if any.
    """
    rows = incoming.where(F.col(key).isNotNull()).select(*columns, F.lit(1).cast("bigint").alias(copies), F.lit(False).alias("_old"))
    if current is not None:
        rows = rows.unionByName(current.select(*columns, copies, F.lit(True).alias("_old")))
    newest = F.struct("modified", (-F.col("lineNumber")).alias("line"))  # null counts as least
    values = F.struct(*(c for c in columns if c != key))
    merged = [F.max_by(values, newest).alias("_latest"), F.sum(copies).alias(copies)]
    if bucket is None:
        return (rows.drop("_old").repartition(key).groupBy(key).agg(*merged)
                .select(key, "_latest.*", copies).select(*columns, copies))
    return (rows.withColumn("bucket", bucket).repartition("bucket").groupBy("bucket", key)
            .agg(*merged, F.max(F.when(F.col("_old"), values)).alias("previous"))
            .select("bucket", key, "_latest.*", copies, "previous").select(*columns, copies, "previous", "bucket"))


def event_latest_revision(events: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current version of each visit with the number of delivered copies."""
    return merge_revisions(current, events, "eventID", [
        "eventID", "lineNumber", "locationID", "eventDate", "samplingEffort", "modified"], "copies")


def occurrence_latest_revision(occurrences: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current version of each taxon record with its number of revisions."""
    return merge_revisions(current, occurrences, "occurrenceID", [
        "occurrenceID", "lineNumber", "eventID", "recordedBy", "individualCount",
        "scientificName", "vernacularName", "modified"], "revisions")


def visit_quarantine(events: DataFrame) -> DataFrame:
    """Delivered visit rows that are not current, each with the reason.

    ``'null eventID'`` for rows without a key, ``'superseded'`` for copies
    that lose to another row of the same eventID.  The winner of each key
    comes from the top-1 ranking (one row per key), and every keyed row whose
    line is not its key's winning line is superseded; the join streams the
    copies against a single winner row, so many copies of one key stay cheap.
    """
    winners = latest_versions(events.select("eventID", "lineNumber", "modified"),
                              "eventID").select("eventID",
                                                F.col("lineNumber").alias("_winnerLine"))
    superseded = (events.where(F.col("eventID").isNotNull())
                  .join(winners, "eventID")
                  .where(F.col("lineNumber") != F.col("_winnerLine"))
                  .select("lineNumber", "eventID", F.lit("superseded").alias("reason")))
    keyless = events.where(F.col("eventID").isNull()).select(
        "lineNumber", "eventID", F.lit("null eventID").alias("reason"))
    return keyless.unionByName(superseded)


def event_key_violations(events: DataFrame) -> DataFrame:
    """Visit keys that are null or delivered more than once.

    ``rows`` counts the rows with the key and ``distinctRows`` the distinct
    rows ignoring ``lineNumber`` (1 means the copies are exact).  Rows are
    compared by a digest, so remarks and other long text are not shuffled.
    """
    payload = F.to_json(F.struct(*(c for c in events.columns if c != "lineNumber")))
    return (events.select("eventID", F.unhex(F.sha2(payload, 256)).alias("_digest"))
            .groupBy("eventID")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("_digest").alias("distinctRows"))
            .where(F.col("eventID").isNull() | (F.col("rows") > 1)))


def record_quarantine(delivered: DataFrame, visits: DataFrame) -> DataFrame:
    """Delivered taxon record rows that the trend does not count, with the reason.

    The first that applies: ``'null occurrenceID'``, ``'superseded'`` by another
    row of the same record, or ``'no visit'`` when the record names no current
    visit.  Values are returned as delivered.
    """
    rows = delivered.select("lineNumber", "occurrenceID", "eventID", "individualCount", "modified",
                            clean_text("occurrenceID").alias("_id"), clean_text("eventID").alias("_visit"))
    winners = latest_versions(rows.select("_id", "lineNumber", "modified"), "_id").select(
        "_id", F.col("lineNumber").alias("_winnerLine"))
    known = visits.select(F.col("eventID").alias("_visit"), F.lit(True).alias("_known"))
    reason = (F.when(F.col("_id").isNull(), "null occurrenceID")
              .when(F.col("lineNumber") != F.col("_winnerLine"), "superseded")
              .when(F.col("_known").isNull(), "no visit"))
    return (rows.join(winners, "_id", "left").join(known, "_visit", "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("lineNumber", "occurrenceID", "eventID", "individualCount", "reason"))


def record_revision_log(delivered: DataFrame) -> DataFrame:
    """Every delivered version of each taxon record, with what changed.

    Versions are numbered from the oldest; the last one is current.  Values
    are compared and returned as delivered.  The rows are cut into slices of
    one global order and numbered within their slice, so a record with very
    many versions is shared by many tasks.  Only records that lie across a
    slice's edge, at most two for each slice, take over from the slice before.
    """
    order = [F.col("modified").asc_nulls_first(), F.col("lineNumber").desc()]
    rows = materialize(delivered.where(F.col("occurrenceID").isNotNull())
                       .repartitionByRange("occurrenceID", *order)
                       .withColumn("_slice", F.spark_partition_id()), "record-versions")
    values = F.struct("modified", *COMPARED_COLUMNS)
    edges = rows.groupBy("_slice").agg(F.array_distinct(F.array(F.min("occurrenceID"), F.max("occurrenceID"))).alias("_edges"))
    across = (edges.select(F.explode("_edges").alias("occurrenceID")).groupBy("occurrenceID").count()
              .where(F.col("count") > 1).select("occurrenceID"))
    slices = Window.partitionBy("occurrenceID").orderBy("_slice")
    newest = F.struct("modified", -F.col("lineNumber"))  # null counts as least
    carried = (rows.join(F.broadcast(across), "occurrenceID").groupBy("occurrenceID", "_slice")
               .agg(F.count(F.lit(1)).alias("_rows"), F.max_by(values, newest).alias("_last"))
               .select("occurrenceID", "_slice", F.lag("_last").over(slices).alias("_carried"),
                       F.sum("_rows").over(slices.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
                       F.lead("_slice").over(slices).isNotNull().alias("_goesOn")))
    within = Window.partitionBy("occurrenceID", "_slice").orderBy(*order)
    versions = (rows.withColumns({"_nth": F.row_number().over(within), "_own": F.lag(values).over(within),
                                  "_isLast": F.lead("lineNumber").over(within).isNull()})
                .join(F.broadcast(carried), ["occurrenceID", "_slice"], "left")
                .withColumn("_before", F.coalesce("_own", "_carried")))
    changed = F.array_compact(F.array(*(
        F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in COMPARED_COLUMNS)))
    return versions.select(
        "occurrenceID", (F.col("_nth") + F.coalesce("_earlier", F.lit(0))).cast("int").alias("version"),
        "lineNumber", "eventID", "modified", F.col("_before.modified").alias("previousModified"),
        "individualCount", F.col("_before.individualCount").alias("previousCount"),
        (F.col("individualCount") - F.col("_before.individualCount")).alias("countChange"),
        F.when(F.col("_before").isNotNull(), changed).alias("changed"),
        (F.col("_isLast") & ~F.coalesce("_goesOn", F.lit(False))).alias("isCurrent"))
