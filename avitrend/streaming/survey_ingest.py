"""Build survey rows as visit files arrive as a stream.

Each micro-batch enriches its delivered visit rows into survey rows (area,
parsed date and effort, habitat, observers from the static taxon records)
and appends them, with their version keys ``modified`` and ``lineNumber``,
to a version log; rows without an eventID go to a quarantine log instead.
The survey table is the current version per eventID over the log (merge on
read), so a later copy replaces an earlier one by the same rule as the batch
survey, whatever order the files arrive in.  Appending is the whole cost of
a batch, and a batch replayed after a restart appends identical rows, which
the version rule collapses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from avitrend.session import checkpoint_root
from avitrend.operators import revisions, survey
from avitrend.sources.tables import EVENT_COLUMNS, typed
from avitrend.streaming.common import landing_stream


def _paths(state_dir: str) -> dict:
    base = state_dir.rstrip("/")
    return {"versions": f"{base}/survey_versions", "quarantine": f"{base}/quarantine",
            "checkpoint": f"{base}/_progress"}


def enrich_visits(rows: DataFrame, observers: DataFrame, aliases: DataFrame,
                  habitats: DataFrame) -> DataFrame:
    """Survey rows for delivered visit rows, keeping their version keys."""
    v = rows.select("eventID", "lineNumber", "modified", "locationID", "eventDate",
                    "samplingEffort", "sampleSizeValue", "sampleSizeUnit")
    v = v.join(observers, "eventID", "left")
    v = survey.pool_sites(survey.parse_visit_fields(survey.attach_habitat(v, habitats)),
                          aliases)
    return survey.survey_projection(v, ["lineNumber", "modified"])


def start_survey_ingest(spark: SparkSession, occurrences: DataFrame, aliases: DataFrame,
                        habitats: DataFrame, landing_dir: str, state_dir: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the ingest; ``occurrences`` are loaded taxon record rows (static)."""
    checkpoint_root(spark)
    paths = _paths(state_dir)
    observers = survey.visit_observers(revisions.current_records(occurrences)).checkpoint()

    def ingest(batch: DataFrame, batch_id: int) -> None:
        rows = typed(batch, EVENT_COLUMNS).persist()
        (rows.where(F.col("eventID").isNull())
         .select("lineNumber", "eventID", F.lit("null eventID").alias("reason"))
         .write.mode("append").parquet(paths["quarantine"]))
        keyed = rows.where(F.col("eventID").isNotNull())
        enrich_visits(keyed, observers, aliases, habitats) \
            .write.mode("append").parquet(paths["versions"])
        rows.unpersist()

    stream = landing_stream(spark, landing_dir, EVENT_COLUMNS, files_per_batch)
    writer = (stream.writeStream.foreachBatch(ingest)
              .option("checkpointLocation", paths["checkpoint"]))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_survey(spark: SparkSession, state_dir: str) -> DataFrame:
    """The survey table: current version of each visit in the version log."""
    log = spark.read.parquet(_paths(state_dir)["versions"])
    return revisions.latest_versions(log, "eventID").select(*survey.SURVEY_COLUMNS)


def ingest_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Visit rows the streamed survey leaves out, with the reason.

    Rows that agree in every column, as those of a replayed batch do, count once.
    """
    paths = _paths(state_dir)
    log = spark.read.parquet(paths["versions"]).distinct()
    ranked = log.withColumn("_rank", F.row_number().over(revisions.version_order("eventID")))
    superseded = ranked.where(F.col("_rank") > 1).select(
        "lineNumber", "eventID", F.lit("superseded").alias("reason"))
    nulls = spark.read.parquet(paths["quarantine"]).distinct()
    return nulls.unionByName(superseded)
