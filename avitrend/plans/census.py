"""Lazy access to the delivered tables and the tables derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avitrend.constants import DEFAULT_PROJECT_NAME
from avitrend.operators import revisions, survey, trend
from avitrend.session import materialize
from avitrend.sources import delimited, tables


class Census:
    """The census tables of one folder, loaded and derived on first use.

    Every attribute is a lazy DataFrame; nothing runs until an action.
    Reusing one object inside a job lets Spark reuse identical shuffles.

    With ``text_separator`` the visits, records and measurements are read from
    ``event.txt``, ``occurrence.txt`` and ``measurement.txt`` (a file or a
    folder of files each) in ``text_dir``, by default the same folder.
    """

    def __init__(self, spark: SparkSession, data_dir: str,
                 project_name: str = DEFAULT_PROJECT_NAME, text_separator: str | None = None,
                 text_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.project_name = project_name
        self.text_separator = text_separator
        self.text_dir = text_dir or data_dir

    def _delivered(self, name: str, from_text, from_parquet) -> DataFrame:
        if self.text_separator is None:
            return from_parquet(self.spark, self.data_dir)
        return from_text(self.spark, f"{self.text_dir.rstrip('/')}/{name}.txt", self.text_separator)

    def as_of(self, moment: str) -> Census:
        """The census from the rows modified before ``moment``; those without a time count as oldest."""
        earlier = Census(self.spark, self.data_dir, self.project_name, self.text_separator, self.text_dir)
        known = F.col("modified").isNull() | (F.col("modified") < F.lit(moment).cast("timestamp"))
        earlier.events, earlier.occurrences = self.events.where(known), self.occurrences.where(known)
        return earlier

    @cached_property
    def events(self) -> DataFrame:
        return self._delivered("event", delimited.read_delimited_events, tables.load_events)

    @cached_property
    def occurrences(self) -> DataFrame:
        return self._delivered("occurrence", delimited.read_delimited_occurrences, tables.load_occurrences)

    @cached_property
    def measurements(self) -> DataFrame:
        return self._delivered("measurement", delimited.read_delimited_measurements, tables.load_measurements)

    @cached_property
    def aliases(self) -> DataFrame:
        return tables.load_site_aliases(self.spark, self.data_dir)

    @cached_property
    def history(self) -> DataFrame:
        return tables.load_site_history(self.spark, self.data_dir)

    @cached_property
    def habitats(self) -> DataFrame:
        return tables.load_site_habitats(self.spark, self.data_dir)

    @cached_property
    def habitat_labels(self) -> DataFrame:
        return tables.load_habitat_labels(self.spark, self.data_dir)

    @cached_property
    def visits(self) -> DataFrame:
        """Current visits."""
        return revisions.current_visits(self.events)

    @cached_property
    def records(self) -> DataFrame:
        """Current taxon records."""
        return revisions.current_records(self.occurrences)

    @cached_property
    def survey(self) -> DataFrame:
        """Survey rows with lineNumber and num_observer kept."""
        return survey.survey_visits(self.events, self.occurrences, self.aliases,
                                    self.habitats, records=self.records,
                                    visits=self.visits)

    @cached_property
    def area_survey(self) -> DataFrame:
        """Survey rows without the record-derived observer and duration columns.

        Area, dates and plot size need only the visit table, so jobs that use
        nothing else (trend, bridge, site and coverage tables) skip the join
        that finds each visit's first record.
        """
        return survey.area_visits(self.visits, self.aliases)

    def trend(self, with_history: bool = True, with_lineage: bool = True) -> DataFrame:
        rules = self.history if with_history else None
        return trend.trend_table(self.area_survey, self.records, rules, self.project_name, with_lineage)

    def stored_trend(self, with_history: bool = False, with_lineage: bool = True) -> DataFrame:
        """The trend table written once to the checkpoint folder and read back.

        Series and panel jobs read the trend table several times (counts,
        baselines, axes, values); reading it from files keeps the raw-table
        shuffles to one run.  Without lineage no visit IDs are gathered or
        stored, and ``rawEventID`` is null.
        """
        key = f"_stored_trend_{with_history}_{with_lineage}"
        if key not in self.__dict__:
            rows = self.trend(with_history, with_lineage)
            self.__dict__[key] = materialize(rows if with_lineage else rows.drop("rawEventID"), "trend")
        stored = self.__dict__[key]
        return stored if with_lineage else stored.withColumn("rawEventID", F.lit(None).cast("string"))
