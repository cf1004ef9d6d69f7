"""Readers and writers for the delivered Darwin Core tables and lookups."""

from avitrend.sources.tables import (
    EVENT_COLUMNS,
    MEASUREMENT_COLUMNS,
    OCCURRENCE_COLUMNS,
    load_events,
    load_habitat_labels,
    load_measurements,
    load_occurrences,
    load_site_aliases,
    load_site_habitats,
    load_site_history,
    read_table,
)
from avitrend.sources.delimited import (
    read_delimited_events,
    read_delimited_export,
    read_delimited_measurements,
    read_delimited_occurrences,
    write_delimited,
)

__all__ = [
    "EVENT_COLUMNS",
    "MEASUREMENT_COLUMNS",
    "OCCURRENCE_COLUMNS",
    "load_events",
    "load_habitat_labels",
    "load_measurements",
    "load_occurrences",
    "load_site_aliases",
    "load_site_habitats",
    "load_site_history",
    "read_table",
    "read_delimited_events",
    "read_delimited_measurements",
    "read_delimited_occurrences",
    "read_delimited_export",
    "write_delimited",
]
