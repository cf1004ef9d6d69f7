"""Column expressions used by the operators; all run inside the JVM."""

from avitrend.functions.text import clean_text, trim_ascii
from avitrend.functions.survey import (
    composite_key,
    date_part,
    date_parts,
    effort_value,
    event_duration,
    not_in,
    observer_count,
)

__all__ = [
    "clean_text",
    "trim_ascii",
    "composite_key",
    "date_part",
    "date_parts",
    "effort_value",
    "event_duration",
    "not_in",
    "observer_count",
]
