"""Column functions that parse visit fields and build composite keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from avitrend.constants import EFFORT_UNIT, MISSING_KEY_PART, OBSERVER_SEPARATOR

# A whole field of ASCII digits (\A and \z anchor the entire text).
_DIGITS = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_part(date_text: Column | str, position: int, sep: str = "/") -> Column:
    """The ``position``-th (1-based) ``sep``-separated part of a date as int.

    The part must be all digits; a missing part, other text or a value that
    overflows an int gives null.  No calendar check is made, so ``2010/2/31``
    gives 2010, 2 and 31.
    """
    parts = F.split(_col(date_text), _regex_literal(sep), -1)
    part = F.get(parts, position - 1)
    return F.when(part.rlike(_DIGITS), part.try_cast("int"))


def date_parts(date_text: Column | str, sep: str = "/") -> list[Column]:
    """Year, month and day columns of a date split by position."""
    return [date_part(date_text, 1, sep).alias("year"),
            date_part(date_text, 2, sep).alias("month"),
            date_part(date_text, 3, sep).alias("day")]


def effort_value(effort_text: Column | str, unit: str = EFFORT_UNIT) -> Column:
    """The number in ``'<number> <unit>'`` or a bare number, else null.

    Any other wording (``'1 hour'``, ``'about 60 observer-minutes'``, empty
    text) gives null.
    """
    pattern = r"\A([0-9]+(?:\.[0-9]+)?)(?: " + _regex_literal(unit) + r")?\z"
    text = _col(effort_text)
    return F.when(text.rlike(pattern),
                  F.regexp_extract(text, pattern, 1).try_cast("double"))


def observer_names(recorded_by: Column | str, sep: str = OBSERVER_SEPARATOR) -> Column:
    """The observer names of a delimited list, as an array; null stays null.

    The text is split on ``sep`` and one trailing empty part is dropped; the
    parts are kept exactly as written (no trimming), so empty text gives an
    empty array.
    """
    text = _col(recorded_by)
    parts = F.split(text, _regex_literal(sep), -1)
    return F.when(F.element_at(parts, -1) == F.lit(""),
                  F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def observer_count(recorded_by: Column | str, sep: str = OBSERVER_SEPARATOR) -> Column:
    """Number of distinct observer names in a delimited list.

    Names are those of :func:`observer_names`, compared exactly.  Empty text
    gives 0 and a missing list gives 1, the count a visit needs to have been
    made.
    """
    text = _col(recorded_by)
    return F.when(text.isNull(), F.lit(1).cast("bigint")) \
        .otherwise(F.size(F.array_distinct(observer_names(text, sep))).cast("bigint"))


def event_duration(effort: Column | str, observers: Column | str) -> Column:
    """Minutes a visit lasted: observer-minutes divided by observers.

    Null when either input is null or there are no observers.
    """
    obs = _col(observers)
    return F.when(obs != 0, F.try_divide(_col(effort), obs.cast("double")))


def composite_key(*cols: Column | str) -> Column:
    """Join key parts with ``_``; a missing part is written ``NA``."""
    return F.concat_ws("_", *[F.coalesce(_col(c).cast("string"), F.lit(MISSING_KEY_PART))
                             for c in cols])


def not_in(col: Column | str, values: Iterable) -> Column:
    """Negated membership that is never null: a null value is 'not in'."""
    values = list(values)
    c = _col(col)
    if any(v is None for v in values):
        return c.isNotNull() & ~F.coalesce(c.isin([v for v in values if v is not None]),
                                           F.lit(False))
    return ~F.coalesce(c.isin(values), F.lit(False))


def _regex_literal(text: str) -> str:
    """Escape ``text`` for use as a literal inside a Java regular expression."""
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\/" else ch for ch in text)
