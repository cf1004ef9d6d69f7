"""Text cleaning applied when delivered rows are loaded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of delivered text: ASCII space and tab.
# Other white space (the ideographic space U+3000 in common names) is kept.
ASCII_BLANKS = " \t"

# Text that stands for a missing value in delivered files.
MISSING_TEXT = "NA"


def trim_ascii(col: Column | str) -> Column:
    """Strip leading and trailing ASCII spaces and tabs; null stays null."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(ASCII_BLANKS))


def clean_text(col: Column | str) -> Column:
    """Trim ASCII blanks and read the text ``NA`` as missing.

    Empty text stays empty, so an empty field and a missing one differ.
    """
    trimmed = trim_ascii(col)
    return F.when(trimmed == F.lit(MISSING_TEXT), F.lit(None).cast("string")) \
        .otherwise(trimmed)
