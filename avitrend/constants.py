"""Fixed vocabulary of the survey and trend tables (Humboldt Extension terms)."""

# Separator between observer names in recordedBy (ideographic comma U+3001).
OBSERVER_SEPARATOR = "、"

# Unit that sampling effort is recorded in, and the unit of visit duration.
EFFORT_UNIT = "observer-minutes"
DURATION_UNIT = "minutes"

# Taxonomic scope labels carried by survey and trend rows.
TARGET_TAXONOMIC_SCOPE = "Aves"
EXCLUDED_TAXONOMIC_SCOPE = "Passeriformes"

# Trend row labels: what the index counts and the rank of the taxon.
TREND_INDEX_TYPE = "Individual"
TREND_TAXON_RANK = "species"

# Default project name written on trend rows and publication tables.
DEFAULT_PROJECT_NAME = "Long-term coastal wetland bird census"

# Text written in place of a missing part of a composite key.
MISSING_KEY_PART = "NA"

# Default minimum number of trend rows for a series to be charted.
DEFAULT_MIN_RECORDS = 3

# Percentage of the baseline year.
BASELINE_PERCENT = 100.0

# Time of the last publication, which later changes of the index are listed against.
DEFAULT_PUBLISHED = "2018-01-01T00:00:00Z"

# Planned visits per sample area and year (twice a month).
DEFAULT_PLANNED_VISITS = 24
