"""Column expressions for demographic segmentation of users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, regexp_extract, when

# The warehouse's age bands as (label, inclusive upper bound), followed by the open-ended band
# and the label for a null age.
AGE_BANDS = (
    ("Under 18", 17),
    ("18-24", 24),
    ("25-34", 34),
    ("35-44", 44),
    ("45-54", 54),
)
OLDEST_BAND = "55+"
UNKNOWN_BAND = "Unknown"


def age_band(age_column: str) -> Column:
    """Bucket ``age_column`` into age bands. Negative ages fall into the youngest band."""
    band = when(col(age_column).isNull(), UNKNOWN_BAND)
    for label, max_age in AGE_BANDS:
        band = band.when(col(age_column) <= max_age, label)
    return band.otherwise(OLDEST_BAND)


def postal_area(zip_code: str) -> Column:
    """Extract the three-digit prefix of a ZIP or ZIP+4 code; null for any other format."""
    prefix = regexp_extract(zip_code, r"^ *([0-9]{3})[0-9]{2}(?:-[0-9]{4})? *\z", 1)
    return nullif(prefix, lit(""))
