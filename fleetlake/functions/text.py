"""Column functions for text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_type(col: str = "device_type") -> Column:
    """Type text with surrounding spaces and tabs removed and letters
    lower-cased; other characters (such as a non-ASCII hyphen) stay."""
    return F.lower(F.regexp_replace(col, r"^[ \t]+|[ \t]+$", ""))
