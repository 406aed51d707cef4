"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def standardize(text: Column) -> Column:
    """Strip leading and trailing spaces and upper-case; null stays null."""
    return F.upper(F.trim(text))
