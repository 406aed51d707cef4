"""Total orders used to pick one row out of several.

Ties on the business ordering (for example two orders of a customer on the
same day) are broken by the remaining columns in table order, so the chosen row
never depends on how Spark happened to partition the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def newest_first(leading: Sequence[str], all_columns: Sequence[str]) -> list[Column]:
    """``leading`` columns descending, then every other column descending; nulls last."""
    rest = [c for c in all_columns if c not in leading]
    return [F.col(c).desc_nulls_last() for c in [*leading, *rest]]


def oldest_first(leading: Sequence[str], all_columns: Sequence[str]) -> list[Column]:
    """``leading`` columns ascending, then every other column ascending; nulls last."""
    rest = [c for c in all_columns if c not in leading]
    return [F.col(c).asc_nulls_last() for c in [*leading, *rest]]
