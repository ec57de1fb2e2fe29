"""Column expressions used across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round4(col: Column | str) -> Column:
    """Round half away from zero to 4 decimals, as comparisons are compared before sorting."""
    return F.round(F.col(col) if isinstance(col, str) else col, 4)


def effective_extra_hops(col: Column | str) -> Column:
    """NULL means the default of one extra hop; a negative value acts as none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(1)).otherwise(F.greatest(c, F.lit(0))).cast("int")
