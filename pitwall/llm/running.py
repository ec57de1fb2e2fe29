"""Running totals inside groups of any size, with no group held by one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(
    rows: DataFrame, groups: list[str], order: list[str], value: str, out: str, pieces: int = 512
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group that come earlier.

    The order is a fixed pseudo-random one, by a hash of the columns ``order`` (ties by these
    columns). Each group is cut by that hash into ``pieces``; the totals of the pieces are summed
    first, so a task only orders the rows of single pieces. NULL forms a group like any value.
    """
    keys = [f"_group{i}" for i in range(len(groups))]
    cut = rows.withColumns({
        "_order": F.xxhash64(*order),
        "_piece": F.pmod(F.xxhash64(*order), F.lit(pieces)),
        **{k: F.struct(F.col(g)) for k, g in zip(keys, groups)},  # a struct is never NULL, so joins match it
    })
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(*keys, "_piece").agg(F.sum(value).alias("_sum"))
        .select(*keys, "_piece", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(*keys, "_piece").orderBy("_order", *order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.join(starts, [*keys, "_piece"])
        .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop(*keys, "_order", "_piece", "_start")
    )
