"""Driver labels to ids and back, as joins rather than one lookup per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ref_index(drivers: DataFrame) -> DataFrame:
    """driverRef -> the smallest driverId carrying exactly that label."""
    return drivers.groupBy("driverRef").agg(F.min("driverId").alias("driverId"))


def id_index(drivers: DataFrame) -> DataFrame:
    """driverId -> its smallest driverRef."""
    return drivers.groupBy("driverId").agg(F.min("driverRef").alias("driverRef"))


def resolve_refs_to_ids(labels: DataFrame, drivers: DataFrame, label_col: str, id_col: str) -> DataFrame:
    """Add ``id_col``: the smallest driverId whose driverRef equals ``label_col`` exactly.

    Case, spaces and Unicode form all count; nothing is trimmed or folded.
    Labels without a match get NULL.
    """
    index = ref_index(drivers).select(
        F.col("driverRef").alias("_ref"), F.col("driverId").alias(id_col)
    )
    return labels.join(index, labels[label_col] == index["_ref"], "left").drop("_ref")


def resolve_ids_to_refs(ids: DataFrame, drivers: DataFrame, id_col: str, ref_col: str) -> DataFrame:
    """Add ``ref_col``: the smallest driverRef of ``id_col``, NULL when the id is unknown."""
    index = id_index(drivers).select(F.col("driverId").alias("_id"), F.col("driverRef").alias(ref_col))
    return ids.join(index, ids[id_col] == index["_id"], "left").drop("_id")
