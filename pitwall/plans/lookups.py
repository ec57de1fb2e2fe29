"""Jobs that look drivers up, open stored tables and store them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import lookup, spelling
from pitwall.plans.common import tables
from pitwall.sources.sinks import write_parquet_zstd as store
from pitwall.sources.tables import open_table
from pitwall.workspace import materialize, new_work_dir


def driver_ref_to_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label typed in requests, resolved to a driverId (NULL when unknown)."""
    requests, drivers = tables(spark, data_dir, "comparison_requests", "drivers")
    labels = (
        requests.select(F.col("fromRef").alias("driverRef"))
        .unionByName(requests.select(F.col("toRef").alias("driverRef")))
        .distinct()
    )
    return lookup.resolve_refs_to_ids(labels.withColumnRenamed("driverRef", "label"), drivers, "label", "driverId").select(
        F.col("label").alias("driverRef"), "driverId"
    )


def driver_id_to_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct roster driverId with its smallest driverRef (NULL when unknown)."""
    rosters, drivers = tables(spark, data_dir, "rosters", "drivers")
    ids = rosters.select("driverId").distinct()
    return lookup.resolve_ids_to_refs(ids, drivers, "driverId", "driverRef").select("driverId", "driverRef")


def all_driver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every driverId of the drivers table, one per row, repeats kept."""
    (drivers,) = tables(spark, data_dir, "drivers")
    return drivers.select("driverId")


def open_table_by_name(spark: SparkSession, data_dir: str, name: str = "drivers") -> DataFrame:
    """The stored table ``name`` under ``data_dir``; ValueError naming it when absent."""
    return open_table(spark, data_dir, name)


def write_parquet_zstd(
    spark: SparkSession, data_dir: str, name: str = "race_results", target: str | None = None
) -> DataFrame:
    """Store table ``name`` as zstd Parquet in ``target``, replacing it; return it read back."""
    target = target or f"{new_work_dir(spark, 'store')}/{name}"
    store(open_table(spark, data_dir, name), target)
    return spark.read.parquet(target)


def suggest_driver_refs(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """The driver probably meant by every requested label that matches none, so that failed requests can be put right.

    ``requests`` counts the requests that name the label. The other columns are NULL where no driver's label is
    within ``max_distance`` edits. Out: typedRef, requests, driverId, suggestedRef, distance.
    """
    asked, drivers = tables(spark, data_dir, "comparison_requests", "drivers")
    labels = asked.select(F.explode(F.array_distinct(F.array("fromRef", "toRef"))).alias("typedRef")).where("typedRef IS NOT NULL")
    failed = labels.groupBy("typedRef").agg(F.count("*").alias("requests")).join(
        drivers.select(F.col("driverRef").alias("typedRef")), "typedRef", "left_anti")
    failed = materialize(failed, new_work_dir(spark, "driver-labels"), "failed")
    return failed.join(spelling.nearest_labels(failed, drivers, max_distance), "typedRef", "left")
