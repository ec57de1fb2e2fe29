"""Teammate edges kept current while lap rows stream in.

Race results are static, so every entry's cutoff is known up front. A lap row
counts toward its entry's comparable time exactly when lap <= cutoff, and the
comparable time is a sum, so each micro-batch only adds per-entry partial sums.
The state is a versioned table of per-entry sums: each batch folds its partial
sums into the previous version, so the state holds one row per entry however
many batches have passed, and a replayed batch rewrites its own version from
the same inputs. The edges are rebuilt from that state after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.deltas import pair_race_deltas, pool_deltas
from pitwall.operators.entries import ENTRY_KEY, team_cutoffs
from pitwall.streaming.laps import LAP_SCHEMA
from pitwall.streaming.versions import latest_version, write_version
from pitwall.workspace import materialize

def entry_partial_sums(laps: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per entry, the sum of this batch's lap times up to its team's cutoff."""
    return (
        laps.select("raceId", "driverId", "lap", "milliseconds")
        .join(cutoffs, ["raceId", "driverId"])
        .where(F.col("lap") <= F.col("laps"))
        .groupBy(*ENTRY_KEY, "laps")
        .agg(F.sum("milliseconds").cast("bigint").alias("millis"))
    )


def fold_sums(sums: DataFrame) -> DataFrame:
    """One row per entry: the total of its partial sums (NULL when none was timed)."""
    return sums.groupBy(*ENTRY_KEY, "laps").agg(F.sum("millis").cast("bigint").alias("millis"))


def edges_from_sums(sums: DataFrame) -> DataFrame:
    """The edge table from per-entry partial sums (any number of rows per entry)."""
    times = sums.groupBy(*ENTRY_KEY, "laps").agg(F.sum("millis").cast("bigint").alias("comparableRaceTimeMillis"))
    return pool_deltas(pair_race_deltas(times))


def stream_teammate_lap_deltas(
    spark: SparkSession,
    lap_source: str,
    results: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    on_batch=None,
) -> None:
    """Keep ``store_dir/edges`` current while lap files land under ``lap_source``.

    ``on_batch(batch_id, edges)`` runs after each batch's edges are stored.
    """
    cutoffs = materialize(team_cutoffs(results), store_dir, "cutoffs")
    sums_dir = f"{store_dir}/entry_sums"

    def absorb(batch: DataFrame, batch_id: int) -> None:
        partial = entry_partial_sums(batch, cutoffs)
        previous = latest_version(spark, sums_dir, before=batch_id)
        if previous is not None:
            partial = spark.read.parquet(previous).unionByName(partial)
        write_version(fold_sums(partial), sums_dir, batch_id)
        sums = spark.read.parquet(f"{sums_dir}/v={batch_id}")
        write_version(edges_from_sums(sums), f"{store_dir}/edges", batch_id)
        if on_batch is not None:
            on_batch(batch_id, spark.read.parquet(f"{store_dir}/edges/v={batch_id}"))

    query = (
        spark.readStream.schema(LAP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(lap_source)
        .writeStream.foreachBatch(absorb)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_edges(spark: SparkSession, store_dir: str) -> DataFrame:
    """The newest stored edge table; empty before the first batch."""
    path = latest_version(spark, f"{store_dir}/edges")
    if path is None:
        return spark.createDataFrame([], "driverId bigint, rivalId bigint, laps bigint, deltaPerLap double")
    return spark.read.parquet(path)
