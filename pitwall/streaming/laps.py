"""A clean lap table kept current from the timing feed.

The clean table holds one row per lap key (raceId, driverId, lap), the latest
version by recordedAt. Each micro-batch is reduced to one row per key and added
as a run (see ``runs``); runs merge as they grow, and a reader takes the
latest version over all of them. Keeping the latest version is idempotent and
order-free, so a correction wins however late it arrives, an older version
arriving after a newer one never replaces it, and a replayed batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.deltas import latest_lap_versions
from pitwall.streaming.runs import add_batch, live_runs, read_runs

LAP_SCHEMA = (
    "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds int, recordedAt timestamp"
)
LAP_COLUMNS = ["raceId", "driverId", "lap", "position", "time", "milliseconds", "recordedAt"]
LAP_KEY = ["raceId", "driverId", "lap"]


def upsert_laps(spark: SparkSession, batch: DataFrame, store_dir: str, batch_id: int) -> None:
    """Merge one batch of feed rows into the clean table under ``store_dir``."""
    add_batch(batch.select(*LAP_COLUMNS), f"{store_dir}/laps", batch_id, LAP_SCHEMA, LAP_KEY, latest_lap_versions)


def merge_lap_corrections(
    spark: SparkSession,
    source: str,
    store_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> None:
    """Read the lap feed under ``source`` as a Parquet file stream and upsert it into ``store_dir``.

    Runs until every file available now is processed; a rerun with the same
    checkpoint continues with files not yet seen.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_laps(spark, batch, store_dir, batch_id)

    query = (
        spark.readStream.schema(LAP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_laps(spark: SparkSession, store_dir: str) -> DataFrame:
    """The clean lap table: one row per (raceId, driverId, lap), its latest version."""
    runs = live_runs(spark, f"{store_dir}/laps")
    laps = read_runs(spark, runs, LAP_SCHEMA)
    return latest_lap_versions(laps) if len(runs) > 1 else laps
