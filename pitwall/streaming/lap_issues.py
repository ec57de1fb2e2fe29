"""Problems of the lap feed, reported while its rows stream in.

Whether a row repeats or corrects an earlier one depends on every row received for its lap, however long ago. The
distinct rows received so far are therefore kept, each with its number of copies, as runs of micro-batches (see
``runs``). A batch looks up only the races it touches: the runs are sorted by race, and files without those races
are skipped.

A problem never goes away, and its row count only rises. So the report of a batch is at the same time a run of the
table of current problems, in which the highest count of each problem stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.edges import counted_lap_rows, counted_lap_issues
from pitwall.streaming.laps import LAP_COLUMNS, LAP_KEY, LAP_SCHEMA
from pitwall.streaming.runs import add_batch, live_runs, read_runs

COUNTED_SCHEMA = f"{LAP_SCHEMA}, copies bigint"
ISSUE_SCHEMA = "raceId bigint, driverId bigint, lap int, issue string, rows bigint"


def _add_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*LAP_COLUMNS).agg(F.sum("copies").alias("copies"))


def _highest_counts(issues: DataFrame) -> DataFrame:
    return issues.groupBy(*LAP_KEY, "issue").agg(F.max("rows").alias("rows"))


def report_batch(spark: SparkSession, batch: DataFrame, results: DataFrame, store_dir: str, batch_id: int) -> None:
    """Take up one batch of lap rows, and write the problems of the laps it touches."""
    batch = batch.select(*LAP_COLUMNS)
    add_batch(counted_lap_rows(batch), f"{store_dir}/received", batch_id, COUNTED_SCHEMA, LAP_KEY, _add_copies)

    received = read_runs(spark, live_runs(spark, f"{store_dir}/received"), COUNTED_SCHEMA)
    low, high = batch.agg(F.min("raceId"), F.max("raceId")).first()
    touched = batch.select(*[F.col(c).alias(f"_{c}") for c in LAP_KEY]).distinct()
    same_lap = F.lit(True)
    for c in LAP_KEY:
        same_lap &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    in_range = F.col("raceId").isNull() | F.col("raceId").between(F.lit(low), F.lit(high))
    same = _add_copies(received.where(in_range).join(touched, same_lap, "left_semi"))  # copies may lie in several runs
    issues = counted_lap_issues(same, results)
    add_batch(issues, f"{store_dir}/issues", batch_id, ISSUE_SCHEMA, LAP_KEY, _highest_counts)


def stream_lap_feed_issues(
    spark: SparkSession,
    lap_source: str,
    results: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> None:
    """Report the problems of every lap file that lands under ``lap_source``.

    Runs until every file available now is processed; a rerun with the same checkpoint continues with files not yet
    seen. However the feed is cut into files, ``current_issues`` then equals ``lap_feed_issues`` of all its rows.
    """

    def report(batch: DataFrame, batch_id: int) -> None:
        report_batch(spark, batch, results, store_dir, batch_id)

    query = (
        spark.readStream.schema(LAP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(lap_source)
        .writeStream.foreachBatch(report)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_report(spark: SparkSession, store_dir: str, batch_id: int) -> DataFrame:
    """The problems that one micro-batch brought to light, with the row counts of that moment."""
    return spark.read.schema(ISSUE_SCHEMA).parquet(f"{store_dir}/issues/run={batch_id}-{batch_id}")


def current_issues(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every problem found so far: raceId, driverId, lap, issue, rows."""
    return _highest_counts(read_runs(spark, live_runs(spark, f"{store_dir}/issues"), ISSUE_SCHEMA))
