"""Jobs around the teammate edge table: building it, its inputs and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import deltas, entries
from pitwall.plans.common import EDGE_TABLE, tables
from pitwall.sources.sinks import write_parquet_zstd
from pitwall.workspace import new_work_dir


def build_teammate_lap_deltas(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the teammate edge table, quarantining rejected results rows.

    Writes ``race_results_quarantine`` and ``teammate_lap_deltas`` (zstd
    Parquet, replacing earlier versions) under ``out_dir`` and returns the
    stored edge table: driverId, rivalId, laps, deltaPerLap.
    """
    out_dir = out_dir or new_work_dir(spark, "build")
    results, laps = tables(spark, data_dir, "race_results", "lap_times")
    write_parquet_zstd(entries.rejected_results(results), f"{out_dir}/race_results_quarantine")
    write_parquet_zstd(deltas.teammate_lap_deltas(results, laps), f"{out_dir}/{EDGE_TABLE}")
    return spark.read.parquet(f"{out_dir}/{EDGE_TABLE}")


def teammate_lap_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered driver pair: shared laps and mean lap-time gap per lap."""
    results, laps = tables(spark, data_dir, "race_results", "lap_times")
    return deltas.teammate_lap_deltas(results, laps)


def rival_race_time_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race and team, each driver's time gap to each teammate over the common laps."""
    results, laps = tables(spark, data_dir, "race_results", "lap_times")
    return deltas.rival_race_time_deltas(results, laps)


def comparable_race_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's summed lap time over the laps its whole team completed."""
    results, laps = tables(spark, data_dir, "race_results", "lap_times")
    return deltas.comparable_race_times(results, laps)


def team_min_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted entry with its team's cutoff in that race."""
    (results,) = tables(spark, data_dir, "race_results")
    return entries.team_cutoffs(results)


def race_teammate_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of different drivers of one team in one race."""
    (results,) = tables(spark, data_dir, "race_results")
    return entries.race_teammate_rivals(results)


def teammate_lap_deltas_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges from the corrected lap feed: the latest version of each lap, repeats once."""
    results, laps = tables(spark, data_dir, "race_results", "lap_times")
    return deltas.teammate_lap_deltas(results, deltas.latest_lap_times(laps))


def yearly_teammate_lap_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges per season: year, driverId, rivalId, laps, deltaPerLap."""
    results, laps, races = tables(spark, data_dir, "race_results", "lap_times", "races")
    per_race = deltas.rival_race_time_deltas(results, laps).join(races.select("raceId", "year"), "raceId")
    return deltas.pool_deltas(per_race, "year")


def constructor_teammate_lap_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges per constructor: constructorId, driverId, rivalId, laps, deltaPerLap."""
    results, laps = tables(spark, data_dir, "race_results", "lap_times")
    return deltas.pool_deltas(deltas.rival_race_time_deltas(results, laps), "constructorId")


def teammate_lap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The teammate graph: per ordered pair, the laps compared over as teammates."""
    results, laps = tables(spark, data_dir, "race_results", "lap_times")
    return deltas.teammate_lap_counts(deltas.rival_race_time_deltas(results, laps))


def teammate_adjacency_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per driver: a map from each teammate to shared laps.

    A driver's teammates are bounded by the cars it shared a team with, so one
    map per driver stays small.
    """
    counts = teammate_lap_counts(spark, data_dir)
    return counts.groupBy("driverId").agg(
        F.map_from_entries(F.collect_list(F.struct("rivalId", "laps"))).alias("teammates")
    )


def driver_teammate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver with an edge: distinct teammates, shared laps and races compared."""
    results, laps = tables(spark, data_dir, "race_results", "lap_times")
    per_race = deltas.rival_race_time_deltas(results, laps)
    edges = deltas.pool_deltas(per_race)
    ev = edges.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("teammates"), F.sum("laps").cast("bigint").alias("sharedLaps")
    )
    races = per_race.groupBy("driverId").agg(F.countDistinct("raceId").alias("races"))
    return ev.join(races, "driverId", "left").select(
        "driverId", "teammates", "sharedLaps", F.coalesce("races", F.lit(0)).cast("bigint").alias("races")
    )


def drivers_without_teammate_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers with no edge at all, with how many results rows they have."""
    drivers, results, laps = tables(spark, data_dir, "drivers", "race_results", "lap_times")
    has_edge = deltas.teammate_lap_deltas(results, laps).select("driverId").distinct()
    starts = results.groupBy("driverId").agg(F.count(F.lit(1)).alias("starts"))
    return (
        drivers.select("driverId", "driverRef")
        .join(has_edge, "driverId", "left_anti")
        .join(starts, "driverId", "left")
        .select("driverId", "driverRef", F.coalesce("starts", F.lit(0)).cast("bigint").alias("starts"))
    )


def race_delta_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-race teammate gaps with season, race name, team name and both driver refs."""
    results, laps, races, constructors, drivers = tables(
        spark, data_dir, "race_results", "lap_times", "races", "constructors", "drivers"
    )
    per_race = deltas.rival_race_time_deltas(results, laps)
    refs = drivers.groupBy("driverId").agg(F.min("driverRef").alias("driverRef"))
    rival_refs = refs.select(F.col("driverId").alias("rivalId"), F.col("driverRef").alias("rivalRef"))
    return (
        per_race.join(races.select("raceId", "year", F.col("name").alias("raceName")), "raceId", "left")
        .join(constructors.select("constructorId", F.col("name").alias("constructorName")), "constructorId", "left")
        .join(refs, "driverId", "left")
        .join(rival_refs, "rivalId", "left")
        .select(
            "raceId", "constructorId", "driverId", "rivalId", "year", "raceName", "constructorName",
            "driverRef", "rivalRef", "laps", "deltaToTeammateMillis",
            F.try_divide(F.col("deltaToTeammateMillis").cast("double"), F.col("laps").cast("double")).alias(
                "deltaPerLap"
            ),
        )
    )


def validate_race_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Results rows the edge build rejects, written to a quarantine table and read back."""
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    (results,) = tables(spark, data_dir, "race_results")
    path = f"{out_dir}/race_results_quarantine"
    write_parquet_zstd(entries.rejected_results(results), path)
    return spark.read.parquet(path)


def counted_lap_rows(lap_times: DataFrame) -> DataFrame:
    """The distinct rows of the lap feed, each with its number of ``copies``."""
    return lap_times.groupBy(*lap_times.columns).agg(F.count(F.lit(1)).alias("copies"))


def counted_lap_issues(counted: DataFrame, results: DataFrame) -> DataFrame:
    """The problems named in ``lap_feed_issues``, from the distinct lap rows and their ``copies``."""
    key = ["raceId", "driverId", "lap"]
    per_key = counted.groupBy(*key).agg(
        F.sum("copies").alias("rows"),
        F.max("copies").alias("_maxcopies"),
        F.min("milliseconds").alias("_least"),
        F.max("milliseconds").alias("_most"),
        F.max(F.col("milliseconds").isNull().cast("int")).alias("_nulltime"),
    )
    entry_laps = results.groupBy("raceId", "driverId").agg(F.max("laps").alias("_maxlaps"))
    flagged = per_key.join(entry_laps, ["raceId", "driverId"], "left")
    issues = F.array(
        F.when(F.col("_maxcopies") > 1, F.lit("repeated")),
        F.when(
            (F.col("_least") < F.col("_most")) | (F.col("_least").isNotNull() & (F.col("_nulltime") == 1)), F.lit("corrected")
        ),
        F.when(F.col("_maxlaps").isNotNull() & (F.col("lap") > F.col("_maxlaps")), F.lit("beyond_laps")),
        F.when(F.col("_maxlaps").isNull(), F.lit("no_entry")),
        F.when(F.col("_nulltime") == 1, F.lit("null_time")),
    )
    return (
        flagged.select(*key, "rows", F.explode(F.array_compact(issues)).alias("issue"))
        .select(*key, "issue", F.col("rows").cast("bigint"))
    )


def lap_feed_issues(lap_times: DataFrame, results: DataFrame) -> DataFrame:
    """Per (raceId, driverId, lap) key, each problem of the lap feed.

    'repeated': two rows equal in every column; 'corrected': more than one
    milliseconds value (NULL counts); 'beyond_laps': lap above the laps of every
    results row of that race and driver; 'no_entry': no results row for the race
    and driver; 'null_time': a row with NULL milliseconds. rows counts the key's
    lap rows. Out: raceId, driverId, lap, issue, rows.

    Lap rows are dealt once, by race and driver, which serves both counts and the join.
    """
    return counted_lap_issues(counted_lap_rows(lap_times.repartition("raceId", "driverId")), results)


def validate_lap_times(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lap feed problems per lap key, written to a quarantine table and read back."""
    out_dir = out_dir or new_work_dir(spark, "lap-quarantine")
    laps, results = tables(spark, data_dir, "lap_times", "race_results")
    path = f"{out_dir}/lap_times_quarantine"
    write_parquet_zstd(lap_feed_issues(laps, results), path)
    return spark.read.parquet(path)


def upsert_teammate_lap_deltas(
    spark: SparkSession, data_dir: str, races_per_batch: int = 500, store_dir: str | None = None
) -> DataFrame:
    """Merge the races into a stored edge table in ascending batches; return the stored edges."""
    from pitwall.streaming.upsert import upsert_in_batches

    store_dir = store_dir or new_work_dir(spark, "upsert")
    results, laps = tables(spark, data_dir, "race_results", "lap_times")
    return upsert_in_batches(spark, results, laps, store_dir, races_per_batch)


def reconcile_race_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archived start, laps without a time and the gap between summed laps and the archived race time.

    Uses the latest version of each lap. Out: resultId, raceId, driverId, archivedMillis, lapMillis, missingLaps, differenceMillis.
    """
    results, laps = tables(spark, data_dir, "race_results", "lap_times")
    starts = results.select("resultId", "raceId", "driverId", F.col("laps").alias("completed"), "milliseconds")
    timed = deltas.latest_lap_times(laps).where("milliseconds IS NOT NULL AND lap >= 1").withColumnRenamed("milliseconds", "lapTime")
    sums = starts.select("resultId", "raceId", "driverId", "completed").join(timed, ["raceId", "driverId"]).where("lap <= completed").groupBy("resultId").agg(
        F.sum("lapTime").cast("bigint").alias("lapMillis"), F.count("*").alias("timed"))
    archived = F.when(F.col("milliseconds").rlike(r"\A[0-9]{1,18}\z"), F.expr("try_cast(milliseconds AS BIGINT)"))
    return starts.join(sums, "resultId", "left").select(
        "resultId", "raceId", "driverId", archived.alias("archivedMillis"), "lapMillis",
        (F.greatest(F.col("completed"), F.lit(0)) - F.coalesce("timed", F.lit(0))).cast("bigint").alias("missingLaps"),
        (F.col("lapMillis") - archived).alias("differenceMillis"))
