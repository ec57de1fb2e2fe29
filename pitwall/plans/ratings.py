"""Jobs that rate all drivers on one pace scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import lookup, ratings
from pitwall.operators.deltas import latest_lap_times, pool_deltas, rival_race_time_deltas
from pitwall.operators.entries import accepted_entries
from pitwall.plans.common import stored_edges, tables
from pitwall.workspace import materialize, new_work_dir


def driver_pace_ratings(spark: SparkSession, data_dir: str, edges_path: str | None = None) -> DataFrame:
    """Rate every driver in milliseconds per lap so that all teammate gaps fit best: a ranking without cycles.

    Ratings average 0 over each group of connected drivers; negative means faster. Out: driverId, driverRef, componentId, rating.
    """
    (drivers,) = tables(spark, data_dir, "drivers")
    rated = ratings.pace_ratings(stored_edges(spark, data_dir, edges_path=edges_path))
    return lookup.resolve_ids_to_refs(rated, drivers, "driverId", "driverRef").select("driverId", "driverRef", "componentId", "rating")


def driver_rating_uncertainty(spark: SparkSession, data_dir: str, replicates: int = 200, seed: int = 42) -> DataFrame:
    """Each driver's pace rating with its standard error from race-to-race variation.

    Out: driverId, driverRef, componentId, rating, standardError.
    """
    results, laps, drivers = tables(spark, data_dir, "race_results", "lap_times", "drivers")
    races = materialize(rival_race_time_deltas(results, laps), new_work_dir(spark, "rating-errors"), "race-deltas")
    rated = ratings.pace_ratings(pool_deltas(races))
    rated = rated.join(ratings.rating_errors(races, replicates, seed), "driverId", "left")
    return lookup.resolve_ids_to_refs(rated, drivers, "driverId", "driverRef").select(
        "driverId", "driverRef", "componentId", "rating", "standardError")


def season_car_ratings(spark: SparkSession, data_dir: str, edges_path: str | None = None) -> DataFrame:
    """Rate every season's cars with their drivers' pace ratings taken out, to tell a fast car from a fast driver.

    Uses the latest version of each lap. A car is compared lap by lap with those of other constructors in its race.
    Out: seriesId, year, constructorId, constructorName, comparisons and gapPerLap, in milliseconds; negative means a faster car.
    """
    series, races, results, laps, constructors = tables(spark, data_dir, "race_series", "races", "race_results", "lap_times", "constructors")
    work = new_work_dir(spark, "car-ratings")
    rated = materialize(ratings.pace_ratings(stored_edges(spark, data_dir, work, edges_path)), work, "drivers")
    calendar = series.join(races.select("raceId", "year"), "raceId").where("seriesId IS NOT NULL AND year IS NOT NULL")
    calendar = calendar.select("raceId", "seriesId", "year").distinct()
    cars = accepted_entries(results).join(calendar.select("raceId").distinct(), "raceId", "left_semi").join(rated, "driverId")
    timed = latest_lap_times(laps.where("lap >= 1")).where("milliseconds IS NOT NULL")
    paces = cars.join(timed, ["raceId", "driverId"]).where("lap <= ownLaps").withColumn("pace", F.col("milliseconds") - F.col("rating"))
    season = ["seriesId", "year", "constructorId"]
    pooled = ratings.car_pace(paces).join(calendar, "raceId").groupBy(*season).agg(
        F.sum("comparisons").alias("comparisons"), (F.sum("gap") / F.sum("comparisons")).alias("gapPerLap"))
    names = constructors.groupBy("constructorId").agg(F.min("name").alias("constructorName"))
    return pooled.join(names, "constructorId", "left").select(*season, "constructorName", "comparisons", "gapPerLap")
