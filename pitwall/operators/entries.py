"""Race entries: which results rows take part in teammate comparisons.

An entry is one (raceId, constructorId, driverId) of ``race_results``. Rows
without a constructor cannot be placed in a team, and a key archived more than
once cannot be trusted, so every row of such a key is rejected. Both checks
need only ``race_results``, which is small beside ``lap_times``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTRY_KEY = ["raceId", "constructorId", "driverId"]
TEAM_KEY = ["raceId", "constructorId"]


def rejected_results(results: DataFrame) -> DataFrame:
    """Results rows the edge build rejects, with the reason.

    ``null_constructor`` when constructorId is NULL, else ``repeated_entry``
    when the (raceId, constructorId, driverId) key occurs in more than one row.
    Out: resultId, raceId, driverId, constructorId, reason.
    """
    rows = results.select("resultId", "raceId", "driverId", "constructorId")
    per_key = Window.partitionBy(*ENTRY_KEY)
    return (
        rows.withColumn(
            "reason",
            F.when(F.col("constructorId").isNull(), F.lit("null_constructor")).when(
                F.count(F.lit(1)).over(per_key) > 1, F.lit("repeated_entry")
            ),
        )
        .where(F.col("reason").isNotNull())
        .select("resultId", "raceId", "driverId", "constructorId", "reason")
    )


def accepted_entries(results: DataFrame) -> DataFrame:
    """One row per accepted entry: raceId, constructorId, driverId and its own laps.

    Rows with NULL constructorId are dropped; keys seen more than once are
    dropped entirely, whether or not their rows agree.
    """
    return (
        results.where(F.col("constructorId").isNotNull())
        .groupBy(*ENTRY_KEY)
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("laps").alias("ownLaps"))
        .where(F.col("_rows") == 1)
        .drop("_rows")
    )


def team_cutoffs(results: DataFrame) -> DataFrame:
    """Each accepted entry with its team's cutoff: the fewest laps of any member in that race.

    Out: raceId, constructorId, driverId, laps (the cutoff, not the entry's own laps).
    A retirement by any member, a third car included, lowers everyone's cutoff.
    """
    team = Window.partitionBy(*TEAM_KEY)
    return accepted_entries(results).select(
        *ENTRY_KEY, F.min("ownLaps").over(team).cast("int").alias("laps")
    )


def race_teammate_rivals(results: DataFrame) -> DataFrame:
    """Every ordered pair of different drivers entered by one team in one race.

    A team of m accepted entries gives m(m-1) rows; laps play no part. Teams are
    the cars of one constructor in one race, so the pairs per key stay few.
    Out: raceId, constructorId, driverId, rivalId.
    """
    entries = accepted_entries(results).select(*ENTRY_KEY)
    rivals = entries.withColumnRenamed("driverId", "rivalId")
    return entries.join(rivals, TEAM_KEY).where(F.col("driverId") != F.col("rivalId")).select(
        "raceId", "constructorId", "driverId", "rivalId"
    )
