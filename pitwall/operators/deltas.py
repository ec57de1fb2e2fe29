"""From lap times to the teammate edge table.

The lap table is by far the largest input. It is joined once, on
(raceId, driverId), to the accepted entries carrying their team cutoff; the
filter ``lap <= cutoff`` and the per-entry sum run in the same stage after that
shuffle. Everything after the sum works on one row per entry or per pair.
Sums stay integers and the per-lap ratio is taken once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.entries import ENTRY_KEY, TEAM_KEY, team_cutoffs

EDGE_COLUMNS = ["driverId", "rivalId", "laps", "deltaPerLap"]


def comparable_race_times(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Sum each driver's lap times over the laps every member of the team completed.

    Every lap row with lap <= cutoff counts, repeats included; NULL milliseconds
    are skipped, and the time is NULL when all are NULL. Entries without lap
    rows, and teams with cutoff 0, give no row. ``laps`` is the cutoff.
    Out: raceId, constructorId, driverId, laps, comparableRaceTimeMillis.
    """
    cut = team_cutoffs(results)
    laps = lap_times.select("raceId", "driverId", "lap", "milliseconds")
    return (
        cut.join(laps, ["raceId", "driverId"])
        .where(F.col("lap") <= F.col("laps"))
        .groupBy(*ENTRY_KEY, "laps")
        .agg(F.sum("milliseconds").cast("bigint").alias("comparableRaceTimeMillis"))
        .select(*ENTRY_KEY, "laps", "comparableRaceTimeMillis")
    )


def pair_race_deltas(times: DataFrame) -> DataFrame:
    """Pair each comparable time with each teammate's in the same race and team.

    delta = own time - rival time (NULL when either is NULL); laps = the cutoff.
    Both sides of the self-join are the same plan, so the shuffle by
    (raceId, constructorId) is done once and reused.
    Out: raceId, constructorId, driverId, rivalId, deltaToTeammateMillis, laps.
    """
    own = times.alias("own")
    rival = times.alias("rival")
    return own.join(
        rival,
        (F.col("own.raceId") == F.col("rival.raceId"))
        & (F.col("own.constructorId") == F.col("rival.constructorId"))
        & (F.col("own.driverId") != F.col("rival.driverId")),
    ).select(
        F.col("own.raceId").alias("raceId"),
        F.col("own.constructorId").alias("constructorId"),
        F.col("own.driverId").alias("driverId"),
        F.col("rival.driverId").alias("rivalId"),
        (F.col("own.comparableRaceTimeMillis") - F.col("rival.comparableRaceTimeMillis"))
        .cast("bigint")
        .alias("deltaToTeammateMillis"),
        F.col("own.laps").cast("int").alias("laps"),
    )


def rival_race_time_deltas(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Per race, each driver's time gap to each teammate over the team's common laps."""
    return pair_race_deltas(comparable_race_times(results, lap_times))


def pool_deltas(race_deltas: DataFrame, *group: str) -> DataFrame:
    """Pool per-race deltas into per-lap gaps: Σ non-NULL deltas / Σ laps.

    ``group`` adds leading grouping columns (a season, a constructor) to the
    ordered pair. laps sums over every row, NULL deltas included; deltaPerLap is
    NULL when every delta is NULL. A ratio of sums, not a mean of race ratios.
    """
    keys = [*group, "driverId", "rivalId"]
    return (
        race_deltas.groupBy(*keys)
        .agg(
            F.sum("laps").cast("bigint").alias("laps"),
            F.sum("deltaToTeammateMillis").alias("_delta"),
        )
        .select(
            *keys,
            "laps",
            F.try_divide(F.col("_delta").cast("double"), F.col("laps").cast("double")).alias(
                "deltaPerLap"
            ),
        )
    )


def teammate_lap_deltas(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """The teammate edge table: driverId, rivalId, laps, deltaPerLap; both directions.

    Negative deltaPerLap means driverId is faster.
    """
    return pool_deltas(rival_race_time_deltas(results, lap_times))


def teammate_lap_counts(race_deltas: DataFrame) -> DataFrame:
    """The teammate graph weights: per ordered pair, Σ laps over its race rows."""
    return race_deltas.groupBy("driverId", "rivalId").agg(F.sum("laps").cast("bigint").alias("laps"))


def latest_lap_times(lap_times: DataFrame) -> DataFrame:
    """The newest time of each lap: raceId, driverId, lap, milliseconds.

    Reads and shuffles only these columns and recordedAt.
    """
    return lap_times.groupBy("raceId", "driverId", "lap").agg(F.max_by("milliseconds", "recordedAt").alias("milliseconds"))


def latest_lap_versions(lap_times: DataFrame) -> DataFrame:
    """One lap row per (raceId, driverId, lap): the version with the greatest recordedAt.

    Rows tied on the key and recordedAt are identical, so any of them may stand
    for the others. A partial aggregate per key keeps the shuffle to one row per
    key and map task.
    """
    key = ["raceId", "driverId", "lap"]
    others = [c for c in lap_times.columns if c not in key]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("recordedAt"))
    return (
        lap_times.groupBy(*key)
        .agg(latest.alias("_v"))
        .select(*key, *[F.col(f"_v.{c}").alias(c) for c in others])
    )
