"""Roster rankings kept current while lap rows stream in.

After each batch updates the edges, every roster's comparison table is rebuilt
and compared with the previous one. Only rosters whose members or swap table
changed are re-ranked; the others keep their stored ranking. Each batch writes
a new version of the swap tables and of the rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import lookup, ranking
from pitwall.plans.comparisons import roster_problems
from pitwall.streaming.edges import stream_teammate_lap_deltas
from pitwall.streaming.versions import latest_version, write_version

RANKING_SCHEMA = "rosterId bigint, driverId bigint, driverRef string, meanPosition double"
BLOCKING = ("no_teammate_data", "disconnected")


def _rerank(
    spark: SparkSession,
    batch_id: int,
    edges: DataFrame,
    rosters: DataFrame,
    drivers: DataFrame,
    store_dir: str,
    trials: int,
    seed: int,
) -> None:
    blocked = (
        roster_problems(rosters, drivers, edges).where(F.col("problem").isin(*BLOCKING)).select("rosterId").distinct()
    )
    members = ranking.roster_members(rosters.join(blocked, "rosterId", "left_anti"))
    tables_dir = f"{store_dir}/swap_tables"
    write_version(ranking.swap_tables(members, ranking.comparison_matrix(members, edges)), tables_dir, batch_id)
    tables = spark.read.parquet(f"{tables_dir}/v={batch_id}")
    prev_tables_path = latest_version(spark, tables_dir, before=batch_id)
    prev_rank_path = latest_version(spark, f"{store_dir}/rankings", before=batch_id)
    if prev_tables_path is None or prev_rank_path is None:
        changed = tables
        kept = spark.createDataFrame([], RANKING_SCHEMA)
    else:
        prev = spark.read.parquet(prev_tables_path).select(
            "rosterId", F.col("members").alias("_pm"), F.col("swap").alias("_ps")
        )
        same = (
            tables.join(prev, "rosterId")
            .where((F.col("members") == F.col("_pm")) & F.col("swap").eqNullSafe(F.col("_ps")))
            .select("rosterId")
        )
        changed = tables.join(same, "rosterId", "left_anti")
        kept = spark.read.parquet(prev_rank_path).join(same, "rosterId", "left_semi")
    means = ranking.mean_positions(changed, trials, seed)
    fresh = lookup.resolve_ids_to_refs(means, drivers, "driverId", "driverRef").select(
        "rosterId", "driverId", "driverRef", "meanPosition"
    )
    write_version(kept.select(*fresh.columns).unionByName(fresh), f"{store_dir}/rankings", batch_id)


def stream_roster_rankings(
    spark: SparkSession,
    lap_source: str,
    results: DataFrame,
    rosters: DataFrame,
    drivers: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    trials: int = 100_000,
    seed: int = 42,
    files_per_trigger: int = 1,
) -> None:
    """Maintain edges from the lap stream and re-rank rosters whose comparisons changed."""

    def after(batch_id: int, edges: DataFrame) -> None:
        _rerank(spark, batch_id, edges, rosters, drivers, store_dir, trials, seed)

    stream_teammate_lap_deltas(
        spark, lap_source, results, store_dir, checkpoint_dir, files_per_trigger, on_batch=after
    )


def stored_rankings(spark: SparkSession, store_dir: str) -> DataFrame:
    """The newest stored rankings of every rankable roster."""
    path = latest_version(spark, f"{store_dir}/rankings")
    if path is None:
        return spark.createDataFrame([], RANKING_SCHEMA)
    return spark.read.parquet(path)
