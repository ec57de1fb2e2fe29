"""Jobs that rank rosters of drivers from their chained comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import lookup, ranking
from pitwall.operators.graph import connected_components
from pitwall.plans.common import stored_edges, tables
from pitwall.plans.comparisons import first_refs, roster_problems
from pitwall.sources.csv import read_csv
from pitwall.sources.sinks import write_parquet_zstd, write_ranking_csv
from pitwall.streaming.versions import complete_children
from pitwall.workspace import new_work_dir

BLOCKING = ("no_teammate_data", "disconnected")
RANKING_SCHEMA = "rosterId bigint, driverId bigint, driverRef string, meanPosition double"


def _stored(df: DataFrame, path: str) -> DataFrame:
    write_parquet_zstd(df, path)
    return df.sparkSession.read.parquet(path)


def roster_tables(members: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """Members and swap tables of each roster, stored under ``work_dir``."""
    matrix = ranking.comparison_matrix(members, edges)
    return _stored(ranking.swap_tables(members, matrix), f"{work_dir}/roster_tables")


def rankable_tables(spark: SparkSession, data_dir: str, work_dir: str | None = None, edges_path: str | None = None) -> DataFrame:
    """Swap tables of every roster that has no blocking problem."""
    work_dir = work_dir or new_work_dir(spark, "rank")
    rosters, drivers = tables(spark, data_dir, "rosters", "drivers")
    edges = stored_edges(spark, data_dir, work_dir, edges_path)
    problems = _stored(roster_problems(rosters, drivers, edges), f"{work_dir}/roster_problems")
    blocked = problems.where(F.col("problem").isin(*BLOCKING)).select("rosterId").distinct()
    members = ranking.roster_members(rosters.join(blocked, "rosterId", "left_anti"))
    return roster_tables(members, edges, work_dir)


def trial_orders(spark: SparkSession, data_dir: str, trials: int = 100_000, seed: int = 42) -> DataFrame:
    """The seeded starting order of each roster for every trial."""
    (rosters,) = tables(spark, data_dir, "rosters")
    return ranking.trial_orders(ranking.roster_members(rosters), trials, seed)


def comparator_sort(
    spark: SparkSession, data_dir: str, trials: int = 100_000, seed: int = 42, edges_path: str | None = None
) -> DataFrame:
    """Every trial of every rankable roster after the comparator sort."""
    return ranking.comparator_sort(rankable_tables(spark, data_dir, edges_path=edges_path), trials, seed)


def trial_positions(
    spark: SparkSession, data_dir: str, trials: int = 100_000, seed: int = 42, edges_path: str | None = None
) -> DataFrame:
    """One row per (rosterId, trial, driverId) with its sorted position."""
    return ranking.trial_positions(comparator_sort(spark, data_dir, trials, seed, edges_path))


def position_frequencies(
    spark: SparkSession, data_dir: str, trials: int = 100_000, seed: int = 42, edges_path: str | None = None
) -> DataFrame:
    """How often each driver finished each position across the seeded trials."""
    return ranking.position_frequencies(rankable_tables(spark, data_dir, edges_path=edges_path), trials, seed)


def position_spread(
    spark: SparkSession, data_dir: str, trials: int = 100_000, seed: int = 42, edges_path: str | None = None
) -> DataFrame:
    """Mean, sample standard deviation, best and worst sorted position per driver."""
    freq = ranking.position_frequencies(rankable_tables(spark, data_dir, edges_path=edges_path), trials, seed)
    return ranking.spread_from_frequencies(freq)


def mean_positions(
    spark: SparkSession, data_dir: str, trials: int = 100_000, seed: int = 42, edges_path: str | None = None
) -> DataFrame:
    """Average sorted position of each driver over its roster's trials."""
    return ranking.mean_positions(rankable_tables(spark, data_dir, edges_path=edges_path), trials, seed)


def expected_roster_positions(spark: SparkSession, data_dir: str, edges_path: str | None = None) -> DataFrame:
    """Expected sorted position over uniformly random starting orders, within 0.05."""
    return ranking.expected_positions(rankable_tables(spark, data_dir, edges_path=edges_path)).select(
        "rosterId", "driverId", "expectedPosition"
    )


def _rank_members(
    spark: SparkSession,
    members: DataFrame,
    edges: DataFrame,
    trials: int,
    seed: int,
    work_dir: str,
) -> DataFrame:
    """Check one roster, then return rosterId, driverId, meanPosition; raise naming problems."""
    no_edge = [
        r["driverId"]
        for r in members.select(F.explode("members").alias("driverId"))
        .join(edges.select("driverId").distinct(), "driverId", "left_anti")
        .collect()
    ]
    if no_edge:
        raise ValueError(f"roster members without teammate data: {sorted(no_edge)}")
    groups = (
        members.select(F.explode("members").alias("driverId"))
        .join(connected_components(edges).select("driverId", "componentId"), "driverId")
        .groupBy("componentId").agg(F.sort_array(F.collect_list("driverId")).alias("drivers")).orderBy("componentId").collect()
    )  # one roster's members
    if len(groups) > 1:
        named = "; ".join(", ".join(map(str, g["drivers"])) for g in groups)
        raise ValueError(f"roster members without a chain of teammates between these groups: {named}")
    return ranking.mean_positions(roster_tables(members, edges, work_dir), trials, seed)


def first_rankable_roster(rosters: DataFrame, drivers: DataFrame, edges: DataFrame) -> int:
    """The smallest rosterId without a blocking problem; ValueError when none can be ranked."""
    blocked = (
        roster_problems(rosters, drivers, edges).where(F.col("problem").isin(*BLOCKING)).select("rosterId").distinct()
    )
    row = rosters.join(blocked, "rosterId", "left_anti").agg(F.min("rosterId")).first()
    if row[0] is None:
        raise ValueError("no roster can be ranked")
    return int(row[0])


def rank_roster(
    spark: SparkSession,
    data_dir: str,
    roster_id: int | None = None,
    trials: int = 100_000,
    seed: int = 42,
    out_dir: str | None = None,
    edges_path: str | None = None,
) -> DataFrame:
    """Rank one roster; writes ``ranking.csv`` (driverRef,meanPosition, best first).

    Uses the stored edge table at ``edges_path`` when given, else builds one.
    Without ``roster_id`` the lowest-numbered roster that can be ranked is used.
    Fails naming them when a member has no edge or two members have no chain.
    Out: driverId, driverRef, meanPosition.
    """
    out_dir = out_dir or new_work_dir(spark, "rank-roster")
    rosters, drivers = tables(spark, data_dir, "rosters", "drivers")
    edges = stored_edges(spark, data_dir, out_dir, edges_path)
    if roster_id is None:
        roster_id = first_rankable_roster(rosters, drivers, edges)
    members = ranking.roster_members(rosters.where(F.col("rosterId") == F.lit(int(roster_id))))
    if members.isEmpty():
        raise ValueError(f"roster {roster_id} has no members")
    means = _rank_members(spark, members, edges, trials, seed, out_dir)
    ranked = lookup.resolve_ids_to_refs(means, drivers, "driverId", "driverRef").select(
        "driverId", "driverRef", "meanPosition"
    )
    ranked = _stored(ranked, f"{out_dir}/ranking_table")
    write_ranking_csv(ranked, f"{out_dir}/ranking.csv")
    return ranked


def rank_ref_list(
    spark: SparkSession,
    data_dir: str,
    refs: tuple[str, ...] | None = None,
    trials: int = 100_000,
    seed: int = 42,
    out_dir: str | None = None,
    edges_path: str | None = None,
) -> DataFrame:
    """Rank drivers given by label; fails naming any label that matches no driver.

    Without ``refs``, the first three drivers, by driverId, of those whom chains join to the first one with an edge are ranked.
    Out: driverId, driverRef (the first given label resolving to it), meanPosition.
    """
    out_dir = out_dir or new_work_dir(spark, "rank-refs")
    (drivers,) = tables(spark, data_dir, "drivers")
    edges = stored_edges(spark, data_dir, out_dir, edges_path)
    if refs is None:
        groups = connected_components(edges)
        joined = groups.join(groups.agg(F.min("componentId").alias("componentId")), "componentId", "left_semi")
        refs = tuple(first_refs(drivers, joined, 3))
        if not refs:
            raise ValueError("no driver with teammate data has a label to rank by")
    given = spark.createDataFrame([(i, r) for i, r in enumerate(refs)], "ord int, label string")
    resolved = lookup.resolve_refs_to_ids(given, drivers, "label", "driverId")
    unknown = [r["label"] for r in resolved.where(F.col("driverId").isNull()).orderBy("ord").collect()]
    if unknown:
        raise ValueError(f"driver refs that match no driver: {unknown}")
    first_label = resolved.groupBy("driverId").agg(F.min_by("label", "ord").alias("driverRef"))
    members = resolved.select(F.lit(0).cast("bigint").alias("rosterId"), "driverId")
    members = ranking.roster_members(members)
    means = _rank_members(spark, members, edges, trials, seed, out_dir)
    ranked = means.join(first_label, "driverId").select("driverId", "driverRef", "meanPosition")
    ranked = _stored(ranked, f"{out_dir}/ranking_table")
    write_ranking_csv(ranked, f"{out_dir}/ranking.csv")
    return ranked


def write_ranking_csv_job(
    spark: SparkSession, data_dir: str, roster_id: int | None = None, trials: int = 100_000, seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank one roster, write its CSV and return the file read back in file order."""
    out_dir = out_dir or new_work_dir(spark, "ranking-csv")
    rank_roster(spark, data_dir, roster_id, trials, seed, out_dir)
    return read_ranking_csv(spark, f"{out_dir}/ranking.csv")


def read_ranking_csv(spark: SparkSession, path: str) -> DataFrame:
    """A written ranking CSV read back with its text as written, in file order."""
    return read_csv(spark, path, schema="driverRef string, meanPosition double")


def _stored_rankings(spark: SparkSession, rankings_dir: str) -> DataFrame:
    """The rankings of every finished group."""
    groups = [path for _, path in complete_children(spark, rankings_dir, "group=")]
    if not groups:
        return spark.createDataFrame([], RANKING_SCHEMA)
    return spark.read.schema(RANKING_SCHEMA).option("basePath", rankings_dir).parquet(*groups).select(
        "rosterId", "driverId", "driverRef", "meanPosition")


def rank_all_rosters(
    spark: SparkSession,
    data_dir: str,
    trials: int = 100_000,
    seed: int = 42,
    out_dir: str | None = None,
    edges_path: str | None = None,
    problems_path: str | None = None,
    group_size: int = 10_000,
) -> DataFrame:
    """Rank every roster that can be ranked; list skipped rosters in a side table.

    Rosters are ranked in groups of about ``group_size``. A group counts once all of it is written, under
    ``out_dir/rankings/group=<number>/rosterId=<id>``. After a stop, a rerun with the same ``out_dir`` ranks the
    rosters of unfinished groups and leaves finished ones as they are. ``problems_path`` names the side table of
    ``validate_rosters`` for these rosters; without it, the rosters are checked here.
    Out: rosterId, driverId, driverRef, meanPosition.
    """
    out_dir = out_dir or new_work_dir(spark, "rank-all")
    rosters, drivers = tables(spark, data_dir, "rosters", "drivers")
    edges = stored_edges(spark, data_dir, out_dir, edges_path)
    problems = (
        spark.read.parquet(problems_path) if problems_path
        else _stored(roster_problems(rosters, drivers, edges), f"{out_dir}/roster_problems")
    )
    skipped = _stored(problems.where(F.col("problem").isin(*BLOCKING)), f"{out_dir}/skipped_rosters")
    rankings_dir = f"{out_dir}/rankings"
    finished = _stored_rankings(spark, rankings_dir).select("rosterId").union(skipped.select("rosterId")).distinct()
    todo = ranking.roster_members(rosters.join(finished, "rosterId", "left_anti"))
    groups = -(-todo.count() // group_size)
    if groups:
        swaps = roster_tables(todo, edges, new_work_dir(spark, "rank-groups"))
        done = [number for number, _ in complete_children(spark, rankings_dir, "group=")]
        for group in range(groups):
            members = swaps.where(F.pmod(F.xxhash64("rosterId"), F.lit(groups)) == group)
            means = ranking.mean_positions(members, trials, seed)
            ranked = lookup.resolve_ids_to_refs(means, drivers, "driverId", "driverRef")
            (
                ranked.select("rosterId", "driverId", "driverRef", "meanPosition")
                .write.mode("overwrite")
                .option("compression", "zstd")
                .partitionBy("rosterId")
                .parquet(f"{rankings_dir}/group={max(done, default=-1) + 1 + group}")
            )
    return _stored_rankings(spark, rankings_dir)
