"""Jobs that compare drivers through chains of teammates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import effective_extra_hops, round4
from pitwall.operators import chains, graph, lookup, ranking
from pitwall.plans.common import stored_edges, tables
from pitwall.sources.sinks import write_parquet_zstd
from pitwall.workspace import new_work_dir


def _has_edge(edges: DataFrame, col: str, flag: str) -> DataFrame:
    return edges.select(F.col("driverId").alias(col)).distinct().withColumn(flag, F.lit(True))


def resolved_requests(requests: DataFrame, drivers: DataFrame) -> DataFrame:
    """Requests with fromId and toId resolved from their refs (NULL when unknown)."""
    r = lookup.resolve_refs_to_ids(requests, drivers, "fromRef", "fromId")
    return lookup.resolve_refs_to_ids(r, drivers, "toRef", "toId")


def first_refs(drivers: DataFrame, edges: DataFrame, count: int) -> list[str]:
    """Labels of the first ``count`` drivers, by driverId, who have an edge and whom their own label finds."""
    named = drivers.where("driverRef IS NOT NULL").groupBy("driverRef").agg(F.min("driverId").alias("driverId"))
    found = named.join(edges.select("driverId").distinct(), "driverId", "left_semi").orderBy("driverId", "driverRef")
    return [row["driverRef"] for row in found.limit(count).collect()]


def answer_requests(requests: DataFrame, drivers: DataFrame, edges: DataFrame) -> DataFrame:
    """Answer comparison requests: requestId, fromId, toId, extraHops, status, delta.

    status is 'unknown_ref' when a ref does not resolve, else 'no_teammate_data'
    when an endpoint has no edge, else 'disconnected' without a chain, else 'ok'
    (with a NULL delta when every chain crosses an edge without a timed gap).
    Each distinct question is searched once, however often it is asked.
    """
    asked = resolved_requests(requests, drivers).select(
        "requestId", "fromId", "toId", effective_extra_hops("extraHops").alias("extraHops")
    )
    asked = asked.join(_has_edge(edges, "fromId", "_from_ok"), "fromId", "left").join(
        _has_edge(edges, "toId", "_to_ok"), "toId", "left"
    )
    comparable = asked.where(F.col("_from_ok") & F.col("_to_ok"))
    questions = comparable.select(
        F.col("fromId").alias("source"), F.col("toId").alias("target"), "extraHops"
    ).distinct()
    answers = chains.compare_pairs(questions, edges).select(
        F.col("source").alias("fromId"), F.col("target").alias("toId"), "extraHops", "hops", "delta"
    )
    status = (
        F.when(F.col("fromId").isNull() | F.col("toId").isNull(), F.lit("unknown_ref"))
        .when(F.col("_from_ok").isNull() | F.col("_to_ok").isNull(), F.lit("no_teammate_data"))
        .when(F.col("hops").isNull(), F.lit("disconnected"))
        .otherwise(F.lit("ok"))
    )
    return (
        asked.join(answers, ["fromId", "toId", "extraHops"], "left")
        .select("requestId", "fromId", "toId", "extraHops", status.alias("status"), "delta")
        .select(
            "requestId", "fromId", "toId", "extraHops", "status",
            F.when(F.col("status") == "ok", F.col("delta")).alias("delta"),
        )
    )


def answer_comparison_requests(spark: SparkSession, data_dir: str, edges_path: str | None = None) -> DataFrame:
    """Answer every logged comparison request with a status and the chained delta."""
    requests, drivers = tables(spark, data_dir, "comparison_requests", "drivers")
    return answer_requests(requests, drivers, stored_edges(spark, data_dir, edges_path=edges_path))


def compare_drivers_by_ref(
    spark: SparkSession,
    data_dir: str,
    from_ref: str | None = None,
    to_ref: str | None = None,
    extra_hops: int = 1,
    edges_path: str | None = None,
) -> DataFrame:
    """How much faster per lap ``from_ref`` is than ``to_ref``, through chains of teammates.

    Raises ValueError naming the ref when a ref resolves to no driver or its
    driver has no edge. One row: fromRef, toRef, delta (NULL without a chain).
    A label that is not given is that of the first driver, by driverId, who has an edge and is not named yet.
    """
    (drivers,) = tables(spark, data_dir, "drivers")
    edges = stored_edges(spark, data_dir, edges_path=edges_path)
    if from_ref is None or to_ref is None:
        free = [ref for ref in first_refs(drivers, edges, 3) if ref not in (from_ref, to_ref)]
        if len(free) < (from_ref is None) + (to_ref is None):
            raise ValueError("fewer than two drivers with teammate data have a label to compare by")
        from_ref = free.pop(0) if from_ref is None else from_ref
        to_ref = free.pop(0) if to_ref is None else to_ref
    question = spark.createDataFrame([(from_ref, to_ref)], "fromRef string, toRef string")
    resolved = resolved_requests(question, drivers).first()
    for ref, found in ((from_ref, resolved["fromId"]), (to_ref, resolved["toId"])):
        if found is None:
            raise ValueError(f"driver ref {ref!r} matches no driver")
        if edges.where(F.col("driverId") == F.lit(found)).isEmpty():
            raise ValueError(f"driver ref {ref!r} (driverId {found}) has no teammate data")
    pair = spark.createDataFrame(
        [(resolved["fromId"], resolved["toId"], max(int(extra_hops), 0))],
        "source bigint, target bigint, extraHops int",
    )
    delta = chains.compare_pairs(pair, edges).select("delta")
    return delta.select(F.lit(from_ref).alias("fromRef"), F.lit(to_ref).alias("toRef"), "delta")


def direct_teammate_delta(spark: SparkSession, data_dir: str, edges_path: str | None = None) -> DataFrame:
    """Per request, the direct edge between the two resolved drivers, if any."""
    requests, drivers = tables(spark, data_dir, "comparison_requests", "drivers")
    edges = stored_edges(spark, data_dir, edges_path=edges_path)
    r = resolved_requests(requests, drivers).select(
        "requestId", F.col("fromId").alias("driverId"), F.col("toId").alias("rivalId")
    )
    return r.join(edges, ["driverId", "rivalId"], "left").select(
        "requestId", "driverId", "rivalId", "laps", "deltaPerLap"
    )


def compare_driver_pairs(spark: SparkSession, data_dir: str, edges_path: str | None = None) -> DataFrame:
    """The chained comparison for each distinct (source, target, extraHops) of the requests."""
    requests, drivers = tables(spark, data_dir, "comparison_requests", "drivers")
    edges = stored_edges(spark, data_dir, edges_path=edges_path)
    asked = (
        resolved_requests(requests, drivers)
        .select(
            F.col("fromId").alias("source"), F.col("toId").alias("target"),
            effective_extra_hops("extraHops").alias("extraHops"),
        )
        .join(_has_edge(edges, "source", "_s"), "source")
        .join(_has_edge(edges, "target", "_t"), "target")
        .select("source", "target", "extraHops")
        .distinct()
    )
    return chains.compare_pairs(asked, edges).select("source", "target", "extraHops", "delta")


def compare_ref_pairs(spark: SparkSession, data_dir: str, extra_hops: int = 1, edges_path: str | None = None) -> DataFrame:
    """The comparison for each distinct (fromRef, toRef) of the requests, labels as typed."""
    requests, drivers = tables(spark, data_dir, "comparison_requests", "drivers")
    edges = stored_edges(spark, data_dir, edges_path=edges_path)
    labels = resolved_requests(requests.select("fromRef", "toRef").distinct(), drivers)
    usable = (
        labels.join(_has_edge(edges, "fromId", "_s"), "fromId")
        .join(_has_edge(edges, "toId", "_t"), "toId")
        .select(F.col("fromId").alias("source"), F.col("toId").alias("target"))
        .distinct()
        .withColumn("extraHops", F.lit(max(int(extra_hops), 0)))
    )
    answers = chains.compare_pairs(usable, edges).select(
        F.col("source").alias("fromId"), F.col("target").alias("toId"), "delta"
    )
    return labels.join(answers, ["fromId", "toId"], "left").select("fromRef", "toRef", "delta")


def compare_one_to_all(
    spark: SparkSession, data_dir: str, driver_id: int = 1, extra_hops: int = 1, edges_path: str | None = None
) -> DataFrame:
    """Compare one driver with every other driver that has an edge: target, delta."""
    edges = stored_edges(spark, data_dir, edges_path=edges_path)
    if edges.where(F.col("driverId") == F.lit(int(driver_id))).isEmpty():
        raise ValueError(f"driverId {driver_id} has no teammate data")
    targets = (
        edges.select(F.col("driverId").alias("target"))
        .distinct()
        .where(F.col("target") != F.lit(int(driver_id)))
        .select(F.lit(int(driver_id)).cast("bigint").alias("source"), "target", F.lit(int(extra_hops)).alias("extraHops"))
    )
    return chains.compare_pairs(targets, edges).select("target", "delta")


def teammate_components(spark: SparkSession, data_dir: str, edges_path: str | None = None) -> DataFrame:
    """Drivers grouped by chains of teammates: driverId, componentId, size."""
    return graph.connected_components(stored_edges(spark, data_dir, edges_path=edges_path))


def teammate_hop_distance(spark: SparkSession, data_dir: str, edges_path: str | None = None) -> DataFrame:
    """Fewest teammate links for each distinct requested pair of different drivers with edges."""
    requests, drivers = tables(spark, data_dir, "comparison_requests", "drivers")
    edges = stored_edges(spark, data_dir, edges_path=edges_path)
    pairs = (
        resolved_requests(requests, drivers)
        .select("fromId", "toId")
        .where(F.col("fromId") != F.col("toId"))
        .join(_has_edge(edges, "fromId", "_s"), "fromId")
        .join(_has_edge(edges, "toId", "_t"), "toId")
        .select("fromId", "toId")
        .distinct()
    )
    return graph.pair_hops(pairs.toDF("source", "target"), edges).toDF("fromId", "toId", "hops")


def distances_from_driver(spark: SparkSession, data_dir: str, driver_id: int = 1, edges_path: str | None = None) -> DataFrame:
    """Teammate-link distance from one driver to every driver it reaches: driverId, hops."""
    edges = stored_edges(spark, data_dir, edges_path=edges_path)
    if edges.where(F.col("driverId") == F.lit(int(driver_id))).isEmpty():
        raise ValueError(f"driverId {driver_id} has no teammate data")
    source = spark.range(1).select(F.lit(int(driver_id)).cast("bigint").alias("source"))
    return graph.hop_distances(source, edges).select(F.col("node").alias("driverId"), "hops")


def _roster_pairs_with_edges(rosters: DataFrame, edges: DataFrame) -> DataFrame:
    members = rosters.select("rosterId", "driverId").distinct().join(_has_edge(edges, "driverId", "_e"), "driverId")
    a = members.select("rosterId", F.col("driverId").alias("source"))
    b = members.select("rosterId", F.col("driverId").alias("target"))
    return a.join(b, "rosterId").where(F.col("source") != F.col("target"))


def teammate_paths(spark: SparkSession, data_dir: str, extra_hops: int = 1, edges_path: str | None = None) -> DataFrame:
    """The chains the comparison uses between roster members: source, target, path, hops."""
    (rosters,) = tables(spark, data_dir, "rosters")
    edges = stored_edges(spark, data_dir, edges_path=edges_path)
    pairs = _roster_pairs_with_edges(rosters, edges).select("source", "target").distinct()
    asked = pairs.withColumn("extraHops", F.lit(int(extra_hops)))
    return chains.chain_paths(asked, edges).select("source", "target", "path", "hops")


def path_scores(spark: SparkSession, data_dir: str, extra_hops: int = 1, edges_path: str | None = None) -> DataFrame:
    """Each chain between roster members with its summed delta and weakest link."""
    (rosters,) = tables(spark, data_dir, "rosters")
    edges = stored_edges(spark, data_dir, edges_path=edges_path)
    pairs = _roster_pairs_with_edges(rosters, edges).select("source", "target").distinct()
    asked = pairs.withColumn("extraHops", F.lit(int(extra_hops)))
    return chains.chain_paths(asked, edges).select("source", "target", "path", "hops", "delta", "weight")


def simple_paths_within_bound(spark: SparkSession, data_dir: str, extra_hops: int = 1, edges_path: str | None = None) -> DataFrame:
    """Every simple chain between roster members of at most one hop beyond the shortest."""
    (rosters,) = tables(spark, data_dir, "rosters")
    edges = stored_edges(spark, data_dir, edges_path=edges_path)
    pairs = _roster_pairs_with_edges(rosters, edges).select("source", "target").distinct()
    return chains.simple_paths(pairs, edges, extra_hops)


def pair_distance_histogram(spark: SparkSession, data_dir: str, edges_path: str | None = None) -> DataFrame:
    """Per roster, how many ordered member pairs lie 1, 2, 3, ... links apart (NULL: no path)."""
    (rosters,) = tables(spark, data_dir, "rosters")
    edges = stored_edges(spark, data_dir, edges_path=edges_path)
    pairs = _roster_pairs_with_edges(rosters, edges)
    return (
        pairs.join(graph.pair_hops(pairs, edges), ["source", "target"])
        .groupBy("rosterId", "hops")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def roster_matrix(spark: SparkSession, data_dir: str, edges_path: str | None = None) -> DataFrame:
    """All ordered pairs of distinct members in each roster with their comparison."""
    (rosters,) = tables(spark, data_dir, "rosters")
    edges = stored_edges(spark, data_dir, edges_path=edges_path)
    return ranking.comparison_matrix(ranking.roster_members(rosters), edges)


def roster_comparison_matrix(spark: SparkSession, data_dir: str, edges_path: str | None = None) -> DataFrame:
    """rosterId, source, target, delta for every ordered member pair, both directions."""
    return roster_matrix(spark, data_dir, edges_path)


def roster_direct_edges(spark: SparkSession, data_dir: str, edges_path: str | None = None) -> DataFrame:
    """Edges whose two drivers are members of the same roster."""
    (rosters,) = tables(spark, data_dir, "rosters")
    edges = stored_edges(spark, data_dir, edges_path=edges_path)
    members = rosters.select("rosterId", "driverId").distinct()
    return (
        edges.join(members, "driverId")
        .join(members.withColumnRenamed("driverId", "rivalId"), ["rosterId", "rivalId"])
        .select("rosterId", "driverId", "rivalId", "laps", "deltaPerLap")
    )


def asymmetric_comparisons(spark: SparkSession, data_dir: str, edges_path: str | None = None) -> DataFrame:
    """Roster pairs whose two comparison directions, rounded, are not opposites."""
    m = roster_matrix(spark, data_dir, edges_path).select("rosterId", "source", "target", round4("delta").alias("c"))
    ab = m.select("rosterId", F.col("source").alias("driverA"), F.col("target").alias("driverB"), F.col("c").alias("deltaAB"))
    ba = m.select("rosterId", F.col("target").alias("driverA"), F.col("source").alias("driverB"), F.col("c").alias("deltaBA"))
    return (
        ab.join(ba, ["rosterId", "driverA", "driverB"])
        .where(
            (F.col("driverA") < F.col("driverB"))
            & F.col("deltaAB").isNotNull()
            & F.col("deltaBA").isNotNull()
            & (F.col("deltaAB") != -F.col("deltaBA"))
        )
        .select(
            "rosterId", "driverA", "driverB", "deltaAB", "deltaBA",
            (((F.col("deltaAB") > 0) & (F.col("deltaBA") > 0)) | ((F.col("deltaAB") < 0) & (F.col("deltaBA") < 0))).alias(
                "sameSign"
            ),
        )
    )


def comparison_cycles(spark: SparkSession, data_dir: str, edges_path: str | None = None) -> DataFrame:
    """Three-driver cycles A beats B, B beats C, C beats A inside each roster."""
    m = roster_matrix(spark, data_dir, edges_path).where(round4("delta") < 0).select("rosterId", "source", "target").checkpoint()
    ab = m.select("rosterId", F.col("source").alias("driverA"), F.col("target").alias("driverB"))
    bc = m.select("rosterId", F.col("source").alias("driverB"), F.col("target").alias("driverC"))
    ca = m.select("rosterId", F.col("source").alias("driverC"), F.col("target").alias("driverA"))
    return (
        ab.join(bc, ["rosterId", "driverB"])
        .join(ca, ["rosterId", "driverC", "driverA"])
        .where((F.col("driverA") < F.col("driverB")) & (F.col("driverA") < F.col("driverC")))
        .select("rosterId", "driverA", "driverB", "driverC")
    )


def roster_problems(rosters: DataFrame, drivers: DataFrame, edges: DataFrame) -> DataFrame:
    """Problems that stop or mark a roster: rosterId, driverId, otherId, problem.

    'listed_twice', 'unknown_driver', 'no_teammate_data', and 'disconnected' for
    members (driverId < otherId) with edges in different teammate components.
    """
    listed = rosters.groupBy("rosterId", "driverId").agg(F.count(F.lit(1)).alias("_rows"))
    twice = listed.where(F.col("_rows") > 1).select(
        "rosterId", "driverId", F.lit(None).cast("bigint").alias("otherId"), F.lit("listed_twice").alias("problem")
    )
    members = listed.select("rosterId", "driverId")
    unknown = members.join(drivers.select("driverId").distinct(), "driverId", "left_anti").select(
        "rosterId", "driverId", F.lit(None).cast("bigint").alias("otherId"), F.lit("unknown_driver").alias("problem")
    )
    with_edge = edges.select("driverId").distinct()
    no_data = members.join(with_edge, "driverId", "left_anti").select(
        "rosterId", "driverId", F.lit(None).cast("bigint").alias("otherId"), F.lit("no_teammate_data").alias("problem")
    )
    comps = graph.connected_components(edges).select("driverId", "componentId")
    placed = members.join(comps, "driverId")
    a = placed.select("rosterId", "driverId", F.col("componentId").alias("_ca"))
    b = placed.select("rosterId", F.col("driverId").alias("otherId"), F.col("componentId").alias("_cb"))
    apart = (
        a.join(b, "rosterId")
        .where((F.col("driverId") < F.col("otherId")) & (F.col("_ca") != F.col("_cb")))
        .select("rosterId", "driverId", "otherId", F.lit("disconnected").alias("problem"))
    )
    return twice.unionByName(unknown).unionByName(no_data).unionByName(apart)


def validate_rosters(spark: SparkSession, data_dir: str, out_dir: str | None = None, edges_path: str | None = None) -> DataFrame:
    """Roster problems, written to a side table and read back."""
    out_dir = out_dir or new_work_dir(spark, "roster-problems")
    rosters, drivers = tables(spark, data_dir, "rosters", "drivers")
    path = f"{out_dir}/roster_problems"
    write_parquet_zstd(roster_problems(rosters, drivers, stored_edges(spark, data_dir, edges_path=edges_path)), path)
    return spark.read.parquet(path)
