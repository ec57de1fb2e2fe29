"""Chains of teammates between two drivers, and the comparison they give.

For a source s, a target t != s, d the fewest hops from s to t and k extra hops
allowed (k >= 0), the chains used are: remove the outgoing edges of t and of
every driver with an edge into t except s; take every shortest path, in what
remains, from s to each driver u with an edge u -> t (the empty path when
u = s); append t; keep those of at most d + k hops.

That is a breadth-first search per (s, t) in which a driver next to t completes
its paths and stops, every other driver expands only to drivers not reached at
an earlier level, and several paths reaching one driver at one level all count.

A chain's delta is the sum of deltaPerLap along its edges and its weight is its
weakest link, the smallest laps among its edges. The comparison is
Σ(delta x weight) / Σ weight over the chains; negative means s is faster.

Path counts can grow exponentially with length, and the comparison does not need
the paths: every chain through one driver at one level with one weakest link so
far shares all its future. ``compare_pairs`` therefore carries, per
(s, t, driver, weakest link), only the number of chains and the sum of their
deltas, which makes the result exact with state bounded by drivers x distinct
lap counts. ``chain_paths`` keeps the paths themselves, for listing and scoring.

A chain containing an edge whose deltaPerLap is NULL has no delta; it is left
out of both sums.

A search from both ends comes first. It gives d, and for each pair the edges that lie on
some way of at most d + k hops; chains are built from these alone, so their number depends on
the pair's surroundings and not on the size of the graph.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.graph import joins_ends, meet_in_the_middle
from pitwall.workspace import materialize, new_work_dir

PAIR = ["source", "target"]


def _prepare_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct (source, target) with s != t, as BIGINT, and the largest extra hops asked for."""
    return (
        pairs.where(F.col("source") != F.col("target"))
        .groupBy(*[F.col(c).cast("bigint").alias(c) for c in PAIR])
        .agg(F.max(F.greatest(F.col("extraHops"), F.lit(0))).cast("int").alias("kmax"))
    )


def _passages(todo: DataFrame, edges: DataFrame, work: str, direct: bool = True, stop_beside: bool = True) -> DataFrame:
    """The edges that a path of each pair may use: source, target, limit, d, node, next, laps, deltaPerLap, last.

    d is the pair's fewest hops and limit the most that are allowed. A path may take the edge only while it then has at
    most ``last`` hops; later it could not reach the target in time. With ``stop_beside`` the paths are chains: a driver
    beside the target has no edge but the one to it, unless it is the source. Each edge is looked up from its end with fewer
    edges, so a driver with very many teammates adds only those that lie on the way.
    """
    state, nodes = meet_in_the_middle(todo, edges, work, direct, stop_beside)
    limit = F.col("hops") + F.col("kmax")
    # what the target's end has not seen is further from it than ``behind``, and out of reach if that end has seen everything
    far = F.when(F.col("behind").isNull(), F.lit(-1)).otherwise(limit - F.col("behind") - 1)
    last = F.coalesce(limit - F.col("b"), far)
    beside = F.col("b").eqNullSafe(1)
    if stop_beside:
        beside = F.when(F.col("f").isNull(), beside).otherwise(F.col("beside"))
        last = F.when(F.col("f").isNull() | (F.col("node") == F.col("target")), last).when(F.col("node") == F.col("source"), 0).otherwise(
            limit - F.when(beside, 1).otherwise(2))
    unseen = F.when(F.col("node") == F.col("target"), 1).when(F.col("ahead").isNull(), limit + 1).otherwise(F.col("ahead") + 1)
    rooms = materialize(
        nodes.join(state.where("hops IS NOT NULL").hint("merge"), PAIR).select(
            *PAIR, "node", F.col("hops").alias("d"), limit.alias("limit"), F.coalesce("f", unseen).alias("first"), last.alias("last"),
            (F.lit(stop_beside) & beside & (F.col("node") != F.col("source"))).alias("stops")).where("first <= last"),
        work, "rooms")
    edges = edges.select(F.col("driverId").cast("bigint"), F.col("rivalId").cast("bigint"), "laps", "deltaPerLap")
    degree = edges.groupBy("driverId").agg(F.count("*").alias("degree"))
    both = edges.join(degree.hint("merge"), "driverId").join(
        degree.select(F.col("driverId").alias("rivalId"), F.col("degree").alias("rival_degree")).hint("merge"), "rivalId", "left")
    out = F.col("degree") <= F.coalesce("rival_degree", F.lit(0))
    light = both.select(
        F.when(out, F.col("driverId")).otherwise(F.col("rivalId")).alias("node"), F.when(out, F.col("rivalId")).otherwise(F.col("driverId")).alias("other"),
        out.alias("out"), "laps", "deltaPerLap")
    others = rooms.select(
        *PAIR, F.col("node").alias("other"), F.col("first").alias("other_first"), F.col("last").alias("other_last"), F.col("stops").alias("other_stops"))
    pick = lambda a, b: F.when(F.col("out"), F.col(a)).otherwise(F.col(b))
    return materialize(
        rooms.join(light.hint("merge"), "node").join(others.hint("merge"), [*PAIR, "other"]).select(
            *PAIR, "limit", "d", pick("node", "other").alias("node"), pick("other", "node").alias("next"), "laps", "deltaPerLap",
            pick("first", "other_first").alias("first"), pick("other_last", "last").alias("last"), pick("stops", "other_stops").alias("stops"))
        .where(F.expr("first + 1 <= last AND node != target AND next != source AND (next = target OR NOT stops)") & (F.lit(direct) | ~joins_ends()))
        .drop("first", "stops"),
        work, "passages")


def _search(pairs: DataFrame, edges: DataFrame, keep_paths: bool, direct: bool = True) -> DataFrame:
    """Run the level-by-level chain search; returns completed chains.

    With ``keep_paths`` each row is one chain: source, target, hops, d, path,
    weight, delta (NULL when an edge delta is NULL). Otherwise rows aggregate
    chains: source, target, hops, d, weight, chains, valid (chains with a
    delta) and dsum (the sum of their deltas). d is the pair's fewest hops, and
    every row has hops <= d + kmax.

    Each level is one written table holding both the chains completed at that
    level and the next frontier; the drivers already reached are the
    earlier frontiers.
    """
    spark = pairs.sparkSession
    work = new_work_dir(spark, "chains")
    todo = materialize(_prepare_pairs(pairs), work, "pairs")
    passages = _passages(todo, edges, work, direct)

    start = todo.select(*PAIR, F.col("source").alias("node"), F.lit(None).cast("bigint").alias("weight"))
    if keep_paths:
        state = [F.array().cast("array<bigint>").alias("path"), F.lit(0.0).alias("dsum")]
    else:
        state = [
            F.lit(1).cast("bigint").alias("chains"),
            F.lit(1).cast("bigint").alias("valid"),
            F.lit(0.0).alias("dsum"),
        ]
    none = [F.lit(None).cast("int").alias("hops"), F.lit(None).cast("int").alias("d")]
    first = materialize(start.select(*PAIR, "node", "weight", *state, *none), work, "level-0")
    written = lambda levels: spark.read.schema(first.schema).parquet(*[f"{work}/level-{i}" for i in levels])

    for level in count(1):
        frontier = written([level - 1]).where("hops IS NULL").drop("hops", "d")
        stepped = frontier.join(passages.hint("merge"), [*PAIR, "node"]).where(F.col("last") >= level)
        weight = F.least(F.col("weight"), F.col("laps")).alias("weight")
        ends = F.col("next") == F.col("target")
        key = [*PAIR, F.col("next").alias("node"), weight]
        done = [F.when(ends, F.lit(level)).alias("hops"), F.when(ends, F.col("d")).alias("d")]
        if keep_paths:
            stepped = stepped.select(
                *key, F.array_append("path", F.col("next")).alias("path"), (F.col("dsum") + F.col("deltaPerLap")).alias("dsum"), *done)
        else:
            has = F.col("deltaPerLap").isNotNull()
            stepped = stepped.select(
                *key, "chains", F.when(has, F.col("valid")).otherwise(F.lit(0)).cast("bigint").alias("valid"),
                F.when(has, F.col("dsum") + F.col("valid") * F.col("deltaPerLap")).otherwise(F.lit(0.0)).alias("dsum"), *done,
            ).groupBy(*PAIR, "node", "weight", "hops", "d").agg(
                F.sum("chains").alias("chains"), F.sum("valid").alias("valid"), F.sum("dsum").alias("dsum"))
        seen = written(range(level)).where("hops IS NULL").select(*PAIR, "node")
        stepped = stepped.join(seen.hint("merge"), [*PAIR, "node"], "left_anti").select(*first.columns)
        if materialize(stepped, work, f"level-{level}").where("hops IS NULL").isEmpty():
            break

    out = written(range(level + 1)).where("hops IS NOT NULL").drop("node")
    return out.withColumnRenamed("dsum", "delta") if keep_paths else out


def chain_paths(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Every chain used for each requested pair.

    pairs: source, target, extraHops. Out: source, target, extraHops, path
    (drivers after the source, ending with the target), hops, delta, weight.
    Pairs with source = target, or without a chain, give no rows.
    """
    found = _search(pairs, edges, keep_paths=True)
    asked = pairs.where(F.col("source") != F.col("target")).select(
        *PAIR, "extraHops", F.greatest(F.col("extraHops"), F.lit(0)).alias("_k")
    ).distinct()
    return (
        found.join(asked.hint("merge"), PAIR)
        .where(F.col("hops") <= F.col("d") + F.col("_k"))
        .select(*PAIR, "extraHops", "path", F.col("hops").cast("int"), "delta", F.col("weight").cast("bigint"))
    )


def compare_pairs(pairs: DataFrame, edges: DataFrame, direct: bool = True) -> DataFrame:
    """The chained comparison for each requested (source, target, extraHops).

    extraHops must be non-NULL; a negative value acts as 0. Out: source,
    target, extraHops, hops (the fewest hops, NULL without a chain) and delta.
    delta is 0 for source = target, NULL when no chain exists. The endpoints are
    expected to have edges; callers check that and report it. Unless ``direct``, each pair is compared as if
    the edges between its own two drivers did not exist.
    """
    asked = pairs.select(*PAIR, F.col("extraHops").cast("int")).distinct()
    sums = _search(asked, edges, keep_paths=False, direct=direct)
    keyed = asked.select(*PAIR, "extraHops", F.greatest(F.col("extraHops"), F.lit(0)).alias("_k"))
    per_pair = (
        sums.join(keyed.hint("merge"), PAIR)
        .where(F.col("hops") <= F.col("d") + F.col("_k"))
        .groupBy(*PAIR, "extraHops")
        .agg(
            F.min("d").alias("hops"),
            F.sum(F.col("dsum") * F.col("weight")).alias("_num"),
            F.sum(F.col("valid") * F.col("weight")).alias("_den"),
        )
    )
    return keyed.join(per_pair.hint("merge"), [*PAIR, "extraHops"], "left").select(
        *PAIR,
        "extraHops",
        F.when(F.col("source") == F.col("target"), F.lit(0)).otherwise(F.col("hops")).cast("int").alias("hops"),
        F.when(F.col("source") == F.col("target"), F.lit(0.0))
        .otherwise(F.try_divide(F.col("_num"), F.col("_den").cast("double")))
        .alias("delta"),
    )


def simple_paths(pairs: DataFrame, edges: DataFrame, extra_hops: int = 1) -> DataFrame:
    """Every simple path from source to target of at most d + ``extra_hops`` hops.

    pairs: source, target (s != t). A path visits no driver twice, s and t
    included. It only takes edges from which it can still reach t within the
    bound, found by the search from both ends. Out: source, target, path, hops.
    """
    spark = pairs.sparkSession
    work = new_work_dir(spark, "simple-paths")
    todo = materialize(_prepare_pairs(pairs.withColumn("extraHops", F.lit(int(extra_hops)))), work, "pairs")
    passages = _passages(todo, edges, work, stop_beside=False).select(*PAIR, "node", "next", "last")
    start = todo.select(*PAIR, F.col("source").alias("node"), F.array().cast("array<bigint>").alias("path"))
    rows = materialize(start, work, "level-0")
    for level in count(1):
        step = (
            rows.where("node != target").join(passages.hint("merge"), [*PAIR, "node"])
            .where((F.col("last") >= level) & ~F.array_contains("path", F.col("next")))
            .select(*PAIR, F.col("next").alias("node"), F.array_append("path", F.col("next")).alias("path"))
        )
        rows = materialize(step, work, f"level-{level}")
        if rows.isEmpty():
            break
    found = spark.read.schema(rows.schema).parquet(*[f"{work}/level-{i}" for i in range(level + 1)])
    return found.where("node = target").select(*PAIR, "path", F.size("path").alias("hops"))
