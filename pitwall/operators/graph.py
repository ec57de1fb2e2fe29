"""Reachability over the teammate edge table: hop distances and components.

Searches run level by level as joins between a frontier and the edges. Each level is
a written table, so the plan does not grow with the number of levels and a lost
executor recomputes one level, not the whole search. The Python loop only
counts levels; all rows stay on the executors.

Some drivers have a large share of all teammates. Where single pairs are asked for, the search
starts from both ends. An end with many edges to follow waits while the other one moves on. The two
then meet at such a driver, whose edges are never followed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators import components
from pitwall.workspace import materialize, new_work_dir


def _adjacency(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("driverId").alias("node"), F.col("rivalId").alias("next"))


def hop_distances(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Fewest edges from each source to every node it reaches.

    sources: one column ``source``. Out: source, node, hops (>= 1); the source
    itself and unreachable nodes are not listed. A breadth-first search from all
    sources at once, one written table per level; it stops when no source
    reaches a new node.
    """
    spark = sources.sparkSession
    work = new_work_dir(spark, "hops")
    adj = _adjacency(edges)
    frontier = materialize(sources.select("source", F.col("source").alias("node")).distinct(), work, "level-0")
    levels = [frontier.withColumn("hops", F.lit(0))]
    for level in count(1):
        seen = levels[0].select("source", "node")
        for more in levels[1:]:
            seen = seen.unionByName(more.select("source", "node"))
        step = (
            frontier.join(adj, "node")
            .select("source", F.col("next").alias("node"))
            .distinct()
            .join(seen, ["source", "node"], "left_anti")
        )
        step = materialize(step, work, f"level-{level}")
        if step.isEmpty():
            break
        levels.append(step.withColumn("hops", F.lit(level)))
        frontier = step
    result = levels[1] if len(levels) > 1 else levels[0].limit(0)
    for more in levels[2:]:
        result = result.unionByName(more)
    return result.select("source", "node", F.col("hops").cast("int"))


def joins_ends() -> Column:
    """Whether the edge from ``node`` to ``next`` joins the ends of its pair directly."""
    return F.expr("(node = source AND next = target) OR (node = target AND next = source)")


#: An end of a pair with at most so many edges to follow moves on even if the other end has fewer.
FEW_EDGES = 64


def meet_in_the_middle(
    pairs: DataFrame, edges: DataFrame, work: str, direct: bool = True, stop_beside: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Search for each pair from both of its ends until they meet; unless ``direct``, without the edges that join the two.

    pairs: source, target (different drivers), kmax (hops allowed beyond the fewest). Returns two tables:
    per pair whose ends chains of edges join, source, target, kmax, hops (the fewest; NULL without a path) and the last complete level of
    each end, ``ahead`` and ``behind`` (NULL where that end has seen all it can reach); and per pair and driver reached,
    source, target, node, hops from the source (``f``) and hops to the target (``b``), NULL where not seen, and ``beside``.
    Every driver of a path within hops + kmax has been reached from one end at least.

    With ``stop_beside``, only paths count that go on to the target as soon as they come to a driver beside it, and that
    reach every other driver in the fewest hops possible. The source's end then follows no driver beside the target, and the
    target's end none that the source has reached, so ``b`` is exact only for drivers without ``f``. ``beside``
    tells whether a driver with ``f`` has an edge to the target.
    """
    pair = ["source", "target", "kmax"]
    spark = pairs.sparkSession
    edges = edges.select(F.col("driverId").cast("bigint"), F.col("rivalId").cast("bigint"))  # tables read from CSV may hold INT
    both = edges.select(F.lit(0).alias("side"), F.col("driverId").alias("node"), F.col("rivalId").alias("next")).union(
        edges.select(F.lit(1), "rivalId", "driverId"))
    degrees = both.groupBy("side", F.col("node").alias("next")).agg(F.count("*").alias("degree"))
    # The tables grow with the input and are joined once a level, so none of them is sent whole to every executor.
    steps = materialize(both.join(degrees.hint("merge"), ["side", "next"], "left").fillna(0, ["degree"]), work, "steps")
    beside = edges.select(F.lit(0).alias("side"), F.col("driverId").alias("node"), F.col("rivalId").alias("target"), F.lit(True).alias("beside"))
    # Without a path, an end would go on until it has seen all that it can reach, level by level.
    groups = materialize(components.connected_components(edges, "driverId", "rivalId"), work, "groups")
    joined = pairs.join(groups.toDF("source", "group").hint("merge"), "source").join(groups.toDF("target", "group").hint("merge"), ["target", "group"])
    ends = joined.select(*pair, F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("source").alias("next")), F.struct(F.lit(1).alias("side"), F.col("target").alias("next"))
    )).alias("end")).select(*pair, "end.*")
    start = ends.join(degrees.hint("merge"), ["side", "next"], "left").select(
        *pair, "side", F.col("next").cast("bigint").alias("node"), F.lit(0).alias("hops"), F.coalesce("degree", F.lit(0)).alias("degree"), F.lit(False).alias("beside"), F.lit(True).alias("open"))
    schema = materialize(start, work, "ends-0").schema
    of = lambda side, column: F.when(F.col("side") == side, F.col(column))
    end = lambda side, column: F.max(F.when(F.col("side") == side, F.struct("hops", "todo")))[column]
    known = F.col("f").isNotNull() & F.lit(stop_beside)

    def summed_up(reached: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The drivers reached for each pair, the same for each end, and how far each pair has come."""
        nodes = reached.where("node IS NOT NULL").groupBy(*pair, "node").agg(
            F.min(of(0, "hops")).alias("f"), F.min(of(1, "hops")).alias("b"), F.max(of(0, "beside")).alias("beside"),
            F.max(of(0, "degree")).alias("out"), F.max(of(1, "degree")).alias("in"))
        sides = nodes.select(*pair, "node", F.least(F.expr("f + b"), F.expr("IF(beside, f + 1, NULL)")).alias("met"), F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.col("f").alias("hops"), F.col("out").alias("degree")),
            F.struct(F.lit(1).alias("side"), F.col("b").alias("hops"), F.when(known, 0).otherwise(F.col("in")).alias("degree")),
        )).alias("end")).select(*pair, "node", "met", "end.*").where("hops IS NOT NULL")
        moved = reached.where("node IS NULL").select(*pair, "node", F.lit(None).cast("int").alias("met"), "side", "hops", "degree")
        state = (
            sides.union(moved).groupBy(*pair, "side", "hops").agg(F.sum("degree").alias("todo"), F.min("met").alias("met"))
            .groupBy(*pair).agg(end(0, "hops").alias("ahead"), end(0, "todo").alias("todo_ahead"),
                                end(1, "hops").alias("behind"), end(1, "todo").alias("todo_behind"), F.min("met").alias("fewest")))
        return nodes, sides, state

    # Each level is one table. It repeats the rows of the pairs before it: those whose search has ended are not ``open`` and are
    # left alone from then on, so a few long searches do not carry all others along.
    for level in count(1):
        reached = spark.read.schema(schema).parquet(f"{work}/ends-{level - 1}").where("open").repartition("source", "target")
        nodes, sides, state = summed_up(reached)
        # an end that has nothing left to follow has seen all that it can reach
        going_on = "todo_ahead > 0 AND todo_behind > 0 AND (fewest IS NULL OR ahead + behind < fewest + kmax - 1)"
        moves = F.array(
            F.when(F.expr(f"todo_ahead <= greatest(todo_behind, {FEW_EDGES})"), F.struct(F.lit(0).alias("side"), F.col("ahead").alias("hops"))),
            F.when(F.expr(f"todo_behind < greatest(todo_ahead, {FEW_EDGES + 1})"), F.struct(F.lit(1).alias("side"), F.col("behind").alias("hops"))))
        moving = state.where(going_on).select(*pair, F.explode(F.array_compact(moves)).alias("end")).select(*pair, "end.*")
        stepped = (
            sides.where("degree > 0").join(moving.hint("merge"), [*pair, "side", "hops"]).drop("degree")
            .join(steps.hint("merge"), ["side", "node"]).where(F.lit(direct) | ~joins_ends())
            .select(*pair, "side", F.col("next").alias("node"), (F.col("hops") + 1).alias("hops"), "degree").distinct()
            .join(nodes.select(*pair, "node", "f", "b").hint("merge"), [*pair, "node"], "left")
            .where(F.when(F.col("side") == 0, F.col("f")).otherwise(F.col("b")).isNull()))
        if stop_beside:
            stepped = stepped.join(beside.hint("merge"), ["side", "node", "target"], "left").withColumn(
                "degree", F.when(F.col("beside") | ((F.col("side") == 0) & (F.col("node") == F.col("target"))), 0).otherwise(F.col("degree")))
        else:
            stepped = stepped.withColumn("beside", F.lit(False))
        stepped = stepped.select(*pair, "side", "node", "hops", "degree", F.coalesce("beside", F.lit(False)).alias("beside"), F.lit(True).alias("open"))
        marks = moving.select(  # also where nothing new was found
            *pair, "side", F.lit(None).cast("bigint").alias("node"), F.col("hops") + 1, F.lit(0).cast("bigint"), F.lit(False), F.lit(True))
        ended = state.select("source", "target", F.coalesce(F.expr(going_on), F.lit(False)).alias("open"))
        before = reached.drop("open").join(ended.hint("merge"), ["source", "target"]).select(*schema.names)
        if materialize(before.union(stepped).union(marks), work, f"ends-{level}").where("open").isEmpty():
            break
    found = spark.read.schema(schema).parquet(*[f"{work}/ends-{i}" for i in range(1, level + 1)]).where("NOT open")
    nodes, _, state = summed_up(found.repartition("source", "target"))
    whole = lambda todo, hops: F.when(F.col(todo) > 0, F.col(hops)).alias(hops)
    state = state.select(*pair, F.col("fewest").alias("hops"), whole("todo_ahead", "ahead"), whole("todo_behind", "behind"))
    return state, nodes.select("source", "target", "node", "f", "b", "beside")


def pair_hops(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Fewest edges from source to target for each distinct pair: source, target, hops.

    hops is 0 for equal ends and NULL where no path exists. Only what the pairs need is searched.
    """
    work = new_work_dir(pairs.sparkSession, "pair-hops")
    asked = materialize(pairs.select(F.col("source").cast("bigint"), F.col("target").cast("bigint")).distinct(), work, "pairs")
    found, _ = meet_in_the_middle(asked.where("source != target").withColumn("kmax", F.lit(0)), edges, work, stop_beside=True)
    return asked.join(found.select("source", "target", "hops").hint("merge"), ["source", "target"], "left").select(
        "source", "target", F.when(F.col("source") == F.col("target"), 0).otherwise(F.col("hops")).cast("int").alias("hops"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest driverId of its component. Out: driverId, componentId, size."""
    labels = components.connected_components(edges, "driverId", "rivalId")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("driverId"), F.col("component").alias("componentId"), F.col("size").cast("bigint")
    )
