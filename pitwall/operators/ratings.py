"""One pace scale for all drivers: the ratings that fit all teammate gaps best.

The ratings r minimise the sum over all edges of laps x (r(driver) - r(rival) - gap)**2. That is a
linear system on the teammate graph, solved exactly by elimination: a driver's equation
gives their rating from those of their teammates. Putting it into the teammates' equations links these with
each other, as if they had been teammates. In each round all drivers who have fewer teammates than
every teammate of theirs leave together; those with very many stay to the end. Rounds grow with
the logarithm of the number of drivers. Ratings then come back in the opposite order.

Most drivers have few teammates, so the links stay few. In a group in which m drivers have all been
teammates, up to m x m links arise.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.components import connected_components
from pitwall.workspace import materialize, new_work_dir


def _system(edges: DataFrame) -> DataFrame:
    """The linear system: a, b, w. Rows without b hold the right-hand side of a."""
    row = lambda a, b, w: F.struct(F.col(a).alias("a"), b.cast(edges.schema["driverId"].dataType).alias("b"), w.cast("double").alias("w"))
    laps, gap = F.col("laps"), F.col("laps") * F.col("deltaPerLap")
    return edges.select(F.explode(F.array(
        row("driverId", F.col("rivalId"), laps), row("rivalId", F.col("driverId"), laps),
        row("driverId", F.lit(None), gap), row("rivalId", F.lit(None), -gap),
    )).alias("row")).select("row.*").groupBy("a", "b").agg(F.sum("w").alias("w"))


def _leaving(system: DataFrame) -> DataFrame:
    """Drivers with fewer teammates than each of their teammates, and ``total``, the sum of their links."""
    links = system.where("b IS NOT NULL")
    order = links.groupBy("a").agg(F.count("*").alias("n"), F.sum("w").alias("total")).select(
        "a", "total", F.struct("n", F.xxhash64("a").alias("draw"), "a").alias("place"))
    others = order.select(F.col("a").alias("b"), F.col("place").alias("other"))
    least = links.join(others, "b").groupBy("a").agg(F.min("other").alias("other"))
    return order.join(least, "a").where("place < other").select("a", "total")


def pace_ratings(edges: DataFrame) -> DataFrame:
    """Ratings that fit all gaps best, each component's around 0: driverId, componentId, rating.

    edges: driverId, rivalId, laps, deltaPerLap, with the edges of both directions. Those without laps or
    without a gap are left out, and drivers who have no other. componentId is the component's smallest
    driverId. Ids may be of any type with an order; with structs of (graph, driver), many graphs are solved in one run.
    """
    work = new_work_dir(edges.sparkSession, "ratings")
    edges = materialize(edges.where("laps > 0 AND deltaPerLap IS NOT NULL").select("driverId", "rivalId", "laps", "deltaPerLap"), work, "edges")
    system = materialize(_system(edges), work, "system-0")
    for turn in count(1):
        left = materialize(system.join(_leaving(system), "a"), work, f"left-{turn}")
        if left.isEmpty():
            break
        gone = left.select("a").distinct()
        rest = system.join(gone, "a", "left_anti").join(gone.withColumnRenamed("a", "b"), "b", "left_anti").select("a", "b", "w")
        one = left.where("b IS NOT NULL").select("a", F.col("b").alias("one"), (F.col("w") / F.col("total")).alias("share"))
        passed = one.join(left, "a").where("b IS NULL OR one != b").select(F.col("one").alias("a"), "b", (F.col("share") * F.col("w")).alias("w"))
        system = materialize(rest.union(passed).groupBy("a", "b").agg(F.sum("w").alias("w")), work, f"system-{turn}")

    solved, schema = None, left.schema
    for back in range(turn - 1, 0, -1):
        left = edges.sparkSession.read.schema(schema).parquet(f"{work}/left-{back}")
        known = F.lit(0.0)  # of each component, the driver who stays to the end
        if solved is not None:
            left, known = left.join(solved.select(F.col("a").alias("b"), "rating"), "b", "left"), F.coalesce("rating", F.lit(0.0))
        value = F.when(F.col("b").isNull(), F.col("w")).otherwise(F.col("w") * known)
        now = materialize(left.groupBy("a").agg((F.sum(value) / F.first("total")).alias("rating")), work, f"solved-{back}")
        solved = edges.sparkSession.read.schema(now.schema).parquet(*[f"{work}/solved-{i}" for i in range(back, turn)])

    rated = connected_components(edges, "driverId", "rivalId")
    if solved is not None:
        rated = rated.join(solved.withColumnRenamed("a", "node"), "node", "left")
    else:
        rated = rated.withColumn("rating", F.lit(0.0))
    rated = materialize(rated.fillna(0.0, ["rating"]), work, "rated")
    middle = rated.groupBy("component").agg(F.avg("rating").alias("middle"))
    return rated.join(middle, "component").select(
        F.col("node").alias("driverId"), F.col("component").alias("componentId"), (F.col("rating") - F.col("middle")).alias("rating"))


def rating_errors(race_deltas: DataFrame, replicates: int = 200, seed: int = 42) -> DataFrame:
    """How far each driver's rating varies when races are weighted anew: driverId, standardError.

    race_deltas: raceId, driverId, rivalId, deltaToTeammateMillis, laps. In each replicate a race has
    a weight with the standard exponential distribution, drawn by the md5 of '<seed>:<replicate>:<raceId>'.
    All replicates are solved in one run. standardError is their sample standard deviation, NULL for one replicate.
    """
    draw = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(int(seed)), "replicate", "raceId").cast("binary")), 1, 8), 16, 10)
    weight = -F.log((draw.cast("double") + 0.5) / 2.0**32)
    many = race_deltas.withColumn("replicate", F.explode(F.expr(f"sequence(0, {int(replicates) - 1})")))
    pooled = many.withColumn("weight", weight).groupBy("replicate", "driverId", "rivalId").agg(
        F.sum(F.col("weight") * F.col("laps")).alias("laps"), F.sum(F.col("weight") * F.col("deltaToTeammateMillis")).alias("delta"))
    ratings = pace_ratings(pooled.select(
        F.struct("replicate", F.col("driverId").alias("id")).alias("driverId"), F.struct("replicate", F.col("rivalId").alias("id")).alias("rivalId"),
        "laps", F.try_divide("delta", "laps").alias("deltaPerLap")))
    return ratings.groupBy(F.col("driverId.id").alias("driverId")).agg(
        F.when(F.count("*") > 1, F.stddev_samp("rating")).alias("standardError"))


def car_pace(laps: DataFrame) -> DataFrame:
    """How far each car was from the rest of its field, its driver's own pace taken out.

    laps: raceId, lap, componentId, constructorId, driverId and pace, one row per car and lap. Each pace is compared
    with that of every other driver of the same component in another constructor's car on the same lap. Sums over the lap's
    field give the same total as the single comparisons, so these are never listed.
    Out: raceId, constructorId, comparisons, gap (their sum).
    """
    field = ["raceId", "lap", "componentId"]
    team, driver = Window.partitionBy(*field, "constructorId"), Window.partitionBy(*field, "driverId")
    over = lambda what: what.over(Window.partitionBy(*field)) - what.over(team) - what.over(driver)
    others = laps.select(
        "raceId", "constructorId", "pace",
        (over(F.count("*")) + 1).alias("n"),  # the car itself is in both its team and its driver's cars
        (over(F.sum("pace")) + F.col("pace")).alias("total"))
    return others.where("n > 0").groupBy("raceId", "constructorId").agg(
        F.sum("n").alias("comparisons"), F.sum(F.col("n") * F.col("pace") - F.col("total")).alias("gap"))
