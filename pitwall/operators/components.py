"""Connected components of graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.workspace import materialize, new_work_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every node that has an edge: columns ``node`` and ``component``, its smallest node.

    Each turn links all larger neighbours of a node to its smallest one, then all smaller neighbours
    likewise, until every component is a star around its smallest node. The distance to it
    shrinks by a constant factor, so the turns grow with the logarithm of the diameter. Minima are
    summed up before the shuffle and no neighbour list is built, so nodes with very many edges are no burden.
    Edges count in both directions; loops and NULL ends are ignored, though a loop's node is returned.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    pairs = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    pairs = materialize(pairs.distinct(), folder, "edges")
    loops = pairs.where("hi = lo").select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    now, before, turn = pairs.where("hi > lo"), None, 0
    while True:
        state = now.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("hi", "lo")).alias("sum")).first()
        if state == before or not state["n"]:
            break
        before, turn = state, turn + 1
        both = now.union(now.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.join(least.hint("merge"), "node").where("other > node").select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct()
        large = materialize(large, folder, f"large-{turn}")
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(least.hint("merge"), "hi").select(
            F.when(F.col("lo") > F.col("least"), F.col("lo")).otherwise(F.col("hi")).alias("hi"), F.col("least").alias("lo")
        )
        now = materialize(small.union(least).distinct(), folder, f"small-{turn}")
    stars = now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.union(stars.select("component", "component")).union(loops).groupBy("node").agg(F.min("component").alias("component"))
