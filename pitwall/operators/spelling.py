"""Finding the known label that a mistyped one was meant to be.

Two labels at most k edits apart have a piece in common: cut one into k + 1 pieces, and k edits cannot
reach all of them. The untouched piece stands in the other label, moved by k places at most. So known labels are indexed
by their pieces, each typed label looks up the pieces that it could share, and only those candidates are
measured. The number of look-ups depends on k and not on how long or how many the labels are.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _composed(labels: pd.Series) -> pd.Series:
    """Letters and their accents as single characters (NFC)."""
    return labels.map(lambda s: unicodedata.normalize("NFC", s), na_action="ignore")


def folded(label: Column) -> Column:
    """A label without regard to case, outer spaces and the way its accents are stored."""
    return F.trim(_composed(F.lower(label)))


def _pieces(n: str, edits: int) -> str:
    """SQL for the pieces of a label of ``n`` characters: an array of (piece, start, size)."""
    cut = lambda i: f"CAST(floor(({i}) * ({n}) / {edits + 1}) AS INT)"
    return f"transform(sequence(0, {edits}), i -> struct(i AS piece, {cut('i')} AS start, {cut('i + 1')} - {cut('i')} AS size))"


def nearest_labels(typed: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """The nearest known label of each typed one, at most ``max_distance`` edits away.

    typed: typedRef. known: driverId, driverRef. An edit puts in, takes out or replaces one character of the folded
    labels. Ties go to the smallest driverId. Out: typedRef, driverId, suggestedRef, distance; labels that are
    like no known one, and NULL, have no row.
    """
    k = int(max_distance)
    labels = known.where("driverRef IS NOT NULL").withColumn("meant", folded(F.col("driverRef"))).groupBy("meant").agg(
        F.min(F.struct("driverId", "driverRef")).alias("driver"))
    index = labels.withColumn("n", F.char_length("meant")).select("*", F.expr(f"inline({_pieces('n', k)})")).select(
        "meant", "driver", "n", "piece", F.expr("substring(meant, start + 1, size)").alias("part"))
    asked = typed.where("typedRef IS NOT NULL").select("typedRef", folded(F.col("typedRef")).alias("label"))
    asked = asked.withColumn("own", F.char_length("label"))
    lookups = (
        asked.select("*", F.expr(f"explode(sequence(greatest(own - {k}, 0), own + {k}))").alias("n"))
        .select("*", F.expr(f"inline({_pieces('n', k)})"))
        .select("*", F.expr(f"explode(sequence(start - {k}, start + {k}))").alias("at"))
        .where("at >= 0 AND at + size <= own")
        .select("typedRef", "label", "n", "piece", F.expr("substring(label, at + 1, size)").alias("part")).distinct()
    )
    near = lookups.join(index, ["n", "piece", "part"]).withColumn("distance", F.levenshtein("label", "meant", k)).where("distance >= 0")
    best = near.groupBy("typedRef").agg(F.min(F.struct("distance", "driver")).alias("best"))
    return best.select("typedRef", "best.driver.driverId", F.col("best.driver.driverRef").alias("suggestedRef"), "best.distance")
