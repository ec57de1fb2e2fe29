"""Shared steps of the jobs: opening tables and materialising the edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.deltas import teammate_lap_deltas
from pitwall.sources.sinks import write_parquet_zstd
from pitwall.sources.tables import open_table
from pitwall.workspace import new_work_dir

EDGE_TABLE = "teammate_lap_deltas"


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Open several named tables under ``data_dir``."""
    return [open_table(spark, data_dir, n) for n in names]


def stored_edges(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, edges_path: str | None = None
) -> DataFrame:
    """The teammate edge table at ``edges_path``; without one, built from ``data_dir``, written and read back.

    Graph searches read the edges once per level; reading a stored table keeps
    each level's plan short and lets a lost task re-read instead of re-running
    the lap-table join.
    """
    if edges_path:
        return spark.read.parquet(edges_path)
    work_dir = work_dir or new_work_dir(spark, "edges")
    results, laps = tables(spark, data_dir, "race_results", "lap_times")
    path = f"{work_dir}/{EDGE_TABLE}"
    write_parquet_zstd(teammate_lap_deltas(results, laps), path)
    return spark.read.parquet(path)
