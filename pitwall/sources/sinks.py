"""Writing tables: zstd Parquet and the ranking CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet_zstd(df: DataFrame, path: str) -> None:
    """Store ``df`` as zstd Parquet at ``path``, replacing whatever the folder held."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_ranking_csv(ranking: DataFrame, path: str) -> None:
    """Write driverRef,meanPosition as one CSV file with a header, best first.

    Rows are ordered by meanPosition, then driverId. A ranking has one row per
    roster member, so one task sorts and writes it. Labels keep their spaces; a quote mark is doubled, as ``read_csv`` expects.
    """
    (
        ranking.coalesce(1)
        .sortWithinPartitions("meanPosition", "driverId")
        .select("driverRef", "meanPosition")
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
