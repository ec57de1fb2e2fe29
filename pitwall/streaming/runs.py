"""A keyed table that micro-batches add to, kept as a few sorted runs.

Each batch is written once, as a run of its own. When the newest runs together have grown to half the size of the
one before them, they are merged with it. So a table has a number of runs that grows with the logarithm
of its size, and a row is rewritten as seldom. The files of a merged run are cut by bytes and sorted by the
table's first columns, so that a reader who asks for a range of them skips the rest.

A run is a folder ``run=<first batch>-<last batch>``. It counts once Spark has left its ``_SUCCESS`` marker, and
no longer once a complete run covers its batches. Merging twice, stopping halfway and replaying a batch therefore
change nothing. Covered runs stay in place: remove them when no reader uses them any more.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

#: Bytes of a file in a merged run, about. A task sorts the rows of one file, which take some ten times as much memory.
FILE_BYTES = 32 << 20


class Run(NamedTuple):
    first: int
    last: int
    path: str
    size: int


def live_runs(spark: SparkSession, table_dir: str) -> list[Run]:
    """The complete runs that no other covers, oldest first."""
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path_of(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = re.fullmatch(r"run=(\d+)-(\d+)", status.getPath().getName())
        if name and fs.exists(path_of(status.getPath(), "_SUCCESS")):
            found.append((int(name[1]), int(name[2]), status.getPath()))
    live: list[Run] = []
    for first, last, path in sorted(found, key=lambda r: (r[0], -r[1])):
        if not live or last > live[-1].last:
            live.append(Run(first, last, path.toString(), fs.getContentSummary(path).getLength()))
    return live


def read_runs(spark: SparkSession, runs: list[Run], schema: str) -> DataFrame:
    """The rows of ``runs``, one below the other."""
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[r.path for r in runs])


def _due(runs: list[Run]) -> int:
    """How many of the newest runs to merge now; 1 for none."""
    count, size = 1, runs[-1].size
    while count < len(runs) and runs[-count - 1].size <= 2 * size:
        count += 1
        size += runs[-count].size
    return count


def add_batch(
    df: DataFrame, table_dir: str, batch_id: int, schema: str, key: list[str], combine: Callable[[DataFrame], DataFrame]
) -> None:
    """Add the rows of one micro-batch, then merge the runs that are due.

    ``combine`` reduces rows that belong together, such as the versions of one key, and must give the same result
    in whatever order and grouping it is applied. Batches come in ascending order; a repeated one changes nothing.
    """
    spark = df.sparkSession
    if not any(r.first <= batch_id <= r.last for r in live_runs(spark, table_dir)):
        combine(df).write.mode("overwrite").option("compression", "zstd").parquet(f"{table_dir}/run={batch_id}-{batch_id}")
    runs = live_runs(spark, table_dir)
    merged = runs[-_due(runs):]
    if len(merged) > 1:
        files = math.ceil(sum(r.size for r in merged) / FILE_BYTES)
        rows = read_runs(spark, merged, schema).repartitionByRange(files, *key)  # serves the grouping by key as well
        combine(rows).sortWithinPartitions(*key).write.mode("overwrite").option("compression", "zstd").parquet(
            f"{table_dir}/run={merged[0].first}-{merged[-1].last}")
