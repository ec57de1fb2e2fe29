"""Named Parquet tables under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException


def table_path(data_dir: str, name: str) -> str:
    """Where a table called ``name`` lives under ``data_dir``.

    Tables are stored either as ``<name>.parquet`` or as a folder ``<name>``;
    the first form is used when both exist.
    """
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open the stored table ``name`` under ``data_dir``.

    Raises ``ValueError`` naming the table when neither ``<name>.parquet``
    nor ``<name>`` exists. Nothing is created.
    """
    if not name or "/" in name:
        raise ValueError(f"invalid table name {name!r}")
    base = data_dir.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        if _exists(spark, candidate):
            try:
                return spark.read.parquet(candidate)
            except AnalysisException as exc:
                raise ValueError(f"table {name!r} under {data_dir!r} cannot be read: {exc}") from exc
    raise ValueError(f"no table named {name!r} under {data_dir!r}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    return _exists(spark, path)
