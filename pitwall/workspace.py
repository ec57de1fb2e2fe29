"""Shared folders for checkpoints and intermediate tables.

On a cluster the checkpoint folder must be shared storage named by
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own, so that tests and single-machine runs work.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_BASES: dict[int, str] = {}


def checkpoint_base(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; set it up for a local session when unset."""
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    key = id(sc._jsc)
    if key in _LOCAL_BASES:
        return _LOCAL_BASES[key]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for checkpoints"
        )
    base = tempfile.mkdtemp(prefix="pitwall-")
    sc.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    _LOCAL_BASES[key] = base
    return base


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable in this session."""
    checkpoint_base(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_base(spark), "rdd-checkpoints"))


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the checkpoint base for one run's tables."""
    return f"{checkpoint_base(spark)}/pitwall-work/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, work_dir: str, name: str):
    """Write ``df`` as a table under ``work_dir`` and read it back.

    Used between the levels of iterative searches: it cuts the lineage in one
    job, and a lost executor re-reads the table instead of recomputing every
    earlier level.
    """
    path = f"{work_dir}/{name}"
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # a known schema saves a job that reads footers
