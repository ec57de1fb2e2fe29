import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pitwall-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pitwall-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="pitwall-case-")


def edge_frame(spark, edges):
    """Build a symmetric edge table from (a, b, laps, delta) meaning a->b and b->a with -delta."""
    rows = []
    for a, b, laps, delta in edges:
        rows.append((a, b, laps, float(delta)))
        rows.append((b, a, laps, -float(delta)))
    return spark.createDataFrame(rows, "driverId bigint, rivalId bigint, laps bigint, deltaPerLap double")
