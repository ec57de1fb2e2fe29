"""CSV ingest, the Parquet sink and opening stored tables.

Every CSV file here is made up for the tests.
"""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import  LongType
from pitwall.plans.rankings import read_ranking_csv
from pitwall.sources.sinks import write_parquet_zstd, write_ranking_csv
from pitwall.sources.tables import open_table

CIRCUITS = (
    "circuitId,name,lat,note\n"
    '1,"Albert Park, Melbourne",-37.8497,"said ""fast"""\n'
    "2,Sepang,2.76083,\n"
    "3,Sakhir,26.0325,plain\n"
)

RESULTS = "resultId,position,time\n1,1,1:34:50.616\n2,\\N,\\N\n3,3,+5.478\n"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_parquet_sink_replaces_and_uses_zstd(spark, scratch_dir):
    target = f"{scratch_dir}/table"
    write_parquet_zstd(spark.range(10), target)
    write_parquet_zstd(spark.range(3).withColumnRenamed("id", "x"), target)
    back = spark.read.parquet(target)
    assert back.columns == ["x"] and back.count() == 3
    files = glob.glob(f"{target}/*.parquet")
    assert files
    for f in files:
        meta = pq.ParquetFile(f).metadata
        if meta.num_row_groups:
            assert meta.row_group(0).column(0).compression == "ZSTD"
    assert isinstance(back.schema["x"].dataType, LongType)


def test_open_table_names_a_missing_table(spark, scratch_dir):
    write_parquet_zstd(spark.range(2), f"{scratch_dir}/drivers.parquet")
    assert open_table(spark, scratch_dir, "drivers").count() == 2
    with pytest.raises(ValueError, match="no_such_table"):
        open_table(spark, scratch_dir, "no_such_table")


def test_ranking_csv_keeps_labels_and_order(spark, scratch_dir):
    rows = [(4, " abc ", 1.0), (2, "tersø", 0.5), (9, None, 2.0), (3, "Abc", 1.0), (5, 'a "b", c', 3.0)]
    ranking = spark.createDataFrame(rows, "driverId bigint, driverRef string, meanPosition double").repartition(4)
    write_ranking_csv(ranking, f"{scratch_dir}/ranking.csv")
    got = [tuple(r) for r in read_ranking_csv(spark, f"{scratch_dir}/ranking.csv").collect()]
    assert got == [("tersø", 0.5), ("Abc", 1.0), (" abc ", 1.0), (None, 2.0), ('a "b", c', 3.0)]


def test_ranking_csv_keeps_quotes_commas_and_backslashes(spark, scratch_dir):
    labels = ['a "b"', '"', "c, d", "e\\f", 'g\\"h', "i\\"]
    rows = [(i, label, float(i)) for i, label in enumerate(labels)]
    write_ranking_csv(spark.createDataFrame(rows, "driverId bigint, driverRef string, meanPosition double"), f"{scratch_dir}/quoted.csv")
    assert [r.driverRef for r in read_ranking_csv(spark, f"{scratch_dir}/quoted.csv").collect()] == labels
