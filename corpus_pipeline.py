"""From raw documents to training shards.

Low-quality documents go first, then all but one of each group of near
duplicates, then documents with benchmark passages. The rest is mixed by source and dealt into shards, in the order in
which training reads them. Each stage takes (spark, documents, data folder). All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.curriculum import in_training_order, mix_sources
from pitwall.llm.decontamination import find_contamination
from pitwall.llm.near_duplicates import near_duplicate_groups
from pitwall.llm.quality import score_quality
from pitwall.llm.queries import SHARDS, source_schedule
from pitwall.llm.sharding import rendezvous_shard
from pitwall.sources.tables import open_table
from pitwall.workspace import materialize, new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return score_quality(docs).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that of the smallest id; a NULL id comes last.

    Rows are compared by their texts alone, so different texts stay even if their ids are NULL or equal.
    """
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number"))
    rows = materialize(rows, new_work_dir(spark, "rows"), "rows")
    groups = near_duplicate_groups(rows.select("number", "row.text"), id_column="number").select("number", "component_id")
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", F.xxhash64("row.text"), "number")
    first = rows.select("number", order.alias("order")).join(groups, "number").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select("first.number"), "number", "left_semi").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return find_contamination(rows, open_table(spark, data_dir, "benchmark"), id_column="row").where("n_hit = 0").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in training order, each as often as the run reads it."""
    rows = docs.select(F.struct("*").alias("row"), "text", "source")
    return in_training_order(mix_sources(rows, source_schedule(docs), share=1.5, max_repeats=2, id_column="row")).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's ``shard`` and its ``position`` in training, and sort the shards by it.

    Training order is the order in which the documents are stored, so ``docs`` has to come from Parquet files. A document without
    an id is dealt by its text. Columns of the same names are replaced.
    """
    stored = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_file").agg(F.count("*").alias("_rows")).select(  # a row for each file
        "_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    by_id, by_text = (rendezvous_shard(c, [1.0] * SHARDS) for c in (F.col("doc_id"), F.xxhash64("text")))
    dealt = stored.join(F.broadcast(starts), "_file").withColumns({  # so the texts are shuffled once, to sort them
        "position": F.col("_start") + F.col("_place"), "shard": F.when(F.col("doc_id").isNull(), by_text).otherwise(by_id)})
    return dealt.drop("_file", "_place", "_start").repartitionByRange("shard", "position").sortWithinPartitions("shard", "position")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each returns before the next reads it."""
    folder = new_work_dir(spark, "corpus")
    docs = open_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), folder, f"stage-{i}")
    return docs
