"""The text operators applied to the tables of a data folder.

Each function takes (spark, folder) and returns one result over whole tables. Texts
and intervals are reduced to counts and digests, so that results stay small and can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pitwall.llm.decontamination import find_contamination
from pitwall.llm.jaccard_join import jaccard_groups
from pitwall.llm.line_rules import clean_lines
from pitwall.llm.near_duplicates import near_duplicate_groups
from pitwall.llm.ngram_lm import score_texts
from pitwall.llm.perspectives import rotate_perspectives
from pitwall.llm.quality import score_quality
from pitwall.llm.repeated_text import remove_repeated_windows
from pitwall.llm.sharding import assign_shards, rendezvous_shard
from pitwall.llm.source_terms import source_divergence
from pitwall.llm.url_filter import judge_urls, word_counts
from pitwall.llm.whitening import fit_whitening, whiten
from pitwall.sources.tables import open_table

#: Sections to read or skip whatever their words say.
URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)
SHARDS = 24
#: Weights at the start and the end of training, dealt to the sources in turn. They integrate to 5, 2 and 1.
SCHEDULES = ((7.0, 3.0), (2.0, 2.0), (0.0, 2.0))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL; the pages' own words say how to split host names."""
    pages = open_table(spark, data_dir, "pages")
    return judge_urls(pages, URL_RULES, word_counts(pages, "html"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality without hand-made labels."""
    docs = open_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs).select("row.doc_id", "score", "kept")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur twice, and digest what is left of each document."""
    cut = remove_repeated_windows(open_table(spark, data_dir, "documents"), length=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each document, the words inside ten-word passages of the benchmark."""
    found = find_contamination(open_table(spark, data_dir, "documents"), open_table(spark, data_dir, "benchmark"), length=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal the documents into 24 shards by key, and show where each would go with one shard more."""
    dealt = assign_shards(open_table(spark, data_dir, "documents"), [1.0] * SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model of nine tenths of them."""
    docs = open_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(docs.withColumn("out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0), held_out="out")


def source_schedule(docs: DataFrame) -> DataFrame:
    """The schedules dealt in turn to the sources by name, NULL last. There is a row for each source."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    start, end = (F.get(F.array(*[F.lit(s[i]) for s in SCHEDULES]), F.col("turn")) for i in (0, 1))
    return docs.select("source").distinct().withColumn("turn", order % len(SCHEDULES)).select(
        "source", start.alias("start"), end.alias("end"))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge each document by its lines, and report the counts behind it."""
    return clean_lines(open_table(spark, data_dir, "documents")).drop("cleaned_text")


def rotate_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each conversation once from the view of each of its speakers."""
    return rotate_perspectives(open_table(spark, data_dir, "conversations"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share four fifths of their word pairs."""
    return near_duplicate_groups(open_table(spark, data_dir, "documents"), shingle=2, percent=80)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings along the four widest principal components; a row for each vector and component."""
    rows = open_table(spark, data_dir, "embeddings")
    model = fit_whitening(rows, components=4, scale=256)
    explained = F.lit(model.explained if model and model.explained else [None] * 4).cast("array<double>")
    return whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"), "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word rates of each source lie from those of the others, and its most typical words."""
    return source_divergence(open_table(spark, data_dir, "documents"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share four fifths of their runs of five words, by an exact join."""
    return jaccard_groups(open_table(spark, data_dir, "documents"), shingle=5, percent=80)
