"""The stages of the corpus pipeline on rows whose ids are missing or repeated."""

import collections
import contextlib
import io

import corpus_pipeline


def test_rows_are_judged_by_their_texts_not_their_ids(spark, tmp_path):
    # made up for this test
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, text("a"), "s"), (None, text("b"), "s"), (None, text("leak"), "s"), (7, text("c"), "s"), (7, text("d"), "s"),
            (9, text("e"), "s"), (8, text("e"), "s"), (None, text("e"), "s"), (None, None, "s"), (None, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spark.createDataFrame([(1, text("leak"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    count = lambda found: collections.Counter(tuple(r) for r in found.collect())
    assert count(single) == collections.Counter(rows) - collections.Counter([rows[5], rows[7]])
    clean = corpus_pipeline.drop_benchmark_passages(spark, single, str(tmp_path))
    assert count(clean) == count(single) - collections.Counter([rows[2]])
    mixed = count(corpus_pipeline.mix(spark, clean, str(tmp_path)))
    assert mixed.keys() <= count(clean).keys() and all(n <= 2 * count(clean)[r] for r, n in mixed.items())
    assert sum(n for r, n in mixed.items() if r[1]) in (8, 9)  # six texts of equal length, read one and a half times


def test_a_whole_run_keeps_the_training_order(spark, data_root):
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    rows = out.select("shard", "position", "doc_id", "text").collect()
    assert rows and sorted(r.position for r in rows) == list(range(len(rows)))
    assert {r.shard for r in rows} <= set(range(24)) and len({(r.doc_id, r.shard) for r in rows}) == len({r.doc_id for r in rows})
    assert all(r.text.split() for r in rows)


def test_dealing_into_shards_shuffles_the_texts_once(spark, tmp_path):
    spark.range(20).selectExpr("id AS doc_id", "repeat('word ', 9) AS text").write.parquet(f"{tmp_path}/docs")
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        corpus_pipeline.shard(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path)).explain()
    assert "BroadcastHashJoin" in plan.getvalue() and "SortMergeJoin" not in plan.getvalue()
