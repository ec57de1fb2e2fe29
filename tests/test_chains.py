"""Chain search and comparison on small hand-built graphs."""

import pytest
from pyspark.sql import functions as F

from pitwall.operators import chains, graph
from pitwall.workspace import new_work_dir
from tests.conftest import edge_frame


def compare(spark, edges, source, target, k):
    pairs = spark.createDataFrame([(source, target, k)], "source bigint, target bigint, extraHops int")
    row = chains.compare_pairs(pairs, edge_frame(spark, edges)).first()
    return row["delta"]


def paths(spark, edges, source, target, k):
    pairs = spark.createDataFrame([(source, target, k)], "source bigint, target bigint, extraHops int")
    rows = chains.chain_paths(pairs, edge_frame(spark, edges)).collect()
    return sorted((tuple(r["path"]), r["delta"], r["weight"]) for r in rows)


DIRECT = [(1, 2, 10, -100), (1, 3, 50, -30), (3, 2, 40, 10)]
PRUNE = [(1, 2, 10, -10), (2, 4, 20, -20), (1, 3, 30, 5), (3, 4, 40, 5), (2, 3, 50, 100)]
DIRECTION = [(1, 2, 100, 10), (2, 3, 20, 10), (3, 6, 50, 10), (2, 4, 60, -20), (4, 5, 80, -20), (5, 6, 70, -20)]
CYCLE = [(1, 2, 10, -10), (2, 3, 10, -10), (3, 1, 10, -10)]


def test_direct_and_indirect(spark):
    assert paths(spark, DIRECT, 1, 2, 0) == [((2,), -100.0, 10)]
    assert compare(spark, DIRECT, 1, 2, 0) == pytest.approx(-100)
    assert paths(spark, DIRECT, 1, 2, 1) == [((2,), -100.0, 10), ((3, 2), -20.0, 40)]
    assert compare(spark, DIRECT, 1, 2, 1) == pytest.approx(-36)
    assert compare(spark, DIRECT, 1, 1, 1) == 0


def test_pruning_keeps_only_first_reach(spark):
    for k in (1, 2):
        assert paths(spark, PRUNE, 1, 4, k) == [((2, 4), -30.0, 10), ((3, 4), 10.0, 30)]
        assert compare(spark, PRUNE, 1, 4, k) == pytest.approx(0)


def test_directions_are_searched_separately(spark):
    assert paths(spark, DIRECTION, 1, 6, 1) == [((2, 3, 6), 30.0, 20), ((2, 4, 5, 6), -50.0, 60)]
    assert compare(spark, DIRECTION, 1, 6, 1) == pytest.approx(-30)
    assert paths(spark, DIRECTION, 6, 1, 1) == [((3, 2, 1), -30.0, 20)]
    assert compare(spark, DIRECTION, 6, 1, 1) == pytest.approx(-30)


def test_disconnected_pair_terminates_with_null(spark):
    edges = [(1, 2, 10, 1), (3, 4, 10, 1)]
    assert compare(spark, edges, 1, 3, 1) is None
    assert paths(spark, edges, 1, 3, 1) == []


def test_cycle(spark):
    assert paths(spark, CYCLE, 1, 2, 1) == [((2,), -10.0, 10), ((3, 2), 20.0, 10)]
    for s, t in ((1, 2), (2, 3), (3, 1)):
        assert compare(spark, CYCLE, s, t, 1) == pytest.approx(5)


def test_negative_extra_hops_acts_as_zero(spark):
    assert compare(spark, DIRECT, 1, 2, -1) == pytest.approx(-100)


def test_many_pairs_in_one_search_match_single_searches(spark):
    asked = [(1, 6, 1), (6, 1, 1), (1, 6, 0), (2, 5, 2), (3, 3, 1), (4, 1, 1)]
    pairs = spark.createDataFrame(asked, "source bigint, target bigint, extraHops int")
    together = {
        (r["source"], r["target"], r["extraHops"]): r["delta"]
        for r in chains.compare_pairs(pairs, edge_frame(spark, DIRECTION)).collect()
    }
    for s, t, k in asked:
        assert together[(s, t, k)] == pytest.approx(compare(spark, DIRECTION, s, t, k))


def test_hop_distances_and_components(spark):
    edges = edge_frame(spark, [(1, 2, 1, 0), (2, 3, 1, 0), (7, 8, 1, 0)])
    src = spark.createDataFrame([(1,), (7,)], "source bigint")
    got = sorted(tuple(r) for r in graph.hop_distances(src, edges).collect())
    assert got == [(1, 2, 1), (1, 3, 2), (7, 8, 1)]
    comps = sorted(tuple(r) for r in graph.connected_components(edges).collect())
    assert comps == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (7, 7, 2), (8, 7, 2)]


def test_simple_paths_contain_chain_paths(spark):
    edges = edge_frame(spark, PRUNE)
    pairs = spark.createDataFrame([(1, 4)], "source bigint, target bigint")
    simple = sorted(tuple(r["path"]) for r in chains.simple_paths(pairs, edges).collect())
    assert simple == [(2, 3, 4), (2, 4), (3, 2, 4), (3, 4)]


def test_a_driver_with_very_many_teammates_is_never_followed(spark, monkeypatch):
    # made up: driver 1 has 400 teammates, 2 and 3 among them, and 2 also reaches 3 through 900 and through 901, 902
    monkeypatch.setattr(graph, "FEW_EDGES", 2)
    edges = edge_frame(spark, [(1, i, 10, 1) for i in range(2, 402)] + [(2, 900, 20, 3), (900, 3, 20, 3), (2, 901, 5, 2), (901, 902, 5, 2), (902, 3, 5, 2)])
    pairs = spark.createDataFrame([(2, 3, 2)], "source int, target int, extraHops int")
    reached = graph.meet_in_the_middle(pairs.withColumnRenamed("extraHops", "kmax"), edges, new_work_dir(spark, "hub"), stop_beside=True)[1]
    assert reached.count() == 6
    (row,) = chains.compare_pairs(pairs, edges).collect()
    assert (row["hops"], row["delta"]) == (2, (0 * 10 + 6 * 20 + 6 * 5) / 35)


def test_simple_paths_of_tables_with_int_ids(spark):
    edges = edge_frame(spark, [(1, 2, 10, 1), (2, 3, 10, 1), (1, 3, 10, 1), (3, 4, 10, 1)])
    edges = edges.withColumns({c: edges[c].cast("int") for c in ("driverId", "rivalId")})
    pairs = spark.createDataFrame([(1, 4), (4, 1), (2, 1)], "source int, target int")
    got = {(r["source"], r["target"], tuple(r["path"]), r["hops"]) for r in chains.simple_paths(pairs, edges).collect()}
    assert got == {(1, 4, (3, 4), 2), (1, 4, (2, 3, 4), 3), (4, 1, (3, 1), 2), (4, 1, (3, 2, 1), 3), (2, 1, (1,), 1), (2, 1, (3, 1), 2)}
    assert {r["delta"] for r in chains.compare_pairs(pairs.selectExpr("*", "0 AS extraHops"), edges).collect()} == {2.0, -2.0, -1.0}
