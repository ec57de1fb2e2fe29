"""Jobs that test comparisons and rankings, against direct searches and separate runs."""

import pytest

from pitwall.operators import chains, components, graph, ranking
from tests.test_chains_bruteforce import brute_compare, distances, edge_rows, out_of, random_graph


@pytest.mark.parametrize("seed", [3, 7])
def test_gaps_are_predicted_without_the_pairs_own_edges(spark, seed):
    _, edges = random_graph(seed)
    pairs = spark.createDataFrame([(a, b, 1) for a, b in edges], "source bigint, target bigint, extraHops int")
    got = {(r.source, r.target): r.delta for r in chains.compare_pairs(pairs, edge_rows(spark, edges), direct=False).collect()}
    assert set(got) == set(edges)
    for a, b in edges:
        rest = {e: v for e, v in edges.items() if set(e) != {a, b}}
        want = brute_compare(rest, a, b, 1)
        assert got[(a, b)] == (None if want is None else pytest.approx(want)), (a, b)


@pytest.mark.parametrize("few", [0, 64])
def test_hops_of_pairs_match_a_plain_search(spark, monkeypatch, few):
    monkeypatch.setattr(graph, "FEW_EDGES", few)
    ids, edges = random_graph(5, nodes=25, extra_edges=6)
    adj = out_of(edges)
    asked = [(s, t) for s in [*ids, 99] for t in ids]
    got = graph.pair_hops(spark.createDataFrame(asked, "source bigint, target bigint"), edge_rows(spark, edges)).collect()
    assert {tuple(r) for r in got} == {(s, t, distances(adj, s).get(t)) for s, t in asked}
