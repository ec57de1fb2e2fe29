"""The searches never send a table that grows with the input whole to every executor."""

import contextlib
import io

import pytest

from pitwall import workspace
from pitwall.operators import chains, components, graph
from tests.conftest import edge_frame


@pytest.mark.parametrize("search", [graph.pair_hops, chains.compare_pairs, chains.chain_paths, chains.simple_paths])
def test_no_step_of_a_search_broadcasts(spark, scratch_dir, monkeypatch, search):
    for name, rows in {
        "edges": edge_frame(spark, [(1, 2, 5, 0.1), (2, 3, 5, 0.1), (3, 4, 5, 0.1)]),
        "pairs": spark.createDataFrame([(1, 4, 1), (1, 3, 0)], "source bigint, target bigint, extraHops int"),
    }.items():
        rows.write.parquet(f"{scratch_dir}/{name}")
    plans = []

    def explained(df, work_dir, name):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.explain()
        plans.append(plan.getvalue())
        return workspace.materialize(df, work_dir, name)

    monkeypatch.setattr(graph, "materialize", explained)
    monkeypatch.setattr(chains, "materialize", explained)
    monkeypatch.setattr(components, "materialize", explained)
    explained(search(spark.read.parquet(f"{scratch_dir}/pairs"), spark.read.parquet(f"{scratch_dir}/edges")), scratch_dir, "found")
    assert len(plans) > 3 and not [plan for plan in plans if "Broadcast" in plan]


def test_a_search_follows_no_pair_for_longer_than_it_needs(spark, scratch_dir, monkeypatch):
    """Drivers 1 to 12 and 21 to 32 form two lines: no chain joins 6 and 26, and 1 and 2 are teammates."""
    lines = edge_frame(spark, [(d, d + 1, 5, 0.1) for first in (1, 21) for d in range(first, first + 11)])
    pairs = spark.createDataFrame([(6, 26), (1, 2), (1, 9)], "source bigint, target bigint")
    levels = {}

    def kept(df, work_dir, name):
        table = workspace.materialize(df, work_dir, name)
        if name.startswith("ends-"):
            levels[name] = {(r["source"], r["target"]) for r in table.select("source", "target").distinct().collect()}
        return table

    monkeypatch.setattr(graph, "materialize", kept)
    found = {(r["source"], r["target"]): r["hops"] for r in graph.pair_hops(pairs, lines).collect()}
    assert found == {(6, 26): None, (1, 2): 1, (1, 9): 8}
    assert not any((6, 26) in level for level in levels.values())
    assert levels["ends-4"] == {(1, 9)}
