"""Questions answered from a stored edge table, in a folder that has no laps or results."""

import pytest

from pitwall.plans import comparisons, edges, rankings
from pitwall.sources.tables import open_table


@pytest.fixture()
def stored(spark, data_root, scratch_dir):
    """The full folder, one with only drivers, rosters and requests, and the stored edges."""
    full, small = f"{data_root}/sf0.001", f"{scratch_dir}/questions"
    for name in ("drivers", "rosters", "comparison_requests"):
        open_table(spark, full, name).write.parquet(f"{small}/{name}")
    path = f"{scratch_dir}/edges"
    edges.teammate_lap_deltas(spark, full).write.parquet(path)
    return full, small, path


def _rows(frame):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in frame.collect())


def test_stored_edges_answer_as_a_full_build_does(spark, stored):
    full, small, path = stored
    for job in (comparisons.compare_drivers_by_ref, comparisons.teammate_components, comparisons.roster_direct_edges):
        want = _rows(job(spark, full))
        assert want and _rows(job(spark, small, edges_path=path)) == want
    means = _rows(rankings.mean_positions(spark, small, trials=50, edges_path=path))
    assert means and means == _rows(rankings.mean_positions(spark, full, trials=50))
