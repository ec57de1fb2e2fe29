"""The ranking jobs from stored tables to mean positions, against plain Python. The graph is made up for the tests."""

import pytest

from pitwall.plans import comparisons, rankings
from tests.conftest import edge_frame
from tests.test_chains_bruteforce import brute_compare
from tests.test_ranking import starting_order

TRIALS = 40
# drivers 1 to 3 beat each other in a circle; 8 and 9 have no chain to the others
EDGES = [(1, 2, 30, -5.0), (2, 3, 20, -4.0), (3, 1, 25, -6.0), (3, 4, 10, 3.0), (4, 5, 12, -9.0), (8, 9, 10, 1.0)]
ROSTERS = {1: [1, 2, 3], 2: [1, 2, 3, 4, 5], 3: [1, 8], 4: [8, 9], 5: [2, 77], 6: [2, 5, 5], 7: [5, 3, 1]}
RANKED = [1, 2, 4, 6, 7]
REFS = {1: "ann", 2: 'b "2"', 3: "çem", 4: "dov", 5: "eli", 8: "hal"}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ranking-jobs"))
    spark.createDataFrame([(r, d) for r, ds in ROSTERS.items() for d in ds], "rosterId bigint, driverId bigint").write.parquet(f"{folder}/rosters")
    spark.createDataFrame(list(REFS.items()), "driverId bigint, driverRef string").write.parquet(f"{folder}/drivers")
    edge_frame(spark, EDGES).write.parquet(f"{folder}/edges")
    return folder


def mean_positions(members):
    members = sorted(set(members))
    edges = {}
    for a, b, laps, delta in EDGES:
        edges[a, b], edges[b, a] = (laps, delta), (laps, -delta)
    slower = {(a, b): round(brute_compare(edges, a, b, 1), 4) > 0 for a in members for b in members}
    places = dict.fromkeys(members, 0)
    for trial in range(TRIALS):
        order = starting_order(members, trial)
        for _ in range(3):
            for end in range(len(order), 1, -1):
                for j in range(end - 1):
                    if slower[order[j], order[j + 1]]:
                        order[j], order[j + 1] = order[j + 1], order[j]
        for place, driver in enumerate(order):
            places[driver] += place
    return {d: total / TRIALS for d, total in places.items()}


def expected(rosters):
    return {(r, d, REFS.get(d), mean) for r in rosters for d, mean in mean_positions(ROSTERS[r]).items()}


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_one_roster_and_a_list_of_labels(spark, data):
    edges = f"{data}/edges"
    ranked = rankings.rank_roster(spark, data, 2, TRIALS, edges_path=edges)
    assert rows(ranked) == {r[1:] for r in expected([2])}
    ranked = rankings.rank_ref_list(spark, data, ("çem", "ann", 'b "2"'), TRIALS, edges_path=edges)
    assert rows(ranked) == {r[1:] for r in expected([1])}
    with pytest.raises(ValueError, match="nobody"):
        rankings.rank_ref_list(spark, data, ("ann", "nobody"), TRIALS, edges_path=edges)


def test_a_stopped_run_keeps_finished_groups_and_ranks_the_rest(spark, data, scratch_dir, monkeypatch):
    edges = f"{data}/edges"
    comparisons.validate_rosters(spark, data, f"{scratch_dir}/checked", edges)
    run = lambda seed: rankings.rank_all_rosters(
        spark, data, TRIALS, seed, f"{scratch_dir}/out", edges, f"{scratch_dir}/checked/roster_problems", group_size=1)
    whole, groups = rankings.ranking.mean_positions, []

    def stop_at_the_third(*args):
        groups.append(args)
        if len(groups) == 3:
            raise KeyboardInterrupt
        return whole(*args)

    with monkeypatch.context() as m:
        m.setattr(rankings.ranking, "mean_positions", stop_at_the_third)
        with pytest.raises(KeyboardInterrupt):
            run(42)
    finished = rows(rankings._stored_rankings(spark, f"{scratch_dir}/out/rankings"))
    assert finished <= expected(RANKED)
    assert rows(run(42)) == expected(RANKED)
    assert rows(run(7)) == expected(RANKED)  # nothing is left, so another seed changes nothing
    skipped = spark.read.parquet(f"{scratch_dir}/out/skipped_rosters")
    assert rows(skipped.select("rosterId", "driverId", "otherId")) == {(3, 1, 8), (5, 77, None)}


def test_labels_that_are_not_given_come_from_the_tables(spark, data):
    edges = f"{data}/edges"
    (row,) = comparisons.compare_drivers_by_ref(spark, data, edges_path=edges).collect()
    assert (row["fromRef"], row["toRef"]) == ("ann", 'b "2"')
    ranked = rankings.rank_ref_list(spark, data, trials=TRIALS, edges_path=edges)
    assert rows(ranked) == {r[1:] for r in expected([1])}
