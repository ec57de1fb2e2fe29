"""Roster ranking checked against a plain-Python sort of the same trials.

The rosters and comparisons below are made up for the tests: one roster has a
three-way cycle, one has a tie, a comparison that only reaches zero after
rounding, and a pair where each side beats the other; one roster has an
undefined comparison, which never swaps. Roster rows repeat on purpose.
"""

import hashlib
import itertools

import numpy as np
import pytest

from pitwall.operators import ranking
from pitwall.plans import rankings

SEED = 42
TRIALS = 300

ROSTER_ROWS = [
    (1, 5), (1, 3), (1, 9), (1, 3),
    (2, 1), (2, 2), (2, 3), (2, 4), (2, 4),
    (3, 7), (3, 8),
    (4, 6),
]

# c(a, b) > 0 means a is slower than b; only rounded values above zero swap.
COMPARISONS = {
    (3, 5): -1.0, (5, 9): -1.0, (9, 3): -1.0,
    (5, 3): 1.0, (9, 5): 1.0, (3, 9): 1.0,
    (1, 2): -0.2, (2, 1): 0.2,
    (1, 3): 0.00004, (3, 1): -0.00004,
    (1, 4): 0.5, (4, 1): 0.5,
    (2, 3): 0.3, (3, 2): -0.3,
    (2, 4): -0.1, (4, 2): 0.1,
    (3, 4): 0.0, (4, 3): 0.0,
    (7, 8): 2.0,
}


def members_of(roster_id):
    return sorted({d for r, d in ROSTER_ROWS if r == roster_id})


def starting_order(members, trial, seed=SEED):
    return sorted(members, key=lambda d: (hashlib.md5(f"{seed}:{trial}:{d}".encode()).hexdigest(), d))


def swaps(a, b):
    c = COMPARISONS.get((a, b))
    return c is not None and round(c, 4) > 0


def bubble(order):
    out = list(order)
    n = len(out)
    for _ in range(3):
        for end in range(n, 1, -1):
            for j in range(end - 1):
                if swaps(out[j], out[j + 1]):
                    out[j], out[j + 1] = out[j + 1], out[j]
    return out


@pytest.fixture(scope="module")
def tables(spark):
    rosters = spark.createDataFrame(ROSTER_ROWS, "rosterId bigint, driverId bigint")
    members = ranking.roster_members(rosters)
    matrix_rows = [
        (r, a, b, COMPARISONS.get((a, b)))
        for r in {r for r, _ in ROSTER_ROWS}
        for a in members_of(r)
        for b in members_of(r)
        if a != b
    ]
    matrix = spark.createDataFrame(matrix_rows, "rosterId bigint, source bigint, target bigint, delta double")
    return ranking.swap_tables(members, matrix)


def test_an_undefined_comparison_never_swaps(tables):
    table = tables.where("rosterId = 3").first()
    assert table["members"] == [7, 8] and table["swap"] == [False, True, False, False]


def test_a_roster_whose_only_chain_has_no_timed_gap_is_ranked(spark, scratch_dir):
    edges = spark.createDataFrame(
        [(1, 2, 5, None), (2, 1, 5, None), (2, 3, 5, -0.5), (3, 2, 5, 0.5)],
        "driverId bigint, rivalId bigint, laps bigint, deltaPerLap double")
    members = ranking.roster_members(spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "rosterId bigint, driverId bigint"))
    rows = rankings._rank_members(spark, members, edges, 50, SEED, scratch_dir).collect()
    assert {r["driverId"] for r in rows} == {1, 2, 3}
    assert sum(r["meanPosition"] for r in rows) == pytest.approx(3)


def test_members_in_separate_groups_are_all_named(spark, scratch_dir):
    pairs = [(i, i + 1) for i in range(100, 160, 2)]
    edges = spark.createDataFrame(
        [(a, b, 5, 0.1) for x, y in pairs for a, b in ((x, y), (y, x))],
        "driverId bigint, rivalId bigint, laps bigint, deltaPerLap double")
    members = ranking.roster_members(
        spark.createDataFrame([(1, d) for p in pairs for d in p], "rosterId bigint, driverId bigint"))
    with pytest.raises(ValueError) as failure:
        rankings._rank_members(spark, members, edges, 50, SEED, scratch_dir)
    assert all(str(d) in str(failure.value) for p in pairs for d in p)


def test_trial_orders_follow_md5(spark, tables):
    got = {(r["rosterId"], r["trial"]): list(r["ordering"]) for r in ranking.trial_orders(tables, TRIALS, SEED).collect()}
    assert len(got) == 4 * TRIALS
    for (rid, trial), ordering in got.items():
        assert ordering == starting_order(members_of(rid), trial)


def test_comparator_sort_matches_python(spark, tables):
    got = {(r["rosterId"], r["trial"]): list(r["ordering"]) for r in ranking.comparator_sort(tables, TRIALS, SEED).collect()}
    assert {rid for rid, _ in got} == {1, 2, 3, 4}
    assert len(got) == 4 * TRIALS
    for (rid, trial), ordering in got.items():
        assert ordering == bubble(starting_order(members_of(rid), trial))


def test_given_orders_are_sorted_as_the_schedule_says(spark, tables):
    given = [(r, t, list(o)) for r in (1, 2, 3, 4) for t, o in enumerate(itertools.permutations(members_of(r)))]
    orders = spark.createDataFrame(given, "rosterId bigint, trial int, ordering array<bigint>")
    done = ranking.sort_orders(orders, tables)
    got = {(r["rosterId"], r["trial"]): list(r["ordering"]) for r in done.collect()}
    assert got == {(r, t): bubble(o) for r, t, o in given}
    places = {(r["rosterId"], r["trial"], r["driverId"]): r["position"] for r in ranking.trial_positions(done).collect()}
    assert places == {(r, t, d): i for (r, t), o in got.items() for i, d in enumerate(o)}


@pytest.mark.parametrize("order", [[7], [7, 7], [7, 8, 9], None])
def test_an_order_that_is_not_of_the_roster_fails(spark, tables, order):
    orders = spark.createDataFrame([(3, 0, order)], "rosterId bigint, trial int, ordering array<bigint>")
    with pytest.raises(Exception, match="each member once"):
        ranking.sort_orders(orders, tables).collect()


def test_cycle_makes_result_depend_on_start(spark, tables):
    firsts = {tuple(r["ordering"]) for r in ranking.comparator_sort(tables, TRIALS, SEED).where("rosterId = 1").collect()}
    assert len(firsts) > 1


def python_positions(rid):
    counts = {}
    for trial in range(TRIALS):
        for pos, d in enumerate(bubble(starting_order(members_of(rid), trial))):
            counts.setdefault(d, []).append(pos)
    return counts


def test_frequencies_means_and_spread(spark, tables):
    freq = ranking.position_frequencies(tables, TRIALS, SEED)
    got_freq = {(r["rosterId"], r["driverId"], r["position"]): r["trials"] for r in freq.collect()}
    spread = {(r["rosterId"], r["driverId"]): r for r in ranking.spread_from_frequencies(freq).collect()}
    means = {(r["rosterId"], r["driverId"]): r["meanPosition"] for r in ranking.mean_positions(tables, TRIALS, SEED).collect()}
    for rid in (1, 2, 3, 4):
        positions = python_positions(rid)
        n = len(members_of(rid))
        assert sum(means[(rid, d)] for d in members_of(rid)) == pytest.approx(n * (n - 1) / 2)
        for d, pos in positions.items():
            for p in set(pos):
                assert got_freq[(rid, d, p)] == pos.count(p)
            row = spread[(rid, d)]
            assert means[(rid, d)] == pytest.approx(np.mean(pos))
            assert row["meanPosition"] == pytest.approx(np.mean(pos))
            assert row["minPosition"] == min(pos) and row["maxPosition"] == max(pos)
            if len(pos) > 1:
                assert row["stddevPosition"] == pytest.approx(np.std(pos, ddof=1), abs=1e-9)
    assert sum(got_freq.values()) == TRIALS * (3 + 4 + 2 + 1)


def exact_expectation(rid):
    members = members_of(rid)
    total = {d: 0 for d in members}
    perms = list(itertools.permutations(members))
    for start in perms:
        for pos, d in enumerate(bubble(start)):
            total[d] += pos
    return {d: s / len(perms) for d, s in total.items()}


def test_expected_positions_within_tolerance_of_exact(spark, tables):
    got = {(r["rosterId"], r["driverId"]): r["expectedPosition"] for r in ranking.expected_positions(tables).collect()}
    assert {rid for rid, _ in got} == {1, 2, 3, 4}
    for rid in (1, 2, 3, 4):
        exact = exact_expectation(rid)
        for d, value in exact.items():
            assert abs(got[(rid, d)] - value) <= max(0.05, 0.02 * abs(value))
        n = len(members_of(rid))
        assert sum(got[(rid, d)] for d in exact) == pytest.approx(n * (n - 1) / 2, abs=1e-3)


def test_uniform_trials_bound_grows_with_roster_size():
    assert ranking.uniform_trials_needed(1, 1) == 1
    assert ranking.uniform_trials_needed(21, 100) > ranking.uniform_trials_needed(5, 100)
