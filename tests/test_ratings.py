"""Pace ratings against numpy's least squares on made-up teammate graphs."""

import hashlib
import math
import random

import numpy as np
import pytest

from pitwall.operators.ratings import pace_ratings, rating_errors

EDGE = "driverId bigint, rivalId bigint, laps bigint, deltaPerLap double"


def _graph(seed, n):
    """Two groups, one driver with very many teammates, and edges without laps or without a gap."""
    rng = random.Random(seed)
    pairs = {(1, i) for i in range(2, n, 2)} | {(i, i + 1) for i in range(2, n - 6)} | {(i, i + 1) for i in range(n - 4, n)}
    pairs |= {tuple(sorted(rng.sample(range(2, n - 6), 2))) for _ in range(n // 2)}
    pairs = {(a, b) for a, b in pairs if (a < n - 5) == (b < n - 5)}
    rows = []
    for a, b in sorted(pairs):
        laps, delta = rng.randint(1, 900), rng.uniform(-900, 900)
        rows += [(a, b, laps, delta), (b, a, laps, -delta)]
    return rows + [(90, 91, 0, None), (91, 90, 0, None), (1, 91, 5, None), (91, 1, 5, None)]


def _exact(rows):
    rows = [r for r in rows if r[2] > 0 and r[3] is not None]
    ids = sorted({r[0] for r in rows} | {r[1] for r in rows})
    group = {i: i for i in ids}
    for _ in ids:
        for a, b, *_ in rows:
            group[a] = group[b] = min(group[a], group[b])
    terms = np.zeros((len(rows), len(ids)))
    for k, (a, b, laps, _) in enumerate(rows):
        terms[k, ids.index(a)], terms[k, ids.index(b)] = math.sqrt(laps), -math.sqrt(laps)
    r = np.linalg.lstsq(terms, np.array([math.sqrt(laps) * delta for *_, laps, delta in rows]), rcond=None)[0]
    middle = {g: np.mean([x for i, x in zip(ids, r) if group[i] == g]) for g in set(group.values())}
    return {i: (group[i], x - middle[group[i]]) for i, x in zip(ids, r)}


@pytest.mark.parametrize("seed, n", [(1, 12), (2, 60)])
def test_ratings_are_the_least_squares_solution(spark, seed, n):
    rows = _graph(seed, n)
    got = {r.driverId: (r.componentId, r.rating) for r in pace_ratings(spark.createDataFrame(rows, EDGE)).collect()}
    wanted = _exact(rows)
    assert {i: g for i, (g, _) in got.items()} == {i: g for i, (g, _) in wanted.items()}
    assert [got[i][1] for i in wanted] == pytest.approx([x for _, x in wanted.values()], abs=1e-6)


def test_no_edges(spark):
    assert pace_ratings(spark.createDataFrame([], EDGE)).count() == 0


def test_errors_come_from_reweighted_races(spark):
    races = [(r, a, b, d, laps) for r, laps in ((1, 50), (2, 30), (3, 70)) for a, b, d in ((1, 2, 90 * r), (2, 1, -90 * r), (2, 3, laps * 8), (3, 2, -laps * 8))]
    schema = "raceId bigint, driverId bigint, rivalId bigint, deltaToTeammateMillis bigint, laps int"
    got = {r.driverId: r.standardError for r in rating_errors(spark.createDataFrame(races, schema), replicates=5, seed=7).collect()}
    draws = []
    for i in range(5):
        w = {r: -math.log((int(hashlib.md5(f"7:{i}:{r}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32) for r in (1, 2, 3)}
        edges = []
        for a, b in ((1, 2), (2, 1), (2, 3), (3, 2)):
            rows = [(w[r] * d, w[r] * n) for r, x, y, d, n in races if (x, y) == (a, b)]
            edges.append((a, b, sum(n for _, n in rows), sum(d for d, _ in rows) / sum(n for _, n in rows)))
        draws.append([x for _, x in _exact(edges).values()])
    assert [got[i] for i in (1, 2, 3)] == pytest.approx(np.std(draws, axis=0, ddof=1).tolist())
