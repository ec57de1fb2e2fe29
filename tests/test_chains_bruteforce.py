"""The chain search against a direct Python reading of the chain rule.

The graphs are made up for the tests: seeded random teammate graphs with two
components, a hub, and a few edges without a timed gap (NULL deltaPerLap).
Every ordered pair is asked at once, at 0, 1 and 2 extra hops.
"""

import random
from collections import deque

import pytest

from pitwall.operators import chains


def random_graph(seed, nodes=11, extra_edges=9):
    rng = random.Random(seed)
    und = {}
    ids = list(range(1, nodes + 1))
    left, right = ids[: nodes - 3], ids[nodes - 3:]
    for part in (left, right):
        for i in range(1, len(part)):
            a, b = part[i], part[rng.randrange(i)]
            und[(min(a, b), max(a, b))] = None
    hub = left[0]
    for _ in range(extra_edges):
        a, b = rng.sample(left, 2) if rng.random() < 0.7 else (hub, rng.choice(left[1:]))
        und[(min(a, b), max(a, b))] = None
    edges = {}
    for a, b in und:
        laps = rng.randint(1, 60)
        delta = None if rng.random() < 0.1 else float(rng.randint(-50, 50))
        edges[(a, b)] = (laps, delta)
        edges[(b, a)] = (laps, None if delta is None else -delta)
    return ids, edges


def out_of(edges):
    adj = {}
    for (a, b) in edges:
        adj.setdefault(a, []).append(b)
    return adj


def distances(adj, s, banned_out=frozenset()):
    dist = {s: 0}
    q = deque([s])
    while q:
        x = q.popleft()
        if x in banned_out:
            continue
        for y in adj.get(x, []):
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    return dist


def shortest_paths(adj, s, u, banned_out):
    """Every shortest path from s to u, as the list of drivers after s."""
    dist = distances(adj, s, banned_out)
    if u not in dist:
        return []
    out = []

    def walk(x, path):
        if x == u:
            out.append(path)
            return
        if x in banned_out:
            return
        for y in adj.get(x, []):
            if dist.get(y) == dist[x] + 1 and dist[y] <= dist[u]:
                walk(y, path + [y])

    walk(s, [])
    return out


def brute_chains(edges, s, t, k):
    adj = out_of(edges)
    d = distances(adj, s).get(t)
    if d is None:
        return []
    into_t = [u for (u, v) in edges if v == t]
    banned = frozenset([t] + [u for u in into_t if u != s])
    found = []
    for u in into_t:
        for p in ([[]] if u == s else shortest_paths(adj, s, u, banned)):
            path = p + [t]
            if len(path) <= d + k:
                hops = list(zip([s] + path[:-1], path))
                weight = min(edges[e][0] for e in hops)
                deltas = [edges[e][1] for e in hops]
                delta = None if any(x is None for x in deltas) else sum(deltas)
                found.append((tuple(path), delta, weight))
    return sorted(found, key=repr)


def brute_compare(edges, s, t, k):
    if s == t:
        return 0.0
    num = den = 0.0
    for _, delta, weight in brute_chains(edges, s, t, k):
        if delta is not None:
            num += delta * weight
            den += weight
    return num / den if den else None


def edge_rows(spark, edges):
    rows = [(a, b, laps, delta) for (a, b), (laps, delta) in edges.items()]
    return spark.createDataFrame(rows, "driverId bigint, rivalId bigint, laps bigint, deltaPerLap double")


@pytest.mark.parametrize("seed", [3, 11, 29])
def test_comparisons_match_the_rule(spark, seed):
    ids, edges = random_graph(seed)
    asked = [(s, t, k) for s in ids for t in ids for k in (0, 1, 2)]
    pairs = spark.createDataFrame(asked, "source bigint, target bigint, extraHops int")
    got = {(r["source"], r["target"], r["extraHops"]): r["delta"] for r in chains.compare_pairs(pairs, edge_rows(spark, edges)).collect()}
    assert len(got) == len(asked)
    for s, t, k in asked:
        want = brute_compare(edges, s, t, k)
        if want is None:
            assert got[(s, t, k)] is None, (s, t, k)
        else:
            assert got[(s, t, k)] == pytest.approx(want), (s, t, k)


@pytest.mark.parametrize("seed", [3, 11])
def test_listed_chains_match_the_rule(spark, seed):
    ids, edges = random_graph(seed)
    asked = [(s, t, 1) for s in ids for t in ids if s != t]
    pairs = spark.createDataFrame(asked, "source bigint, target bigint, extraHops int")
    got = {}
    for r in chains.chain_paths(pairs, edge_rows(spark, edges)).collect():
        got.setdefault((r["source"], r["target"]), []).append((tuple(r["path"]), r["delta"], r["weight"]))
    for s, t, _ in asked:
        want = brute_chains(edges, s, t, 1)
        assert sorted(got.get((s, t), []), key=repr) == want, (s, t)
