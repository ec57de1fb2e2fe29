"""Incremental and streaming maintenance checked against full rebuilds.

All races, results and lap rows below are made up for the tests. They include a
retirement that lowers the team cutoff, a third car, a repeated entry, a NULL
constructor, a lap without a time, repeated lap rows, and corrections that
arrive late and out of order.
"""

import datetime
import os
from collections import defaultdict

import pytest

from pitwall.operators.deltas import teammate_lap_deltas
from pitwall.streaming import edges as edge_stream
from pitwall.streaming import laps as lap_stream

RESULTS_SCHEMA = "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, laps bigint"
RESULTS = [
    (1, 10, 1, 100, 3), (2, 10, 2, 100, 3), (3, 10, 3, 200, 3), (4, 10, 4, 200, 2),
    (5, 11, 1, 100, 3), (6, 11, 2, 100, 3), (7, 11, 5, 100, 1),
    (8, 12, 3, 200, 2), (9, 12, 4, 200, 2), (10, 12, 4, 200, 2), (11, 12, 6, 200, 2),
    (12, 13, 1, None, 2), (13, 13, 2, 100, 2), (14, 13, 7, 100, 2),
]

T0 = datetime.datetime(2024, 3, 1, 12, 0, 0)


def at(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


def lap_rows():
    rows = []
    for race, drivers in {10: (1, 2, 3, 4), 11: (1, 2, 5), 12: (3, 4, 6), 13: (1, 2, 7)}.items():
        for d in drivers:
            for lap in (1, 2, 3):
                ms = 90_000 + 100 * d + 10 * lap + race
                rows.append((race, d, lap, d, None, ms, at(race + lap)))
    rows.append((10, 1, 2, 1, None, 90_500, at(40)))
    rows.append((10, 1, 2, 1, None, 90_500, at(40)))
    rows.append((10, 2, 3, 2, None, None, at(50)))
    rows.append((11, 1, 1, 1, None, 89_000, at(60 * 24 * 35)))
    rows.append((11, 2, 2, 2, None, 95_000, at(5)))
    return rows


def brute_edges(results, laps):
    keyed = defaultdict(list)
    for _, race, d, c, n in results:
        if c is not None:
            keyed[(race, c, d)].append(n)
    own = {k: v[0] for k, v in keyed.items() if len(v) == 1}
    cutoff = defaultdict(lambda: None)
    for (race, c, _), n in own.items():
        cutoff[(race, c)] = n if cutoff[(race, c)] is None else min(cutoff[(race, c)], n)
    times = {}
    for (race, c, d) in own:
        cut = cutoff[(race, c)]
        rows = [ms for (r, dd, lap, _, _, ms, _) in laps if r == race and dd == d and lap <= cut]
        if rows:
            timed = [ms for ms in rows if ms is not None]
            times[(race, c, d)] = (sum(timed) if timed else None, cut)
    sums = defaultdict(lambda: [0, 0, 0])
    for (race, c, a), (ta, cut) in times.items():
        for (race2, c2, b), (tb, _) in times.items():
            if race2 == race and c2 == c and a != b:
                s = sums[(a, b)]
                s[0] += cut
                if ta is not None and tb is not None:
                    s[1] += ta - tb
                    s[2] += 1
    return {k: (laps_, (delta / laps_) if timed else None) for k, (laps_, delta, timed) in sums.items()}


def as_edges(df):
    return {(r["driverId"], r["rivalId"]): (r["laps"], r["deltaPerLap"]) for r in df.collect()}


def assert_same_edges(got, want):
    assert set(got) == set(want)
    for k, (laps_, delta) in want.items():
        assert got[k][0] == laps_, k
        if delta is None:
            assert got[k][1] is None, k
        else:
            assert got[k][1] == pytest.approx(delta), k


@pytest.fixture(scope="module")
def frames(spark):
    results = spark.createDataFrame(RESULTS, RESULTS_SCHEMA)
    laps = spark.createDataFrame(lap_rows(), lap_stream.LAP_SCHEMA)
    return results, laps


def test_full_build_matches_python(frames):
    results, laps = frames
    assert_same_edges(as_edges(teammate_lap_deltas(results, laps)), brute_edges(RESULTS, lap_rows()))


def land(spark, df, folder, name):
    staging = f"{folder}-staging-{name}"
    df.coalesce(1).write.parquet(staging)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def latest_by_key(rows):
    best = {}
    for r in rows:
        key = r[:3]
        if key not in best or r[6] > best[key][6]:
            best[key] = r
    return best


def test_lap_upsert_keeps_latest_version_and_survives_replay(spark, frames, scratch_dir):
    _, laps = frames
    rows = lap_rows()
    store = f"{scratch_dir}/store"
    late_first = laps.where("recordedAt >= '2024-03-01 12:30:00'")
    early_later = laps.where("recordedAt < '2024-03-01 12:30:00'")
    lap_stream.upsert_laps(spark, late_first, store, 0)
    lap_stream.upsert_laps(spark, early_later, store, 1)
    lap_stream.upsert_laps(spark, early_later, store, 1)
    got = {(r[0], r[1], r[2]): tuple(r) for r in lap_stream.current_laps(spark, store).collect()}
    want = latest_by_key(rows)
    assert set(got) == set(want)
    for k, r in want.items():
        assert got[k] == r
    assert got[(10, 2, 3)][5] is None
    assert got[(11, 2, 2)][5] != 95_000


def test_lap_stream_restart_loses_and_repeats_nothing(spark, frames, scratch_dir):
    _, laps = frames
    source, store, checkpoint = f"{scratch_dir}/feed", f"{scratch_dir}/store", f"{scratch_dir}/checkpoint"
    land(spark, laps.where("raceId IN (10, 11)"), source, "a")
    lap_stream.merge_lap_corrections(spark, source, store, checkpoint)
    land(spark, laps.where("raceId IN (12, 13)"), source, "b")
    land(spark, laps.where("raceId = 11"), source, "c")
    lap_stream.merge_lap_corrections(spark, source, store, checkpoint)
    got = lap_stream.current_laps(spark, store)
    assert got.count() == len(latest_by_key(lap_rows()))
    assert {tuple(r) for r in got.collect()} == set(latest_by_key(lap_rows()).values())


def test_edge_stream_equals_full_build(spark, frames, scratch_dir):
    results, laps = frames
    source, store, checkpoint = f"{scratch_dir}/feed", f"{scratch_dir}/store", f"{scratch_dir}/checkpoint"
    land(spark, laps.where("recordedAt < '2024-03-01 12:14:00'"), source, "a")
    seen = []
    edge_stream.stream_teammate_lap_deltas(
        spark, source, results, store, checkpoint, on_batch=lambda b, e: seen.append(b)
    )
    land(spark, laps.where("recordedAt >= '2024-03-01 12:14:00'"), source, "b")
    edge_stream.stream_teammate_lap_deltas(spark, source, results, store, checkpoint)
    assert seen == [0]
    assert_same_edges(as_edges(edge_stream.stored_edges(spark, store)), brute_edges(RESULTS, lap_rows()))
