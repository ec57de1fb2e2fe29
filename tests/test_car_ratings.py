"""Car ratings checked against every single comparison. The races are made up for the tests."""

import random
from collections import defaultdict

import pytest

from pitwall.plans import ratings
from pitwall.streaming.laps import LAP_SCHEMA
from tests.conftest import edge_frame
from tests.test_streaming import at

CARS = [(r, c, d) for r in (1, 2, 3) for c, d in [(10, 1), (10, 2), (20, 3), (20, 4), (30, 8), (30, 9), (None, 5)]] + [(2, 30, 1), (3, 20, 6), (3, 20, 6)]
EDGES = [(1, 2, 50, -30.0), (2, 3, 20, 10.0), (3, 4, 40, 80.0), (5, 6, 9, 1.0), (8, 9, 30, 12.0), (4, 5, 5, 7.0)]


def feed():
    rng = random.Random(4)
    rows = [(r, d, lap, 1, None, rng.choice([None, *range(80_000, 90_000, 7)]), at(lap)) for r in (1, 2, 3) for d in (1, 2, 3, 4, 5, 6, 8, 9) for lap in range(6)]
    late = [(r, d, lap, 1, None, rng.randrange(80_000, 90_000), at(500 + lap)) for r, d, lap, *_ in rows[::5]]
    return rows + late + rows[::7]


def test_cars_are_compared_lap_by_lap(spark, scratch_dir):
    laps_done = {(r, c, d): 3 + (d + r) % 3 for r, c, d in CARS}
    frames = {
        "race_results": spark.createDataFrame([(r, c, d, laps_done[r, c, d]) for r, c, d in CARS], "raceId bigint, constructorId bigint, driverId bigint, laps int"),
        "lap_times": spark.createDataFrame(feed(), LAP_SCHEMA),
        "race_series": spark.createDataFrame([(1, 7), (2, 7), (3, 7), (3, None)], "raceId bigint, seriesId bigint"),
        "races": spark.createDataFrame([(1, 2001), (2, 2001), (3, 2002)], "raceId bigint, year int"),
        "constructors": spark.createDataFrame([(10, "ten"), (20, "twenty")], "constructorId bigint, name string"),
        "drivers": spark.createDataFrame([(1, "one")], "driverId bigint, driverRef string"),
    }
    for name, df in frames.items():
        df.write.parquet(f"{scratch_dir}/{name}")
    edge_frame(spark, EDGES).write.parquet(f"{scratch_dir}/edges")
    rated = {r.driverId: r for r in ratings.driver_pace_ratings(spark, scratch_dir, f"{scratch_dir}/edges").collect()}

    latest = {}
    for r, d, lap, _, _, ms, when in feed():
        if (r, d, lap) not in latest or when > latest[r, d, lap][0]:
            latest[r, d, lap] = when, ms
    entries = [e for e in CARS if e[1] is not None and CARS.count(e) == 1]
    paces = [(r, lap, c, d, latest[r, d, lap][1] - rated[d].rating) for r, c, d in entries for lap in range(1, laps_done[r, c, d] + 1)
             if latest.get((r, d, lap), (0, None))[1] is not None]
    gaps = defaultdict(list)
    for r, lap, c, d, pace in paces:
        for r2, lap2, c2, d2, other in paces:
            if (r, lap) == (r2, lap2) and c != c2 and d != d2 and rated[d].componentId == rated[d2].componentId:
                gaps[7, 2001 if r < 3 else 2002, c].append(pace - other)

    got = {(r.seriesId, r.year, r.constructorId): r for r in ratings.season_car_ratings(spark, scratch_dir, f"{scratch_dir}/edges").collect()}
    assert set(got) == set(gaps) and {r.constructorName for r in got.values()} <= {"ten", "twenty", None}
    for key, want in gaps.items():
        assert got[key].comparisons == len(want)
        assert got[key].gapPerLap == pytest.approx(sum(want) / len(want), abs=1e-6)
