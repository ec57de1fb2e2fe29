"""The streamed lap problems checked against the whole feed at once. All rows are made up for the tests."""

import pytest

from pitwall.plans.edges import lap_feed_issues
from pitwall.streaming import lap_issues, runs
from pitwall.streaming.laps import LAP_SCHEMA
from tests.test_streaming import RESULTS, RESULTS_SCHEMA, at, lap_rows, land


def feed():
    """Lap rows with repeats, corrections, missing times and keys, and races without results."""
    odd = [
        (99, 1, 1, 1, None, 90_000, at(1)), (None, 1, 1, 1, None, 90_000, at(1)), (None, 1, 1, 1, None, 90_000, at(1)),
        (10, None, 1, 1, None, None, at(1)), (10, 1, None, 1, None, 5, at(1)), (10, 1, 9, 1, None, 5, at(1)),
    ]
    rows = lap_rows() + odd
    return rows + rows[::5]


def plain(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def brute_issues(rows):
    laps = {}
    for _, race, driver, _, n in RESULTS:
        laps[race, driver] = max(n, laps.get((race, driver), n))
    by_key = {}
    for r in rows:
        by_key.setdefault(r[:3], []).append(r)
    out = []
    for (race, driver, lap), same in by_key.items():
        entry = laps.get((race, driver))
        found = {
            "repeated": len(set(same)) < len(same),
            "corrected": len({r[5] for r in same}) > 1,
            "beyond_laps": entry is not None and lap is not None and lap > entry,
            "no_entry": entry is None,
            "null_time": any(r[5] is None for r in same),
        }
        out += [(race, driver, lap, issue, len(same)) for issue, yes in found.items() if yes]
    return sorted(out, key=repr)


@pytest.mark.parametrize("merged", [True, False])
@pytest.mark.parametrize("cuts", [1, 5])
def test_problems_do_not_depend_on_how_the_feed_is_cut(spark, scratch_dir, monkeypatch, cuts, merged):
    if not merged:
        monkeypatch.setattr(runs, "_due", lambda _: 1)
    results = spark.createDataFrame(RESULTS, RESULTS_SCHEMA)
    rows = feed()
    store = f"{scratch_dir}/store"
    for batch in range(cuts):
        part = spark.createDataFrame(rows[batch::cuts], LAP_SCHEMA)
        lap_issues.report_batch(spark, part, results, store, batch)
    assert plain(lap_issues.current_issues(spark, store)) == brute_issues(rows)
    assert plain(lap_feed_issues(spark.createDataFrame(rows, LAP_SCHEMA), results)) == brute_issues(rows)


def test_a_correction_is_reported_by_the_batch_that_brings_it(spark, scratch_dir):
    results = spark.createDataFrame(RESULTS, RESULTS_SCHEMA)
    first, other, late = (10, 1, 1, 1, None, 90_000, at(1)), (11, 1, 1, 1, None, 91_000, at(2)), (10, 1, 1, 1, None, 89_000, at(9_999))
    for batch, row in enumerate([first, other, late]):
        lap_issues.report_batch(spark, spark.createDataFrame([row], LAP_SCHEMA), results, scratch_dir, batch)
    reports = [plain(lap_issues.batch_report(spark, scratch_dir, b)) for b in range(3)]
    assert reports == [[], [], [(10, 1, 1, "corrected", 2)]]


@pytest.mark.parametrize("stop", [1, 2, 3, 4])
def test_a_stopped_batch_is_neither_lost_nor_repeated(spark, scratch_dir, monkeypatch, stop):
    """The second batch stops before or after each of its two writes, then the stream starts again."""
    results = spark.createDataFrame(RESULTS, RESULTS_SCHEMA)
    rows = feed()
    source, store, checkpoint = f"{scratch_dir}/feed", f"{scratch_dir}/store", f"{scratch_dir}/checkpoint"
    land(spark, spark.createDataFrame(rows[::2], LAP_SCHEMA), source, "a")
    lap_issues.stream_lap_feed_issues(spark, source, results, store, checkpoint)
    land(spark, spark.createDataFrame(rows[1::2], LAP_SCHEMA), source, "b")
    steps = []

    def stopping(*args):
        for write in (False, True):
            if write:
                runs.add_batch(*args)
            steps.append(write)
            if len(steps) == stop:
                raise RuntimeError("stopped by the test")

    with monkeypatch.context() as m:
        m.setattr(lap_issues, "add_batch", stopping)
        with pytest.raises(Exception, match="stopped by the test"):
            lap_issues.stream_lap_feed_issues(spark, source, results, store, checkpoint)
    lap_issues.stream_lap_feed_issues(spark, source, results, store, checkpoint)
    assert plain(lap_issues.current_issues(spark, store)) == brute_issues(rows)


def test_runs_stay_few_and_hold_every_batch(spark, scratch_dir):
    table, schema = f"{scratch_dir}/table", "id bigint, n bigint"
    total = lambda df: df.groupBy("id").agg({"n": "sum"}).toDF("id", "n")
    for batch in range(12):
        rows = spark.range(batch, batch + 3).selectExpr("id", "1L AS n")
        runs.add_batch(rows, table, batch, schema, ["id"], total)
        runs.add_batch(rows, table, batch, schema, ["id"], total)
    live = runs.live_runs(spark, table)
    assert len(live) <= 4
    assert [r.first for r in live[1:]] == [r.last + 1 for r in live[:-1]] and live[0].first == 0 and live[-1].last == 11
    counts = {r["id"]: r["n"] for r in total(runs.read_runs(spark, live, schema)).collect()}
    assert counts == {i: sum(b <= i < b + 3 for b in range(12)) for i in range(14)}
