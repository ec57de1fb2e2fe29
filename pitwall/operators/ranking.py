"""Ranking a roster from pairwise comparisons that may form cycles.

No sort key exists when comparisons are cyclic, so a roster is ranked by
sorting many seeded random starting orders with the comparison as comparator,
by one fixed swap schedule, and averaging each member's position.

Blocks of trials are spread over tasks. A row holds a roster's members, its n x n swap
table and the numbers of a block's trials. The task draws their starting orders (``functions.starts``)
and runs the swap schedule (``functions.bubble``), each vectorised over the block.
Position counts are summed per block before any shuffle.

A roster is a set of drivers to rank: its size n is small (a season's grid), and
the sort costs n^2 steps per trial. Rosters and trials may be many.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.bubble import sort_trials
from pitwall.functions.columns import round4
from pitwall.functions.starts import starting_orders
from pitwall.operators.chains import compare_pairs

BLOCK_TRIALS = 2_500
TRIALS_PER_TASK = 400_000


def roster_members(rosters: DataFrame) -> DataFrame:
    """rosterId, members (distinct driverIds, ascending), n."""
    return (
        rosters.groupBy("rosterId")
        .agg(F.array_sort(F.collect_set("driverId")).alias("members"))
        .select("rosterId", "members", F.size("members").alias("n"))
    )


def roster_pairs(members: DataFrame) -> DataFrame:
    """Every ordered pair of different members of each roster: rosterId, source, target."""
    a = members.select("rosterId", F.explode("members").alias("source"))
    b = members.select("rosterId", F.explode("members").alias("target"))
    return a.join(b, "rosterId").where(F.col("source") != F.col("target"))


def comparison_matrix(members: DataFrame, edges: DataFrame, extra_hops: int = 1) -> DataFrame:
    """All ordered member pairs of each roster with their chained comparison.

    Out: rosterId, source, target, delta (NULL when no chain exists or a member
    has no edge). Each distinct (source, target) is searched once, however many
    rosters share it.
    """
    pairs = roster_pairs(members)
    asked = pairs.select("source", "target").distinct().withColumn("extraHops", F.lit(int(extra_hops)))
    compared = compare_pairs(asked, edges).select("source", "target", "delta")
    return pairs.join(compared, ["source", "target"], "left").select("rosterId", "source", "target", "delta")


def swap_tables(members: DataFrame, matrix: DataFrame) -> DataFrame:
    """Per roster: members and a flat n x n table, true where member i before j swaps.

    A swap happens when the comparison rounded to 4 decimals is > 0. Equal
    members, ties and pairs whose chains have no timed gap never swap.
    Out: rosterId, members, n, swap.
    """
    idx = members.select("rosterId", "n", F.posexplode("members").alias("i", "source"))
    jdx = members.select("rosterId", F.posexplode("members").alias("j", "target"))
    cells = (
        idx.join(jdx, "rosterId")
        .join(matrix, ["rosterId", "source", "target"], "left")
        .select(
            "rosterId",
            (F.col("i") * F.col("n") + F.col("j")).alias("cell"),
            F.coalesce((F.col("source") != F.col("target")) & (round4("delta") > 0), F.lit(False)).alias("flip"),
        )
    )
    tables = cells.groupBy("rosterId").agg(
        F.array_sort(F.collect_list(F.struct("cell", "flip"))).alias("_cells")
    )
    return members.join(tables, "rosterId").select(
        "rosterId",
        "members",
        "n",
        F.transform("_cells", lambda c: c["flip"]).alias("swap"),
    )


def _blocks(tables: DataFrame, trials: Column) -> DataFrame:
    """One row per roster and block of its ``trials``, with the block's trials ``low`` to ``high`` - 1, spread over enough tasks."""
    total = tables.agg(F.sum(trials)).first()[0] or 0
    tasks = max(1, tables.sparkSession.sparkContext.defaultParallelism, total // TRIALS_PER_TASK)
    blocks = tables.select(
        "*", trials.cast("bigint").alias("_trials"), F.explode(F.sequence(F.lit(0), F.ceil(trials / BLOCK_TRIALS).cast("int") - 1)).alias("block"))
    low = (F.col("block") * F.lit(BLOCK_TRIALS)).cast("bigint")
    return blocks.withColumns({"low": low, "high": F.least(low + BLOCK_TRIALS, "_trials")}).drop("_trials").repartition(tasks, "rosterId", "block")


def _each_block(batches):
    """The blocks of trials in ``batches``: their row, the members and, where there is one, the swap table."""
    for batch in batches:
        for row in batch.to_pylist():
            members = np.asarray(row["members"], dtype=np.int64)
            swap = row.get("swap")
            yield row, members, None if swap is None else np.asarray(swap, dtype=bool).reshape(len(members), len(members))


def _seeded_orders_kernel(seed: int):
    def kernel(batches):
        for row, members, swap in _each_block(batches):
            trials = np.arange(row["low"], row["high"])
            orders = starting_orders(members, trials, seed)
            if swap is not None:
                orders = sort_trials(orders, swap)
            offsets = np.arange(len(trials) + 1, dtype=np.int32) * len(members)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(trials), row["rosterId"], dtype=np.int64)),
                    pa.array(trials.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(members[orders].reshape(-1))),
                ],
                names=["rosterId", "trial", "ordering"],
            )

    return kernel


def trial_orders(members: DataFrame, trials: int = 100_000, seed: int = 42) -> DataFrame:
    """Seeded starting order of every roster for every trial.

    Trial i orders the members by the lower-case hex md5 of '<seed>:<i>:<driverId>',
    then by driverId. Out: rosterId, trial, ordering.
    """
    return _blocks(members.select("rosterId", "members"), F.lit(int(trials))).mapInArrow(
        _seeded_orders_kernel(int(seed)), "rosterId bigint, trial int, ordering array<bigint>"
    )


def _runs(roster_ids: np.ndarray):
    """Start and end of each run of equal rosterIds."""
    if len(roster_ids) == 0:
        return []
    cuts = np.flatnonzero(np.diff(roster_ids)) + 1
    starts = np.concatenate(([0], cuts))
    ends = np.concatenate((cuts, [len(roster_ids)]))
    return list(zip(starts.tolist(), ends.tolist()))


def _with_tables(batches):
    """Yield (batch, per-run tables) remembering each roster's members and swap table."""
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        rid = batch.column("rosterId").to_numpy(zero_copy_only=False)
        members_col = batch.column("_members")
        swap_col = batch.column("_swap")
        runs = []
        for start, end in _runs(rid):
            key = int(rid[start])
            if members_col[start].is_valid:
                mem = np.asarray(members_col[start].as_py(), dtype=np.int64)
                n = len(mem)
                sw = np.asarray(swap_col[start].as_py(), dtype=bool).reshape(n, n)
                known[key] = (mem, sw)
            runs.append((key, start, end, *known[key]))
        yield batch, runs


def _orders_of(batch, start: int, end: int, n: int) -> np.ndarray:
    col = batch.column("_order").slice(start, end - start)
    flat = col.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(end - start, n)


def _sorted_orders_kernel(batches):
    for batch, runs in _with_tables(batches):
        ids, trials, values = [], [], []
        for key, start, end, mem, sw in runs:
            done = sort_trials(_orders_of(batch, start, end, len(mem)), sw)
            ids.append(np.full(end - start, key, dtype=np.int64))
            trials.append(batch.column("trial").slice(start, end - start).to_numpy(zero_copy_only=False))
            values.append(mem[done].reshape(-1))
        if not runs:
            continue
        n_per = [len(r[3]) for r in runs]
        counts = np.concatenate([np.full(r[2] - r[1], k, dtype=np.int32) for r, k in zip(runs, n_per)])
        offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate(ids)),
                pa.array(np.concatenate(trials).astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values))),
            ],
            names=["rosterId", "trial", "ordering"],
        )


def _count_kernel(starts):
    """Count how often each member ends at each position; ``starts`` gives the starting orders of a block."""

    def kernel(batches):
        for row, members, swap in _each_block(batches):
            n = len(members)
            done = sort_trials(starts(row, members), swap)
            counts = np.bincount((done * n + np.arange(n)).ravel(), minlength=n * n).reshape(n, n)
            member, position = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(member), row["rosterId"], dtype=np.int64)),
                    pa.array(members[member]),
                    pa.array(position.astype(np.int32)),
                    pa.array(counts[member, position]),
                ],
                names=["rosterId", "driverId", "position", "trials"],
            )

    return kernel


def _position_counts(tables: DataFrame, trials: Column, starts) -> DataFrame:
    """How many trials put each member at each position, counted inside each task per block of trials, then summed."""
    partial = _blocks(tables, trials).mapInArrow(
        _count_kernel(starts), "rosterId bigint, driverId bigint, position int, trials bigint"
    )
    return partial.groupBy("rosterId", "driverId", "position").agg(F.sum("trials").alias("trials"))


def comparator_sort(tables: DataFrame, trials: int = 100_000, seed: int = 42) -> DataFrame:
    """Every seeded trial of every roster, sorted by the swap schedule.

    tables: the output of ``swap_tables``.
    Out: rosterId, trial, ordering (a permutation of the members).
    """
    return _blocks(tables.select("rosterId", "members", "swap"), F.lit(int(trials))).mapInArrow(
        _seeded_orders_kernel(int(seed)), "rosterId bigint, trial int, ordering array<bigint>"
    )


def sort_orders(orders: DataFrame, tables: DataFrame) -> DataFrame:
    """Given starting orders, sorted by the swap schedule.

    orders: rosterId, trial, ordering (each member once; anything else fails).
    tables: the output of ``swap_tables``; orders of rosters without a table are left out.
    Out: rosterId, trial, ordering.
    """
    rows = orders.select("rosterId", F.col("trial").cast("int"), "ordering").join(tables, "rosterId")
    complete = F.array_sort("ordering") == F.array_sort("members")
    places = F.transform("ordering", lambda m: (F.array_position("members", m) - 1).cast("int"))
    wrong = F.raise_error(F.format_string("order %d of roster %d does not hold each member once", "trial", "rosterId"))
    return rows.select(
        "rosterId", "trial", F.when(complete, places).otherwise(wrong.cast("array<int>")).alias("_order"),
        F.col("members").alias("_members"), F.col("swap").alias("_swap"),
    ).mapInArrow(_sorted_orders_kernel, "rosterId bigint, trial int, ordering array<bigint>")


def trial_positions(sorted_orders: DataFrame) -> DataFrame:
    """One row per (rosterId, trial, driverId): its zero-based position after the sort."""
    return sorted_orders.select(
        "rosterId", "trial", F.posexplode("ordering").alias("position", "driverId")
    ).select("rosterId", "trial", "driverId", F.col("position").cast("int"))


def position_frequencies(tables: DataFrame, trials: int = 100_000, seed: int = 42) -> DataFrame:
    """How many seeded trials put each member at each position: rosterId, driverId, position, trials."""
    seed = int(seed)
    return _position_counts(
        tables, F.lit(int(trials)), lambda row, members: starting_orders(members, np.arange(row["low"], row["high"]), seed))


def spread_from_frequencies(freq: DataFrame) -> DataFrame:
    """Mean, sample standard deviation, best and worst position from position counts.

    Sums stay exact integers until the final division.
    Out: rosterId, driverId, meanPosition, stddevPosition, minPosition, maxPosition.
    """
    p = F.col("position").cast("bigint")
    agg = freq.groupBy("rosterId", "driverId").agg(
        F.sum("trials").alias("_n"),
        F.sum(p * F.col("trials")).alias("_s"),
        F.sum(p * p * F.col("trials")).alias("_ss"),
        F.min("position").alias("minPosition"),
        F.max("position").alias("maxPosition"),
    )
    n = F.col("_n").cast("double")
    var_num = (F.col("_n") * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double")
    return agg.select(
        "rosterId",
        "driverId",
        (F.col("_s").cast("double") / n).alias("meanPosition"),
        F.when(F.col("_n") > 1, F.sqrt(F.greatest(var_num, F.lit(0.0)) / (n * (n - 1)))).alias("stddevPosition"),
        F.col("minPosition").cast("int"),
        F.col("maxPosition").cast("int"),
    )


def mean_positions(tables: DataFrame, trials: int = 100_000, seed: int = 42) -> DataFrame:
    """Average sorted position of each member over the seeded trials: rosterId, driverId, meanPosition."""
    return spread_from_frequencies(position_frequencies(tables, trials, seed)).select(
        "rosterId", "driverId", "meanPosition"
    )


def uniform_trials_needed(n: int, members_total: int, tolerance: float = 0.05, failure: float = 0.001) -> int:
    """Trials so that every sampled mean is within ``tolerance`` with probability 1 - ``failure``.

    Positions lie in [0, n-1]; Hoeffding's bound with a union bound over all
    ``members_total`` estimated values.
    """
    if n <= 1:
        return 1
    spread = (n - 1) ** 2
    return int(math.ceil(spread * math.log(2 * max(members_total, 1) / failure) / (2 * tolerance**2)))


def expected_positions(tables: DataFrame, seed: int = 7, tolerance: float = 0.05, failure: float = 0.001) -> DataFrame:
    """Estimate each member's expected sorted position over uniformly random starts.

    Each roster gets enough independent uniform trials, by its own size, for Hoeffding's bound to
    hold ``tolerance`` for every member at once with probability 1 - ``failure``.
    Starts are drawn inside tasks from a generator seeded by (seed, roster,
    block). Out: rosterId, driverId, expectedPosition.
    """
    sizes = tables.groupBy("n").agg(F.sum("n").alias("members")).collect()  # a row for each size of roster
    members_total = sum(row["members"] for row in sizes)
    needed = {0: 1} | {row["n"]: uniform_trials_needed(row["n"], members_total, tolerance, failure) for row in sizes}
    trials = F.create_map(*[F.lit(v) for pair in needed.items() for v in pair])[F.col("n")]
    seed = int(seed)

    def uniform(row, members):
        rng = np.random.default_rng([seed, row["rosterId"] & 0x7FFFFFFF, row["block"]])
        return np.argsort(rng.random((row["high"] - row["low"], len(members))), axis=1)

    counts = _position_counts(tables.withColumn("_needed", trials), F.col("_needed"), uniform)
    return spread_from_frequencies(counts).select("rosterId", "driverId", F.col("meanPosition").alias("expectedPosition"))
