"""Starting orders and sorts of whole blocks of trials, against plain Python."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pitwall.functions.bubble import sort_trials
from pitwall.operators import ranking


@pytest.mark.parametrize("n", [0, 1, 2, 7, 40])
def test_a_block_is_sorted_as_each_trial_alone(n):
    rng = np.random.default_rng(n)
    swap = rng.random((n, n)) < 0.5
    orders = np.argsort(rng.random((30, n)), axis=1)
    expected = orders.tolist()
    for order in expected:
        for end in [e for _ in range(3) for e in range(n, 1, -1)]:
            for j in range(end - 1):
                if swap[order[j], order[j + 1]]:
                    order[j], order[j + 1] = order[j + 1], order[j]
    assert sort_trials(orders, swap).tolist() == expected


def test_each_roster_gets_blocks_for_its_own_trials(spark):
    rosters = spark.createDataFrame([(1, 1), (2, ranking.BLOCK_TRIALS + 1)], "rosterId bigint, needed bigint")
    rows = ranking._blocks(rosters, F.col("needed")).orderBy("rosterId", "block").select("rosterId", "low", "high").collect()
    size = ranking.BLOCK_TRIALS
    assert [tuple(r) for r in rows] == [(1, 0, 1), (2, 0, size), (2, size, size + 1)]
