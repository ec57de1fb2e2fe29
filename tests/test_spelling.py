"""Suggestions for mistyped labels, against a comparison with every driver. The labels are made up for the tests."""

import random
import unicodedata

import pytest

from pitwall.operators.spelling import nearest_labels
from pitwall.plans import lookups


def fold(label):
    return unicodedata.normalize("NFC", label.lower()).strip(" ")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute(typed, known, most):
    out = set()
    for label in typed:
        found = [(edits(fold(label), fold(ref)), driver, ref) for driver, ref in known if ref is not None]
        distance, driver, ref = min(found)
        if distance <= most:
            out.add((label, driver, ref, distance))
    return out


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_suggestions_match_a_comparison_with_every_driver(spark, most):
    rng = random.Random(most)
    word = lambda longest: "".join(rng.choice("abcé") for _ in range(rng.randrange(longest)))
    known = [(i, word(9)) for i in range(60)] + [(3, "Élan Vital"), (99, None), (98, "x" * 3_000)]
    typed = {word(9) for _ in range(80)} | {" ÉLAN vitall ", "x" * 2_999 + "y", "nothing like it"}
    frame = spark.createDataFrame([(t,) for t in typed] + [(None,)], "typedRef string")
    got = nearest_labels(frame, spark.createDataFrame(known, "driverId bigint, driverRef string"), most)
    assert {tuple(r) for r in got.collect()} == brute(typed, known, most)


def test_failed_labels_are_counted_once_a_request(spark, scratch_dir):
    requests = [("ann", "bob"), ("an", "an"), ("an", "ann"), ("zzzzzz", None), ("ANN ", "bob")]
    spark.createDataFrame(requests, "fromRef string, toRef string").write.parquet(f"{scratch_dir}/comparison_requests")
    spark.createDataFrame([(5, "ann"), (4, "bob"), (6, "ann")], "driverId bigint, driverRef string").write.parquet(f"{scratch_dir}/drivers")
    got = {tuple(r) for r in lookups.suggest_driver_refs(spark, scratch_dir).collect()}
    assert got == {("an", 2, 5, "ann", 1), ("zzzzzz", 1, None, None, None), ("ANN ", 1, 5, "ann", 0)}
