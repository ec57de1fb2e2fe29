"""The exact similarity join against a comparison of all pairs, on made-up texts."""

import random

import pytest

from pitwall.llm import jaccard_join
from pitwall.llm.jaccard_join import jaccard_groups

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _texts():
    """Families around one text each, some of pages just too far apart, with a line that all share, and odd texts."""
    rng = random.Random(11)
    word = lambda: f"W{rng.randrange(10**6)}é"
    line = " ".join(word() for _ in range(30))
    texts = []
    for edits, members, length in ((1, 12, 120), (3, 30, 150), (5, 30, 150), (9, 25, 200), (1, 6, 9)):
        base = [word() for _ in range(length)]
        for _ in range(members):
            edited = list(base)
            for _ in range(rng.randint(0, edits)):
                edited[rng.randrange(length)] = word()
            texts.append(" ".join(edited) + (f"\n{line}" if rng.random() < 0.3 else ""))
    texts += [" ".join(word() for _ in range(rng.randint(1, 90))) + "\t" + line for _ in range(20)]
    return [*texts, texts[0], texts[0].upper().replace("É", "é"), texts[40] + " ", None, None, "", " \n", "one", "One", "one two", "a " * 300, "a " * 301]


def _plain(texts, shingle):
    sets = []
    for text in texts:
        w = (text or "").encode().translate(LOWER).split()
        sets.append({tuple(w[i : i + shingle]) for i in range(max(len(w) - shingle + 1, 1))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("shingle, block", [(5, 512), (5, 4), (2, 8)])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, shingle, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(_texts())], "doc_id long, text string, node int, pivot int").repartition(4)
    assert sorted(map(tuple, jaccard_groups(docs, shingle).collect())) == _plain(_texts(), shingle)


def test_rows_without_or_with_equal_ids(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(None, long), (None, long + " more"), (7, "other text here"), (7, long), (8, "nothing alike"), (None, "alone"), (None, None)]
    got = jaccard_groups(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 96, 7), (None, 97, 7), (7, 1, 7), (7, 96, 7), (8, 1, 8), (None, 1, None), (None, 0, None)], key=str)


def test_no_documents(spark):
    assert jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
