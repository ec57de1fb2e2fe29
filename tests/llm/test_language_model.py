"""The bigram model's scores against a plain-Python model with the same mixture weights."""

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import ngram_lm


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_scores_are_those_of_a_plain_model(spark, monkeypatch, block_bytes):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["The", "the", "cat", "sat", "é", "on", "mat."]) for _ in range(rng.randint(0, 30))) for _ in range(80)]
    texts += [None, "", "  ", texts[0], "never seen"]
    share = np.random.default_rng(1).random((ngram_lm.GROUPS, 3))
    share /= share.sum(axis=1, keepdims=True)
    monkeypatch.setattr(ngram_lm, "mixture_weights", lambda *_: share)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("out", F.col("doc_id") % 5 == 4)
    got = {r.doc_id: r for r in ngram_lm.score_texts(docs, "out", block_bytes=block_bytes).collect()}
    tokens = [[*(t or "").replace("T", "t").split(), None] for t in texts]
    words, pairs = collections.Counter(), collections.Counter()
    for i, t in enumerate(tokens):
        if i % 5 != 4:
            words.update(t)
            pairs.update(zip([None, *t], t))
    total = sum(words.values())
    for i, t in enumerate(tokens):
        score = 0
        for before, word in zip([None, *t], t):
            a, b, c = share[min(words[before].bit_length(), ngram_lm.GROUPS - 1)]
            score += math.log10(a * pairs[before, word] / max(words[before], 1) + b * words[word] / total + c / (len(words) + 1))
        assert got[i].score == pytest.approx(score) and got[i].n_known == sum(words[w] > 0 for w in t)


def test_packed_counts_are_small_and_exact():
    counts = np.array([0, 1, 5, 1 << 40, 3] * 2000)
    raw = ngram_lm._packed(counts)
    assert len(raw) < counts.nbytes / 10 and (ngram_lm._unpacked(raw, len(counts)) == counts).all()
    assert ngram_lm._unpacked(ngram_lm._packed(counts[:0]), 0).size == 0
