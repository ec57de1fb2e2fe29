"""Source divergence against a plain count in Python, on made-up texts."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import source_terms
from pitwall.llm.source_terms import Terms, rates, source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _texts(n, seed):
    rng = random.Random(seed)
    words = [rng.choice(["", "Éa", "prefixprefix", "ab"]) + "".join(rng.choice("abcXYZé") for _ in range(rng.randint(1, 11))) for _ in range(60)]
    return [rng.choice([" ", "-", "7"]).join(rng.choice(words) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def test_runs_hold_every_word_once():
    texts = [*_texts(30, 1), None, "", "a", "a" * 5000, "a" * 5000 + "b", "12 34", "endsHere", "startsHere", "x y"]
    terms = Terms(pa.array(["skipped", *texts]).slice(1))
    order, cuts = terms.runs()
    found = dict(zip(terms.texts(order[cuts[:-1]]).to_pylist(), np.diff(cuts).tolist()))
    assert len(found) == len(cuts) - 1
    assert found == collections.Counter(w for t in texts for w in TERM.findall(_lower(t or "")))
    assert list(found) == sorted(found, key=str.encode)


def test_rates_are_exact():
    counts, total, terms = np.array([0, 5, 10**15]), np.int64(10**15), 7
    assert rates(counts, total, terms).tolist() == [1 + 10**9 * (c + 1) // (10**15 + 7) for c in counts.tolist()]


def _plain(rows, top):
    docs = [(lang or "", source or "", collections.Counter(TERM.findall(_lower(text or "")))) for text, lang, source in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        seen = collections.Counter(t for g, _, c in docs if g == lang for t in c)
        kept = {t for t, n in seen.items() if n >= 3}
        counts = {s: collections.Counter() for g, s, _ in docs if g == lang}
        for g, s, c in docs:
            if g == lang:
                counts[s].update({t: n for t, n in c.items() if t in kept})
        p = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept}
        own, whole = {s: p(c) for s, c in counts.items()}, p(sum(counts.values(), collections.Counter()))
        f = lambda a, b: (a - b) ** 2 // b
        for s in counts:
            pairs = [(-sum(f(own[s][t], own[o][t]) for t in kept), o) for o in counts if o != s]
            terms = [(-f(own[s][t], whole[t]), t.encode()) for t in kept if counts[s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, i if part == "pair" else i.decode(), -v, n + 1) for n, (v, i) in enumerate(items)}
    return out


@pytest.mark.parametrize("shard_rows", [40, 10**6])
def test_divergences_match_a_plain_count(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(source_terms, "SHARD_ROWS", shard_rows)
    rng = random.Random(2)
    rows = [(t, rng.choice(["en", "en", "de", None]), rng.choice(["hot", "hot", "b", "é", None])) for t in _texts(150, 3)]
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("one", "fr", "b"), ("One one", "fr", "b"), *[rows[0]] * 5]
    docs = spark.createDataFrame([(*r, "t", 1) for r in rows], "text string, lang string, source string, term string, n int").repartition(5)
    got = source_divergence(docs, top=10).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _plain(rows, 10)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
