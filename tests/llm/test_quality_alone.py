"""A text's quality measures do not depend on the texts beside it."""

import random

import numpy as np
import pyarrow as pa

from pitwall.llm.quality import _Texts, _per_text


def test_measures_stay_the_same_in_any_company():
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["fell", "Fell", "!!", "a.", "é", "$5", "--"]) for _ in range(rng.randint(0, 6))) for _ in range(200)]
    texts += ["fell", "fell", "!", "!?", None, "", " "]
    weight = np.random.default_rng(0).random(1 << 20)

    def measures(some):
        found = _Texts(pa.array(some, pa.string()))
        sums = _per_text(weight[found.buckets() % len(weight)], found.bounds)
        return [(*v, round(s, 9), e) for v, s, e in zip(found.votes().tolist(), sums, found.stutter)]

    alone = [measures([t])[0] for t in texts]
    assert measures(texts) == alone
    assert measures(texts[::-1]) == alone[::-1]
