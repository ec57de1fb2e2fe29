"""A quality classifier trained without hand-made labels.

Several simple labellers vote on each document: good, bad, or no opinion. None
is reliable, but how often they agree over the whole corpus shows how far each
can be trusted: expectation-maximisation estimates every labeller's accuracy and,
from these, how likely a document with given votes is good. Such labels of a
bounded sample then train a linear scorer on hashed character shapes, which judges all
documents, also those on which few labellers have an opinion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import Words, chunks, mix
from pitwall.workspace import materialize, new_work_dir

BITS = 10
BUCKETS = 1 << BITS
#: Characters by kind: letters, capitals and digits each count as one; other ASCII characters as themselves.
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[48:58] = 48
_SHAPE[65:91] = 65
_SHAPE[97:123] = _SHAPE[128:] = 97
_CAPITAL, _SYMBOL, _STOP = (np.isin(np.arange(256), [ord(c) for c in chars]) for chars in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "#*$%&|<>", ".?!:;"))
_MARK = np.isin(_SHAPE, [48, 65, 97], invert=True) & (np.arange(256) > 32)
#: How many labellers vote, and how often one is taken to be right and wrong before any vote is seen.
LABELLERS = 7
RIGHT, WRONG = 80, 20
#: No labeller is taken to be worse than this; else the two classes could swap their names.
LEAST = 0.6


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring bounds."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


class _Texts:
    """Measures of some texts that both labellers and scorer use."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, lower=True)
        sizes = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
        self.bounds = np.concatenate(([0], np.cumsum(sizes)))
        self.n_words = self.words.counts()
        self.stutter = self._echo(1)

    def _echo(self, back: int) -> np.ndarray:
        """The share of words that equal the one ``back`` places before."""
        hashes = self.words.hashes
        owner = self.words.owner()
        same = np.zeros(len(hashes))
        same[back:] = (hashes[back:] == hashes[:-back]) & (owner[back:] == owner[:-back])
        return _per_text(same, self.words.offsets) / np.maximum(self.n_words, 1)

    def votes(self) -> np.ndarray:
        """A column for each labeller: 2 good, 0 bad, 1 no opinion. The first tells prose from noise, the others look for one fault each."""
        words, data = np.maximum(self.n_words, 1), self.words.data
        mark = _MARK[data]
        double = mark.copy()
        double[1:] &= mark[:-1]
        double[self.bounds[:-1][np.diff(self.bounds) > 0]] = False  # nothing stands before a text's first character
        capital, symbol, stop, marks, doubles = (
            _per_text(kind, self.bounds) / words for kind in (_CAPITAL[data], _SYMBOL[data], _STOP[data], mark, double))
        echo = self._echo(2)
        prose = (stop > 0.02) & (stop < 0.6) & (capital < 0.8) & (marks < 0.8) & (doubles < 0.15) & (self.stutter < 0.15)
        wild = (capital > 1.2) | (marks > 0.8) | (self.stutter > 0.25) | (doubles > 0.25)
        faults = (symbol > 0.3, capital > 1.5, self.stutter > 0.3, echo > 0.3, doubles > 0.3, marks > 0.45)
        out = np.stack([np.where(prose, 2, np.where(wild, 0, 1)), *(np.where(fault, 0, 1) for fault in faults)], axis=1)
        out[self.n_words == 0] = 1
        return out

    def buckets(self) -> np.ndarray:
        """For each byte, the bucket of the four characters' shapes from there on, zero beyond the text's end."""
        shape = np.concatenate((_SHAPE[self.words.data], np.zeros(3, np.uint64)))
        n = len(shape) - 3
        left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(n)
        grams = shape[:n].copy()
        for i in range(1, 4):
            grams |= np.where(left > i, shape[i : n + i], np.uint64(0)) << np.uint64(8 * i)
        return (mix(grams) >> np.uint64(64 - BITS)).astype(np.int64)


def _patterns(votes: np.ndarray) -> np.ndarray:
    return votes @ 3 ** np.arange(votes.shape[1])


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, part in chunks(batch["text"]):
            yield pa.RecordBatch.from_arrays(
                [batch["place"].slice(at, len(part)), pa.array(_patterns(_Texts(part).votes()))], ["place", "pattern"])


def label_votes(patterns: np.ndarray, times: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How likely each vote pattern stands for a good document, and each labeller's accuracy.

    A labeller with an opinion is right with a chance of its own, whatever the others say. Expectation-maximisation
    finds these chances, starting from labellers that are mostly right. Without votes both classes are equally likely:
    a learned share of good documents would outvote the labellers wherever bad ones are rare.
    """
    votes = patterns[:, None] // 3 ** np.arange(LABELLERS) % 3
    opinion, yes = votes != 1, votes == 2
    accuracy = np.full(LABELLERS, RIGHT / (RIGHT + WRONG))
    for _ in range(rounds):
        odds = np.log(accuracy / (1 - accuracy))
        good = 1 / (1 + np.exp(-np.clip((opinion * np.where(yes, odds, -odds)).sum(axis=1), -50, 50)))
        right = np.where(yes, good[:, None], 1 - good[:, None]) * opinion * times[:, None]
        accuracy = (right.sum(axis=0) + RIGHT) / ((opinion * times[:, None]).sum(axis=0) + RIGHT + WRONG)
        accuracy = np.maximum(accuracy, LEAST)
    return good, accuracy


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, part in chunks(batch["text"]):
            for start in range(0, len(part), 256):
                texts = _Texts(part.slice(start, 256))
                n, sizes = len(texts.n_words), np.diff(texts.bounds)
                owner = np.repeat(np.arange(n), sizes)
                counts = np.bincount(owner * BUCKETS + texts.buckets(), minlength=n * BUCKETS).reshape(n, BUCKETS)
                rows = np.column_stack((counts / np.maximum(sizes, 1)[:, None], texts.stutter)).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch["good"].slice(at + start, n), pa.array([r.tobytes() for r in rows], pa.binary())], ["good", "features"])


def fit_scorer(features: np.ndarray, good: np.ndarray, rounds: int = 2000) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels; both classes count alike."""
    spread = features.std(axis=0) + 1e-3
    scaled = (features / spread).astype(np.float32)
    balance = np.where(good > 0.5, 0.5 / max((good > 0.5).sum(), 1), 0.5 / max((good <= 0.5).sum(), 1))
    weights, bias, speed, push = np.zeros(features.shape[1], np.float32), 0.0, 0.0, 0.0
    step = 4 / max((scaled**2).sum(axis=1).max(initial=0), 1)
    for _ in range(rounds):
        error = balance * (1 / (1 + np.exp(-np.clip(scaled @ weights + bias, -50, 50))) - good)
        speed = 0.9 * speed - step * (error.astype(np.float32) @ scaled + 1e-4 * weights)
        push = 0.9 * push - step * error.sum()
        weights, bias = weights + speed, bias + push
    return weights / spread, bias


def _judge(weights: np.ndarray, bias: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in chunks(batch["text"]):
                texts = _Texts(part)
                mean = _per_text(weights[:-1][texts.buckets()], texts.bounds) / np.maximum(np.diff(texts.bounds), 1)
                score = 1 / (1 + np.exp(-np.clip(mean + weights[-1] * texts.stutter + bias, -50, 50)))
                score[texts.n_words == 0] = 0
                yield pa.RecordBatch.from_arrays([batch["row"].slice(at, len(part)), pa.array(score)], ["row", "score"])

    return run


def score_quality(
    docs: DataFrame, threshold: float = 0.15, train_rows: int = 4000, text_column: str = "text"
) -> DataFrame:
    """Judge every document: a column ``row`` with all columns of ``docs``, ``score`` from 0 to 1, and ``kept``.

    The votes of all documents are counted to learn how good the labellers are. The scorer is fitted on at most
    ``train_rows`` different texts, half of them good if there are enough, drawn from all documents of each kind.

    A text without words, NULL included, scores 0 and is not kept. Repeated rows get the same score. Where the
    labellers see only one kind of document, all documents with words are kept.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    only = docs.select(text.alias("text"), F.xxhash64(F.lit("sample"), text).alias("place"))
    votes = materialize(only.mapInArrow(_vote, "place bigint, pattern bigint"), new_work_dir(docs.sparkSession, "votes"), "votes")
    seen = votes.groupBy("pattern").agg(F.count("*").alias("times")).toPandas()  # bounded: three votes of each labeller
    patterns, times = seen["pattern"].to_numpy(np.int64), seen["times"].to_numpy(np.float64)
    good, _ = label_votes(patterns, times)
    label = dict(zip(patterns.tolist(), good.tolist()))
    picked = [
        votes.where(F.col("pattern").isin(patterns[side].tolist())).distinct().orderBy("place").limit(train_rows // 2).collect()
        for side in (good > 0.7, good < 0.3)
    ]
    if all(picked):
        labels = docs.sparkSession.createDataFrame(
            [(r.place, label[r.pattern]) for rows in picked for r in rows], "place bigint, good double")
        trained = only.join(F.broadcast(labels), "place").dropDuplicates(["place"]).orderBy("place").select("text", "good").mapInArrow(
            _features, "good double, features binary").toPandas()
        weights, bias = fit_scorer(np.stack([np.frombuffer(f, np.float32) for f in trained["features"]]), trained["good"].to_numpy())
    else:
        weights, bias = np.zeros(BUCKETS + 1), 1.0
    whole = docs.select(F.struct("*").alias("row"), text.alias("text"))
    scored = whole.mapInArrow(_judge(weights, bias), f"row {whole.schema['row'].dataType.simpleString()}, score double")
    return scored.withColumn("kept", F.col("score") >= threshold)
