"""Scoring texts with an interpolated bigram model of the corpus itself.

The probability of a word after another mixes three estimates: how often the
pair follows the first word, how often the word occurs at all, and an equal
chance for every word known. How far the pair's estimate can be trusted depends
on how often its first word was seen, so each power of two of that count has
mixture weights of its own. The weights are learned by expectation-maximisation
(deleted interpolation): a part of the training texts is taken out of the
counts, and the weights that predict that part best are kept. The final model
counts all training texts.

Counts cover all training texts and never leave the executors. Blocks of documents send
their distinct words and pairs to one task per hash range, and get back the
totals in the same order. What is sent is written so that the shuffle's own compression works well on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.blocks import Key, block_count, block_of, range_of, stretches
from pitwall.llm.words import Words, chunks, mix
from pitwall.workspace import materialize, new_work_dir

#: Roles of a text: counted; counted in the end but taken out to learn the weights; only scored.
COUNTED, WEIGHED, SCORED = 0, 1, 2
WORD, PAIR = 0, 1
#: The hash of a text's end, which is a token, and also the context of its first word.
END = np.uint64(0x1F83D9ABFB41BD6B)
#: Context counts fall into this many groups, by powers of two.
GROUPS = 40
#: Text in one block. A task holds a block, its distinct pairs and their counts.
BLOCK_BYTES = 12 << 20
#: Ranges of the key space for each full block. All counts of one range meet in one task, about a third as many as a block sends.
RANGES_PER_BLOCK = 3
#: Steps of the base-2 logarithm in which estimates are grouped to learn the weights.
STEPS = 8


def _parts(docs: pa.Table) -> Iterator[tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]]:
    """For some texts at a time: the keys of their words and of the pairs these end, tokens per text, and roles."""
    role = docs["role"].to_numpy()
    for start, part in chunks(docs["text"].combine_chunks()):
        found = Words(part, lower=True)
        ends = found.offsets[1:] + np.arange(len(part))
        tokens = np.full(len(found.hashes) + len(part), END, dtype=np.uint64)
        inner = np.ones(len(tokens), dtype=bool)
        inner[ends] = False
        tokens[inner] = found.hashes
        pairs = mix(np.concatenate(([END], tokens[:-1])) * np.uint64(0xD6E8FEB86659FD93) + tokens)
        yield {WORD: tokens, PAIR: pairs}, found.counts() + 1, role[start : start + len(part)]


def _distinct(docs: pa.Table, kind: int, count: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """The distinct keys of a block in order and, if asked for, how often each role has them (counted, weighed)."""
    keys, roles = [np.empty(0, np.uint64)], [np.empty(0, np.uint8)]
    for found, sizes, role in _parts(docs):
        keys.append(found[kind] if count else np.unique(found[kind]))
        roles.append(np.repeat(role.astype(np.uint8), sizes) if count else roles[0])
    keys = np.concatenate(keys)
    if not count:
        return np.unique(keys), None
    order = np.argsort(keys)
    keys, roles = keys[order], np.concatenate(roles)[order]
    cuts = stretches(keys)
    sums = [np.diff(np.concatenate(([0], np.cumsum(roles == r)))[cuts]) for r in (COUNTED, WEIGHED)]
    return keys[cuts[:-1]], np.stack(sums, axis=1)


def _write(values: np.ndarray) -> bytes:
    """64-bit numbers with all their first bytes in front, then all second ones: small numbers leave long runs of zeros."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _read(raw: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw.as_buffer(), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


_SENT = "range int, block int, kind int, keys binary, counts binary"
_SENT_TYPES = pa.schema([("range", pa.int32()), ("block", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def _send(n: int):
    """A block's distinct keys, as differences from the one before, and their counts, by range."""

    def run(key: Key, docs: pa.Table) -> pa.Table:
        out = []
        for kind in (WORD, PAIR):
            keys, counts = _distinct(docs, kind, count=True)
            ranges = range_of(keys, n)
            cuts = stretches(ranges)
            for low, high in zip(cuts[:-1], cuts[1:]):
                steps = np.diff(keys[low:high], prepend=np.uint64(0))
                out.append((int(ranges[low]), key[0].as_py(), kind, _write(steps), _write(counts[low:high])))
        return pa.Table.from_pylist([dict(zip(_SENT_TYPES.names, row)) for row in out], _SENT_TYPES)

    return run


def _merge(key: Key, table: pa.Table) -> pa.Table:
    """Total counts of a range's keys, for each block in the order of its keys.

    One more row, for block -1, holds how many distinct words training has in this range.
    """
    out, known = [], 0
    for kind in (WORD, PAIR):
        rows = table.filter(pc.equal(table["kind"], kind))
        if not rows.num_rows:
            continue
        keys = [np.cumsum(_read(v).view(np.uint64)) for v in rows["keys"]]
        bounds = np.cumsum([0, *map(len, keys)])
        keys = np.concatenate(keys)
        counts = np.concatenate([_read(v) for v in rows["counts"]]).reshape(-1, 2)
        order = np.argsort(keys)
        cuts = stretches(keys[order])
        del keys
        totals = np.add.reduceat(counts[order], cuts[:-1], axis=0)
        if kind == WORD:
            known = int((totals.sum(axis=1) > 0).sum())
        counts[order] = np.repeat(totals, np.diff(cuts), axis=0)
        for i, block in enumerate(rows["block"].to_pylist()):
            out.append((key[0].as_py(), block, kind, None, _write(counts[bounds[i] : bounds[i + 1]])))
    out.append((key[0].as_py(), -1, WORD, None, _write(np.array([known]))))
    return pa.Table.from_pylist([dict(zip(_SENT_TYPES.names, row)) for row in out], _SENT_TYPES)


def _groups(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context.astype(np.float64))[1], GROUPS - 1)


def _steps(ratio: np.ndarray) -> np.ndarray:
    """Logarithms in steps; -32768 stands for 0."""
    with np.errstate(divide="ignore"):
        return np.where(ratio > 0, np.rint(np.log2(ratio) * STEPS), -32768).astype(np.int64)


def _packed(counts: np.ndarray) -> bytes:
    """Counts by bytes as ``_write`` does, compressed. Spark hands many texts at once to a task, so their size matters."""
    return pa.compress(_write(counts), codec="zstd", asbytes=True)


def _unpacked(raw: bytes, size: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(pa.decompress(raw, 8 * size, codec="zstd"), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


#: A row for some texts: a value of each, the counts of all their tokens, and what they add to the totals.
_TOKENS = (
    "ids array<{kind}>, roles array<int>, n_tokens array<bigint>, n_known array<bigint>, log_counts array<double>, "
    "word_counts binary, pair_counts binary, cells array<bigint>, cell_counts array<bigint>, trained bigint, kept bigint, known bigint"
)


def _look_up(kind: pa.DataType):
    """Attach total counts to a block's tokens, some texts at a time."""
    longs = pa.list_(pa.int64())
    schema = pa.schema([
        ("ids", pa.list_(kind)), ("roles", pa.list_(pa.int32())), ("n_tokens", longs), ("n_known", longs), ("log_counts", pa.list_(pa.float64())),
        ("word_counts", pa.binary()), ("pair_counts", pa.binary()), ("cells", longs), ("cell_counts", longs),
        ("trained", pa.int64()), ("kept", pa.int64()), ("known", pa.int64())])

    def row(lists: list, words: bytes, pairs: bytes, cells: list, *sums: int) -> pa.Table:
        whole = lambda values, type: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, type.value_type))
        columns = [*lists, words, pairs, *cells, *sums]
        return pa.table([whole(v, t) if pa.types.is_list(t) else pa.array([v], t) for v, t in zip(columns, schema.types)], schema)

    def run(key: Key, docs: pa.Table, totals: pa.Table) -> pa.Table:
        if key[0].as_py() == -1:  # the number of distinct words, which belongs to no document
            known = sum(int(_read(v)[0]) for v in totals["counts"])
            return row([[]] * 5, b"", b"", [[], []], 0, 0, known)
        totals = totals.sort_by("range")
        distinct, counts = {}, {}
        for k in (WORD, PAIR):
            distinct[k], _ = _distinct(docs, k, count=False)
            found = [_read(v) for v in totals.filter(pc.equal(totals["kind"], k))["counts"]]
            counts[k] = np.concatenate(found or [np.empty(0, np.int64)]).reshape(-1, 2)
        out, at = [], 0
        for keys, sizes, role in _parts(docs):
            rows = {k: counts[k][np.searchsorted(distinct[k], keys[k])] for k in keys}
            out.append(described(docs["id"].slice(at, len(sizes)).combine_chunks(), rows, sizes, role))
            at += len(sizes)
        return pa.concat_tables(out) if out else schema.empty_table()

    def described(ids: pa.Array, counts: dict[int, np.ndarray], sizes: np.ndarray, role: np.ndarray) -> pa.Table:
        full, kept = [counts[k].sum(axis=1) for k in (WORD, PAIR)], [counts[k][:, 0] for k in (WORD, PAIR)]
        roles = np.repeat(role, sizes)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        start = bounds[:-1]

        def before(counts):  # how often the previous token was seen; before a text's first word stands an end
            out = np.empty_like(counts)
            out[1:] = counts[:-1]
            out[start] = counts[bounds[1:] - 1]
            return out

        # what the weights are learned from: how many tokens of the part taken out have the same three estimates
        part = roles == WEIGHED
        context = before(kept[0])[part]
        cell = (_groups(context) << 40) + ((_steps(kept[0][part]) + 32768) << 20) + (
            _steps(kept[1][part] / np.maximum(context, 1)) + 32768)
        cells, cell_counts = np.unique(cell, return_counts=True)
        sums = np.add.reduceat(np.stack((full[0] > 0, np.log10(full[0] + 0.1)), axis=1), start, axis=0)
        return row(
            [ids, role.astype(np.int32), sizes, sums[:, 0].astype(np.int64), sums[:, 1]], _packed(full[0]), _packed(full[1]),
            [cells, cell_counts], int(sizes[role != SCORED].sum()), int(sizes[role == COUNTED].sum()), 0)

    return run


def mixture_weights(cells: np.ndarray, times: np.ndarray, total: int, known: int, rounds: int = 50) -> np.ndarray:
    """Weights (pair, word, equal chance) for each group of context counts, by expectation-maximisation."""
    group = cells >> 40
    word, pair = ((cells >> 20) & 0xFFFFF) - 32768, (cells & 0xFFFFF) - 32768
    chance = np.stack([
        np.where(pair > -32768, 2.0 ** (pair / STEPS), 0), np.where(word > -32768, 2.0 ** (word / STEPS) / max(total, 1), 0),
        np.full(len(cells), 1 / (known + 1)),
    ], axis=1)
    weights = np.full((GROUPS, 3), 1 / 3)
    for _ in range(rounds):
        part = weights[group] * chance
        part *= (times / part.sum(axis=1))[:, None]
        seen = np.full((GROUPS, 3), 1e-3)  # so that no weight reaches 0 and no word becomes impossible
        np.add.at(seen, group, part)
        weights = seen / seen.sum(axis=1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]  # a context never seen says nothing about pairs
    return weights


def _score(weights: np.ndarray, total: int, known: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i in ((batch, i) for batch in batches for i in range(batch.num_rows)):
            ids, role, size, known_tokens, log_counts = (batch[c][i].values for c in ("ids", "roles", "n_tokens", "n_known", "log_counts"))
            size = size.to_numpy()
            bounds = np.concatenate(([0], np.cumsum(size)))
            word, pair = (_unpacked(batch[c][i].as_py(), int(bounds[-1])) for c in ("word_counts", "pair_counts"))
            context = np.empty_like(word)
            context[1:] = word[:-1]
            context[bounds[:-1]] = word[bounds[1:] - 1]
            mixed = weights[_groups(context)]
            chance = mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * word / max(total, 1) + mixed[:, 2] / (known + 1)
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(role.to_numpy() == SCORED), pa.array(size), known_tokens,
                pa.array(np.full(len(size), total)),
                pa.array(log_counts.to_numpy() - size * np.log10(total + 0.1 * (known + 1))),
                pa.array(np.add.reduceat(np.log10(chance), bounds[:-1])),
            ], ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def score_texts(
    docs: DataFrame, held_out: str, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score every text with a bigram model of the texts whose column ``held_out`` is false.

    Upper-case A-Z count as lower case, and every text ends with one more token. Returns a row for each
    row of ``docs``: its id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``,
    ``score`` (base-10 logarithm of the text's probability), and for comparison ``base_score``, that of
    a model of single words whose counts are raised by 0.1.

    A NULL or empty text is just its end. A NULL in ``held_out`` means true. Without any training text
    all words are equally likely. A tenth of the training texts, by a hash of the id, serves to learn the weights.
    """
    ranges = block_count(docs, text_column, block_bytes // RANGES_PER_BLOCK)
    n = max(-(-ranges // RANGES_PER_BLOCK), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    weighed = F.pmod(F.xxhash64(F.lit("weights"), id_column), F.lit(10)) == 0
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
        F.when(F.coalesce(F.col(held_out), F.lit(True)), SCORED).when(weighed, WEIGHED).otherwise(COUNTED).alias("role"),
        block_of(n, id_column, text_column).alias("block"),
    )
    kind = rows.schema["id"].dataType
    totals = rows.groupBy("block").applyInArrow(_send(ranges), _SENT).groupBy("range").applyInArrow(_merge, _SENT)
    from pyspark.sql.pandas.types import to_arrow_type

    found = rows.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _look_up(to_arrow_type(kind)), _TOKENS.format(kind=kind.simpleString())
    )
    tokens = materialize(found, new_work_dir(docs.sparkSession, "token-counts"), "tokens")
    total, left, known = (n or 0 for n in tokens.agg(F.sum("trained"), F.sum("kept"), F.sum("known")).first())
    cells = (
        tokens.select(F.explode(F.arrays_zip("cells", "cell_counts")).alias("c"))
        .groupBy("c.cells").agg(F.sum("c.cell_counts").alias("times")).toPandas()  # bounded: three estimates in steps
    )
    weights = mixture_weights(cells["cells"].to_numpy(np.int64), cells["times"].to_numpy(np.float64), left, known)
    return tokens.where("size(ids) > 0").drop("cells", "cell_counts", "trained", "kept", "known").mapInArrow(
        _score(weights, total, known),
        f"id {kind.simpleString()}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    ).withColumnRenamed("id", id_column)
