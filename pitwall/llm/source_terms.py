"""Which sources of a corpus differ in their words, and by which words.

Tasks do not build a string for each word. They keep a pointer to each word's first byte in the texts' Arrow
buffer and sort the pointers by the bytes behind them, eight at a time: pointers whose first eight
bytes agree are sorted on by the next eight, until every run is one word. The runs give the documents and
occurrences of each word by source. Only these counts are shuffled.

Each source is then compared with every other source of its language, and with the language as a
whole, in shards of words. The totals of all sources travel with each shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.blocks import Key, stretches
from pitwall.workspace import materialize, new_work_dir

#: Text taken up at a time; more makes fewer rows of counts.
CHUNK_BYTES = 8 << 20
#: Rows of word counts in a shard, about.
SHARD_ROWS = 200_000
#: Rates are whole parts of this number.
WHOLE = 1_000_000_000

_LETTER = np.ones(256, dtype=bool)
_LETTER[:65] = _LETTER[91:97] = _LETTER[123:128] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Terms:
    """The words of some texts: runs of ASCII letters and characters beyond ASCII, A-Z in lower case."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8)[bounds[0] : bounds[-1]] if raw else np.empty(0, np.uint8)
        bounds = bounds - bounds[0]
        letter = np.zeros(len(data) + 1, dtype=bool)
        letter[:-1] = _LETTER[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[bounds] = True  # a word ends with its text
        before = np.concatenate(([False], letter[:-1]))
        self.starts = np.flatnonzero(letter & (cut | ~before))
        self.ends = np.flatnonzero(before & (cut | ~letter))
        self.owner = np.searchsorted(bounds, self.starts, side="right") - 1
        self.data = np.zeros(len(data) + 8, dtype=np.uint8)
        self.data[: len(data)] = _LOWER[data]

    def _eight_bytes(self, pointers: np.ndarray, depth: int) -> np.ndarray:
        """The bytes of words from ``depth`` as numbers that sort like them, zero beyond a word's end."""
        at = self.starts[pointers] + depth
        left = np.clip(self.ends[pointers] - at, 0, 8)
        words = np.ndarray(len(self.data) - 7, dtype=">u8", buffer=self.data, strides=(1,))
        values = words[np.minimum(at, len(words) - 1)].astype(np.uint64)
        missing = (8 * (8 - left)).astype(np.uint64)
        return np.where(left > 0, values >> (missing % np.uint64(64)) << (missing % np.uint64(64)), np.uint64(0))

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pointers in the order of their words, and where each word's run begins, with the end."""
        order = np.arange(len(self.starts))
        keys = self._eight_bytes(order, 0)
        order = np.argsort(keys)
        keys = keys[order]
        begins = np.ones(len(order), dtype=bool)
        begins[1:] = keys[1:] != keys[:-1]
        length = (self.ends - self.starts)[order]
        depth, open_places = 8, np.arange(len(order))
        while True:
            # words go on in runs of several pointers of which one is longer than what was compared
            run = np.cumsum(begins[open_places]) - 1
            longer = np.bincount(run, weights=length[open_places] > depth) if len(run) else np.empty(0)
            goes_on = (longer > 0) & (np.bincount(run) > 1) if len(run) else np.empty(0, bool)
            open_places, run = open_places[goes_on[run]], run[goes_on[run]]
            if not len(open_places):
                return order, np.append(np.flatnonzero(begins), len(order))
            keys = self._eight_bytes(order[open_places], depth)
            inside = np.lexsort((keys, run))
            order[open_places], length[open_places] = order[open_places[inside]], length[open_places[inside]]
            keys = keys[inside]
            begins[open_places[1:]] |= (keys[1:] != keys[:-1]) & (run[1:] == run[:-1])
            depth += 8

    def texts(self, pointers: np.ndarray) -> pa.Array:
        """The words behind some pointers."""
        bounds = np.empty(2 * len(self.starts), dtype=np.int64)
        bounds[::2], bounds[1::2] = self.starts, self.ends
        every = pa.Array.from_buffers(
            pa.large_binary(), max(len(bounds) - 1, 0), [None, pa.py_buffer(bounds), pa.py_buffer(self.data)])
        return every.take(pa.array(2 * pointers)).cast(pa.large_string()).cast(pa.string())


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0), dtype=np.int64))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHUNK_BYTES, side="right"))
        yield batch.slice(at, max(end - at, 1))
        at = max(end, at + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, and documents that have it, by language and source."""
    for batch in batches:
        for rows in _slices(batch):
            groups = pa.table([rows["lang"], rows["source"]], ["lang", "source"]).group_by(["lang", "source"], use_threads=False)
            names = groups.aggregate([])
            langs, sources = (names[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
            code = {pair: i for i, pair in enumerate(zip(names["lang"].to_pylist(), names["source"].to_pylist()))}
            group = np.array([code[p] for p in zip(rows["lang"].to_pylist(), rows["source"].to_pylist())], dtype=np.int64)
            terms = Terms(rows["text"])
            order, cuts = terms.runs()
            if not len(order):
                continue
            term = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
            seen = np.sort(term * rows.num_rows + terms.owner[order])  # by word and document
            steps = stretches(seen)
            term, doc = np.divmod(seen[steps[:-1]], rows.num_rows)
            key = term * len(code) + group[doc]
            by = np.argsort(key, kind="stable")
            ends = stretches(key[by])
            term, place = np.divmod(key[by][ends[:-1]], len(code))
            yield pa.RecordBatch.from_arrays([
                langs.take(pa.array(place)).cast(pa.string()), sources.take(pa.array(place)).cast(pa.string()),
                terms.texts(order[cuts[term]]), pa.array(np.add.reduceat(np.diff(steps)[by], ends[:-1])), pa.array(np.diff(ends)),
            ], ["lang", "source", "term", "n", "documents"])


def rates(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(WHOLE * (count + 1) / (total + terms)), exact for totals up to 9 * 10**15."""
    whole, rest = np.zeros(counts.shape, dtype=np.int64), counts + 1
    for _ in range(3):  # long division, three digits at a time
        rest = rest * 1000
        whole = whole * 1000 + rest // (totals + terms)
        rest = rest % (totals + terms)
    return whole + 1


def _compare(top: int):
    """Divergences of one shard's words: summed for each pair of sources, and the largest for each source."""

    def run(key: Key, table: pa.Table) -> pa.Table:
        total = table.filter(pc.is_null(table["term"])).sort_by("source")
        counts = table.filter(pc.is_valid(table["term"]))
        sources, size = total["source"].combine_chunks(), total["n"].to_numpy()
        vocabulary = total["terms"][0].as_py()
        sums = np.zeros((len(sources),) * 2, dtype=np.int64)
        whose, items, values = [], [], []
        terms = counts["term"].combine_chunks().dictionary_encode()
        rank = np.empty(len(terms.dictionary), dtype=np.int64)
        rank[np.asarray(pc.sort_indices(terms.dictionary))] = np.arange(len(rank))
        words = terms.dictionary.take(pc.sort_indices(terms.dictionary))
        row, column = rank[np.asarray(terms.indices)], np.asarray(pc.index_in(counts["source"].combine_chunks(), sources))
        order = np.argsort(row)
        row, column, n = row[order], column[order], counts["n"].to_numpy()[order]
        step = max(1, (1 << 20) // len(sources))
        for start in range(0, len(words), step):
            low, high = np.searchsorted(row, [start, start + step])
            found = np.zeros((min(step, len(words) - start), len(sources)), dtype=np.int64)
            found[row[low:high] - start, column[low:high]] = n[low:high]
            p = rates(found, size, vocabulary)
            q = rates(found.sum(axis=1), size.sum(), vocabulary)
            for g in range(len(sources)):
                own = p[:, g]
                sums[g] += ((own[:, None] - p) ** 2 // p).sum(axis=0)
                at = np.flatnonzero((found[:, g] > 0) & (own > q))
                value = (own[at] - q[at]) ** 2 // q[at]
                best = np.argsort(-value, kind="stable")[:top]  # words are in order, so ties are too
                whose.append(np.full(len(best), g))
                items.append(words.take(pa.array(start + at[best])))
                values.append(value[best])
        one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
        source = np.concatenate([one, *whose])
        return pa.table({
            "lang": pa.repeat(key[0], len(source)), "source": sources.take(pa.array(source)),
            "part": pa.concat_arrays([pa.repeat("pair", len(one)), pa.repeat("term", len(source) - len(one))]),
            "item": pa.concat_arrays([sources.take(pa.array(other)), *items]),
            "value": pa.array(np.concatenate([sums[one, other], *values])),
        })

    return run


def source_divergence(docs: DataFrame, min_documents: int = 3, top: int = 200, text_column: str = "text",
                      lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Compare the word rates of the sources of each language.

    Words in at least ``min_documents`` documents of a language count. A word's rate p in a source, or q in another
    source or in the whole language, is 1 + floor(10**9 * (count + 1) / (total + words)); its divergence is
    floor((p - q)**2 / q). Rows with ``part`` 'pair' hold the sum over all words between ``source`` and another source,
    ``item``. Rows with 'term' hold the ``top`` words that ``source`` uses more than its language does. ``rank`` starts
    at 1 in each part, greatest ``value`` first, ties by item.

    NULL texts, languages and sources count as empty strings; rows of such a language form a language of their own.
    Each row is a document, so repeated rows count each time. A source without words still has its pairs, and so
    does a language without any word that counts (all zero). Work and result grow with the square of a language's sources.
    """
    folder = new_work_dir(docs.sparkSession, "source-terms")
    filled = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    rows = docs.select(filled(lang_column).alias("lang"), filled(source_column).alias("source"), F.col(text_column).cast("string").alias("text"))
    counts = (
        rows.mapInArrow(_count, "lang string, source string, term string, n bigint, documents bigint")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    in_language = F.sum("documents").over(Window.partitionBy("lang", "term"))
    kept = materialize(
        counts.withColumn("documents", in_language).where(F.col("documents") >= min_documents).select("lang", "source", "term", "n"),
        folder, "terms")
    vocabulary = kept.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    totals = (
        rows.select("lang", "source").distinct()
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
        .join(vocabulary, "lang", "left").select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("terms", F.lit(0)).alias("terms")))
    shards = math.ceil(kept.count() / SHARD_ROWS) or 1
    dealt = kept.select(F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), "lang", "source", "term", "n", F.lit(None).cast("bigint").alias("terms"))
    every_shard = totals.select(
        F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"), "lang", "source",
        F.lit(None).cast("string").alias("term"), "n", "terms")
    compared = dealt.union(every_shard).groupBy("lang", "shard").applyInArrow(
        _compare(top), "lang string, source string, part string, item string, value bigint")
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (
        compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
        .withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top)))
