"""Removing long passages that occur more than once in a corpus.

Every run of ``length`` consecutive words is a window. A window whose word
sequence starts at a second place, in the same document or another, is
repeated, and every word under a repeated window goes. Overlapping repeated
windows merge into maximal intervals, so a shared passage disappears as one
piece from all its places.

Windows are compared by rolling hashes, which one task per range of hashes
counts over all blocks of documents. See ``words`` for the chance of a false match.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.blocks import BLOCK_BYTES, Key, block_count, block_of, packed, range_of, stretches, unpacked
from pitwall.llm.words import Words, chunks, windows


def _send(n: int, length: int):
    """Each block's window hashes, by range; of a hash that a block has more than twice, two."""

    def run(key: Key, table: pa.Table) -> pa.Table:
        found = [windows(Words(part, lower=False), length)[0] for _, part in chunks(table["text"].combine_chunks())]
        hashes = np.sort(np.concatenate(found)) if found else np.empty(0, np.uint64)
        more = np.ones(len(hashes), dtype=bool)
        more[2:] = hashes[2:] != hashes[:-2]
        hashes = hashes[more]
        ranges = range_of(hashes, n)
        cuts = stretches(ranges)
        rows = len(cuts) - 1
        return pa.table({
            "range": pa.array(ranges[cuts[:-1]].astype(np.int32)),
            "block": pa.array(np.full(rows, key[0].as_py(), dtype=np.int32)),
            "hashes": packed(hashes, cuts),
        })

    return run


def _repeated(key: Key, table: pa.Table) -> pa.Table:
    """The hashes of one range that arrived twice, for each block that has them."""
    hashes, sizes = unpacked(table["hashes"], np.uint64)
    blocks = np.repeat(table["block"].to_numpy(), sizes)
    order = np.argsort(hashes)
    hashes, blocks = hashes[order], blocks[order]
    same = hashes[1:] == hashes[:-1]
    twice = np.zeros(len(hashes), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    hashes, blocks = hashes[twice], blocks[twice]
    order = np.argsort(blocks, kind="stable")
    hashes, blocks = hashes[order], blocks[order]
    cuts = stretches(blocks)
    return pa.table({"block": pa.array(blocks[cuts[:-1]].astype(np.int32)), "hashes": packed(hashes, cuts)})


def _remove(length: int, names: list[str]):
    """Cut the repeated windows out of a block's documents."""

    def run(key: Key, docs: pa.Table, repeated: pa.Table) -> pa.Table:
        known = np.unique(unpacked(repeated["hashes"], np.uint64)[0])
        texts, n_words, n_removed = [], [], []
        first, last, held = [np.empty(0, np.int32)], [np.empty(0, np.int32)], []
        for _, part in chunks(docs["text"].combine_chunks()):
            words = Words(part, lower=False)
            hashes, at = windows(words, length)
            if len(known) and len(hashes):
                at = at[known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes]
            else:
                at = at[:0]
            depth = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            depth[at] += 1
            depth[at + length] -= 1
            gone = np.cumsum(depth)[:-1] > 0
            begins, ends = gone.copy(), gone.copy()
            begins[1:] &= ~gone[:-1]
            ends[:-1] &= ~gone[1:]
            inner = words.offsets[1:-1][(words.offsets[1:-1] > 0) & (words.offsets[1:-1] < len(gone))]
            begins[inner] |= gone[inner]  # an interval ends with its document
            ends[inner - 1] |= gone[inner - 1]
            begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            owner = np.searchsorted(words.offsets, begins, side="right") - 1
            first.append((begins - words.offsets[owner]).astype(np.int32))
            last.append((ends - words.offsets[owner]).astype(np.int32))
            held.append(np.bincount(owner, minlength=len(part)))
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.offsets])
            n_words.append(words.counts())
            n_removed.append(removed)
            for i, text in enumerate(part.cast(pa.large_binary()).to_pylist()):
                kept = (text or b"").split()
                if removed[i]:
                    kept = compress(kept, ~gone[words.offsets[i] : words.offsets[i + 1]])
                texts.append(b" ".join(kept))
        whole = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
        bounds = pa.array(np.concatenate(([0], np.cumsum(whole(held)))).astype(np.int32))
        return pa.table({
            **{name: docs[name] for name in names},
            "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": pa.array(whole(n_words), pa.int64()),
            "n_removed": pa.array(whole(n_removed), pa.int64()),
            "removed_from": pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(first))),
            "removed_to": pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(last))),
        })

    return run


def remove_repeated_windows(
    docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cut every passage of at least ``length`` words that occurs twice or more out of all its places.

    Returns a row for each row of ``docs``: its id, ``kept_text`` (kept words joined by one space),
    ``n_words``, ``n_removed``, and the removed word intervals as the arrays ``removed_from`` and
    ``removed_to`` (from 0, ends excluded). Other columns of ``docs`` are not read.

    A NULL or empty text has no words and comes back as an empty text. Texts shorter than a window
    keep all words. Repeated rows are documents of their own, so they remove each other's windows.
    """
    n = block_count(docs, text_column, block_bytes)
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
        block_of(n, id_column, text_column).alias("block"),
    )
    sent = rows.groupBy("block").applyInArrow(_send(n, length), "range int, block int, hashes binary")
    repeated = sent.groupBy("range").applyInArrow(_repeated, "block int, hashes binary")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(
        _remove(length, ["id"]),
        f"id {kind}, kept_text string, n_words bigint, n_removed bigint, removed_from array<int>, removed_to array<int>",
    ).withColumnRenamed("id", id_column)
