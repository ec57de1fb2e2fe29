"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than the space and the ASCII control
characters tab to carriage return. Texts arrive as Arrow string arrays from a
Spark task; nothing here loops over words in Python, so a task handles some
hundred megabytes of text a second in a few flat arrays.

Hashes are polynomials modulo 2**64 over random 64-bit values of the bytes,
finished by a bit mixer. They are the same on every worker and in every run.
Two different words or word sequences share a hash with a chance of about
2**-57, so n distinct sequences hold about n*n / 2**58 false matches: none are
expected below some hundred million sequences, a few in ten billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text taken up at a time; the arrays made from them need about forty times as much.
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 64, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES[_SPACE] = 0
_LOWERED_BYTES = _BYTES[_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below n; tables are kept and grow as needed."""
    if base not in _tables or len(_tables[base]) < n:
        _tables[base] = _powers(base, max(n, CHUNK_BYTES + 1))
    return _tables[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 bits (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of some texts: ``hashes``, byte bounds ``starts`` and ``ends`` in ``data``,
    and ``offsets``, by which text i has the words ``offsets[i]`` up to ``offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, lower: bool):
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8)[bounds[0] : bounds[-1]] if raw else np.empty(0, np.uint8)
        bounds = bounds - bounds[0]
        word = ~_SPACE[data]
        first = word.copy()
        first[1:] &= ~word[:-1]
        edges = bounds[:-1][np.diff(bounds) > 0]  # a text may begin right after another's last word
        first[edges] = word[edges]
        last = np.empty_like(word)
        last[:-1] = word[:-1] & (~word[1:] | first[1:])
        last[-1:] = word[-1:]
        self.data = data
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.offsets = np.searchsorted(self.starts, bounds)
        if len(self.starts):
            values = (_LOWERED_BYTES if lower else _BYTES)[data] * powers(_BASE, len(data))
            sums = np.add.reduceat(values, self.starts) * powers(_INVERSE, len(data))[self.starts]
            self.hashes = mix(sums)
        else:
            self.hashes = np.empty(0, dtype=np.uint64)

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def owner(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of every run of ``length`` words inside one text, and each run's first word."""
    n = len(words.hashes)
    if n < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hashes * powers(_BASE, n), out=sums[1:])
    owner = words.owner()
    at = np.flatnonzero(owner[: n - length + 1] == owner[length - 1 :])
    return mix((sums[at + length] - sums[at]) * powers(_INVERSE, n)[at]), at


def chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of whole texts of about ``CHUNK_BYTES``, each with the index of its first text."""
    sizes = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES, side="right")))
        yield at, texts.slice(at, end - at)
        at = end
