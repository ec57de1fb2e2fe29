"""Counting keys over a whole corpus without a row for each key.

Documents are dealt into blocks of bounded size. A task sends the distinct keys
of its block, packed into one binary per range of the key space; another task
merges a range over all blocks and sends what it learnt back to each block. A
key costs the bytes of its hash, and a very frequent key arrives once from each
block, however often it occurs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The key of a group as Spark hands it to a function of Arrow tables.
Key = tuple[pa.Scalar, ...]

#: Text in one block. A task holds a block and some arrays of about its size.
BLOCK_BYTES = 16 << 20


def block_count(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks of about ``block_bytes`` the texts fill, and at least one per shuffle partition."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(math.ceil(total / block_bytes), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def block_of(n: int, *columns: str) -> Column:
    """The block of a row among ``n``, from a hash of its columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")


def range_of(keys: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` equal ranges of the 64-bit space each key falls in; it grows with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary for each stretch of ``values`` between neighbouring ``cuts``, without copying."""
    bounds = (np.asarray(cuts, dtype=np.int64) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))]
    )


def unpacked(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values of all binaries in a row, and how many each binary held."""
    dtype = np.dtype(dtype)
    parts = [np.frombuffer(b.as_buffer(), dtype=dtype) for chunk in column.chunks for b in chunk]
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    return (np.concatenate(parts) if parts else np.empty(0, dtype)), sizes


def stretches(sorted_values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal neighbours begins, and the end."""
    if not len(sorted_values):
        return np.zeros(1, dtype=np.int64)
    return np.concatenate(([0], np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1, [len(sorted_values)]))
