"""The fixed swap schedule of the roster sort, applied to many trials at once.

The comparator may be cyclic, so the result depends on the exact schedule:
three sweeps; each sweep passes over the first n, n-1, ..., 2 items and swaps
neighbours (left, right) when the comparator says left > right. Trials are
independent, so each step is one vectorised operation over a block of trials.
"""

from __future__ import annotations

import numpy as np

SWEEPS = 3


def sort_trials(orders: np.ndarray, swap: np.ndarray, sweeps: int = SWEEPS) -> np.ndarray:
    """Apply the swap schedule to every row of ``orders``.

    orders: (trials, n) member indices, one starting order per row.
    swap: (n, n) booleans, swap[a, b] true when a placed just before b moves after it.
    Returns the sorted orders as a new array.
    """
    n = orders.shape[1]
    out = np.ascontiguousarray(orders.T, dtype=np.intp)  # a row per place, so that each step reads whole rows
    left, right = np.divmod(np.arange(n * n), n)  # a pair of neighbours is one number
    flip = np.asarray(swap, dtype=bool).ravel()
    stays, goes_on = np.where(flip, right, left), np.where(flip, left, right) * n
    for _ in range(sweeps):
        before = out.copy()
        for end in range(n, 1, -1):
            pair = out[0] * n
            for j in range(end - 1):
                pair += out[j + 1]
                np.take(stays, pair, out=out[j], mode="clip")
                pair = np.take(goes_on, pair, mode="clip")
            out[end - 1] = pair // n
        if np.array_equal(out, before):  # nor would any later sweep change them
            break
    return out.T
