"""n-grams as 64-bit integers, and fast sums of a value per n-gram over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

SPREAD = np.uint64(0x9E3779B97F4A7C15)


def codes(streams: Sequence[bytes], kind: str, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each symbol of each stream, and the number of
    symbols of each stream.

    Streams are bytes that hold symbols of numpy type `kind`.  The last symbol
    is in the lowest bits; symbols before the start are zero.
    """
    width = np.dtype(kind).itemsize
    pad = bytes(width * (order - 1))
    flat = np.frombuffer(b"".join(x for s in streams for x in (pad, s)), kind).astype(np.int64)
    lengths = np.array([len(s) // width for s in streams], dtype=np.int64)
    size = max(0, len(flat) - order + 1)
    found = np.zeros(size, dtype=np.int64)
    for back in range(order):
        found |= flat[order - 1 - back:][:size] << 8 * width * back
    own = np.ones(size, dtype=bool)
    ends = np.cumsum(lengths + order - 1) - order + 1
    for after in range(order - 1):
        own[ends[:-1] + after] = False
    return found[own], lengths


class Memo:
    """A function of n-gram codes whose values are kept in a table of fixed size,
    so that a frequent n-gram is worked out once."""

    def __init__(self, compute: Callable[[np.ndarray], np.ndarray], bits: int = 21, kind: type = np.float32):
        self.compute, self.shift = compute, np.uint64(64 - bits)
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.values = np.zeros(1 << bits, dtype=kind)

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        slots = (wanted.view(np.uint64) * SPREAD) >> self.shift
        found = self.values[slots]
        missing = np.flatnonzero(self.keys[slots] != wanted)
        if len(missing):
            new, places = np.unique(wanted[missing], return_inverse=True)
            values = self.compute(new)
            found[missing] = values[places]
            slots = (new.view(np.uint64) * SPREAD) >> self.shift
            self.keys[slots], self.values[slots] = new, values
            # Of two n-grams with one slot the last written stays, in both arrays.
        return found


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of `values` over each of the consecutive runs of `lengths`."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]
