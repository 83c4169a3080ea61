"""Hashes of spans in texts, and exchange of many small values in few rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from exomelake.llm.common import keep_one

STEP = 0x9E3779B97F4A7C15
#: Bytes of text hashed at once; only a longer text takes more memory.
SLICE = 1 << 19


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    powers = np.ones((2, size), np.uint64)
    powers[0, 1:], powers[1, 1:] = np.uint64(STEP), np.uint64(pow(STEP, -1, 1 << 64))
    return tuple(np.cumprod(powers, axis=1, dtype=np.uint64))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(29))


class SpanHashes:
    """Hashes of any span of an array of codes, each from two sums."""

    def __init__(self, codes: np.ndarray):
        # Tables for longer texts aren't kept: they cost no more than the hashes.
        up, self.down = _powers(len(codes) + 1) if len(codes) >= 2 * SLICE else keep_one(("powers",), partial(_powers, 2 * SLICE))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        down = self.down[: len(self.sums)][start]
        return mix((self.sums[stop] - self.sums[start]) * down)


def byte_codes(text: np.ndarray) -> np.ndarray:
    return _letters()[text]


def word_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words between spaces and ASCII controls 9 to 13."""
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = (text != 32) & ((text < 9) | (text > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def slices(texts: pa.Array, size: int = SLICE) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of up to ``size`` bytes together, or one longer text, with the number of the first."""
    ends = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, side="right")) - 1)
        yield first, texts.slice(first, last - first).to_pylist()
        first = last


def lists(names: list[str], columns: list[np.ndarray], counts: np.ndarray) -> dict[str, pa.Array]:
    """Flat columns as lists of ``counts`` values each."""
    ends = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    return {n: pa.ListArray.from_arrays(ends, pa.array(c)) for n, c in zip(names, columns, strict=True)}


def dealt(key: str, part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each value of ``part`` that occurs, with lists of its values."""
    order = np.argsort(part, kind="stable")
    begins = np.flatnonzero(np.diff(part[order], prepend=-1))
    made = lists(list(columns), [c[order] for c in columns.values()], np.diff(begins, append=len(order)))
    return pa.RecordBatch.from_arrays([pa.array(part[order[begins]], pa.int64()), *made.values()], [key, *made])


def flat(table: pa.Table, name: str) -> np.ndarray:
    """All values of a column of lists."""
    column = table[name].combine_chunks()
    return (column.flatten() if isinstance(column, pa.Array) else pa.concat_arrays([c.flatten() for c in column.chunks])).to_numpy()
