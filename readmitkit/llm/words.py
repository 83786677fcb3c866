"""Words of many texts at once, as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which is what ``bytes.split()`` gives.  Word hashes
depend on the word's bytes alone, so equal words have equal hashes in every
task.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
_GAP_BYTES = re.compile(rb"[\x20\x09-\x0D]")
_GAPS = np.zeros(256, dtype=bool)
_GAPS[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class Words:
    """The words of a list of texts: byte spans, hashes and each text's range."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.text_ends = np.cumsum(lengths + 1)
        word = np.zeros(len(self.data) + 1, dtype=bool)
        np.logical_not(_GAPS[self.data], out=word[1:])
        edges = np.flatnonzero(word[1:] != word[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.concatenate([[0], np.searchsorted(self.starts, self.text_ends)])

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.bounds)

    def text_index(self) -> np.ndarray:
        """For each word, the position of its text in the list."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over bounded blocks of bytes."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        i = 0
        while i < len(out):
            j = max(i + 1, int(np.searchsorted(self.ends, self.starts[i] + BLOCK_BYTES, side="right")))
            first, last = int(self.starts[i]), int(self.ends[j - 1])
            powers, inverses = _power_tables(last - first)
            total = np.zeros(last - first + 1, dtype=np.uint64)
            np.cumsum(_CODES[self.data[first:last]] * powers[:last - first], out=total[1:])
            a, b = self.starts[i:j] - first, self.ends[i:j] - first
            out[i:j] = (total[b] - total[a]) * inverses[a]
            i = j
        return mix(out + (self.ends - self.starts).astype(np.uint64))


def windows_within(bounds: np.ndarray, size: int) -> np.ndarray:
    """For each word, whether ``size`` words from it on stay inside its text."""
    n = int(bounds[-1])
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)
    return left >= size


def text_blocks(texts: list[bytes | None], limit: int = 4 * BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in blocks of about ``limit`` bytes, with each block's first position.

    A missing text counts as an empty one; a text longer than the limit is a block of its own.
    """
    block, size, first = [], 0, 0
    for i, text in enumerate(texts):
        text = text or b""
        if block and size + len(text) > limit:
            yield first, block
            block, size, first = [], 0, i
        block.append(text)
        size += len(text)
    if block:
        yield first, block


def word_lists(text: bytes, limit: int = 4 * BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of one text, in lists that each cover about ``limit`` bytes of it."""
    at = 0
    while len(text) - at > limit:
        cut = _GAP_BYTES.search(text, at + limit)
        if cut is None:
            break
        yield text[at:cut.start()].split()
        at = cut.end()
    yield text[at:].split()


def give_back_memory() -> None:
    """Return freed memory to the system, as a Python worker outlives its tasks and idles beside others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def by_task(function: Callable[[pd.Series], pd.Series | pd.DataFrame]) -> Callable:
    """Apply a function to each batch of a task, and give back memory at the task's end."""

    def applied(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        try:
            yield from map(function, batches)
        finally:
            give_back_memory()

    return applied
