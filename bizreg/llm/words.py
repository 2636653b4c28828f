"""Hashes every word of a column of texts at once, on the Arrow buffers.

A word is a run of bytes other than separators; A-Z count as a-z. Words become
64-bit numbers: equal words always get equal numbers, and two different words
share one with a chance of about 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Space and the control characters from tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_SLICE_BYTES = 1 << 20
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[ord("A"):ord("Z") + 1] += np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers one to one, so that sums of them behave like hashes."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; much faster than numpy's own function on short arrays of hashes."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Splits and hashes texts; keeps its tables of powers between calls."""

    def __init__(self, separators: bytes = WHITE_SPACE):
        self._is_word = np.ones(256, dtype=bool)
        self._is_word[list(separators)] = False
        self._grow(_SLICE_BYTES + 1)

    def _grow(self, n: int) -> None:
        self._up, self._down = _powers(_BASE, n), _powers(_INVERSE, n)

    def cuts(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, bytes, bounds) for consecutive rows of ``texts``, a few MB at a time; NULL counts as empty."""
        texts = texts.cast(pa.large_string())
        if texts.null_count:
            texts = texts.fill_null("")
        if not len(texts):
            return
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            last = max(row + 1, int(np.searchsorted(ends, ends[row] + _SLICE_BYTES, side="right")) - 1)
            yield row, raw[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
            row = last

    def slices(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, word hashes, bounds) for consecutive rows of ``texts``, a few MB at a time.

        The words of the slice's row i are ``hashes[bounds[i]:bounds[i + 1]]``. NULL counts as empty.
        """
        for row, raw, at in self.cuts(texts):
            starts, ends = self.spans(raw, at)
            yield row, self.hash(raw, starts, ends), np.searchsorted(starts, at)

    def spans(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words of ``raw`` start and end; a text starts at each of ``at``."""
        inside = np.zeros(len(raw) + 1, dtype=bool)
        inside[:-1] = self._is_word[raw]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[at] = inside[at]  # a text starts anew, whatever ends the one before
        after = ~inside
        after[at] = True
        after[1:] &= inside[:-1]
        after[0] = False
        return np.flatnonzero(first), np.flatnonzero(after)

    def hash(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the words between ``starts`` and ``ends``."""
        n = len(raw)
        if n >= len(self._up):
            self._grow(n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_LOWER[raw] * self._up[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts])
