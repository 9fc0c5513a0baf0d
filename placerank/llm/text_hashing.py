"""Hashes of the words of many texts at once, for Arrow batches.

Words are the stretches between white space (space and the control characters
9 to 13) with ``A-Z`` lower-cased.  A whole batch is hashed with a few array
operations: prefix sums of a polynomial give the hash of any stretch of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of about this many bytes, so that memory stays flat
#: whatever an Arrow batch holds.  A longer text forms a run of its own.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: What each byte belongs to; 0 parts words, and so does a change from one kind to another.
SPACED = (~WHITE_SPACE).astype(np.uint8)
#: Only letters form words.
LETTERS = np.ones(256, dtype=np.uint8)
LETTERS[:128] = [chr(b).isalpha() for b in range(128)]
#: Runs of letters, of digits and of other signs are words of their own.
SIGNS = np.ones(256, dtype=np.uint8)
SIGNS[:128] = [0 if WHITE_SPACE[b] else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(128)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, RUN_BYTES + 1)
            factors = np.full(size, _BASE, dtype=np.uint64)
            factors[0] = 1
            self.up = np.multiply.accumulate(factors)
            factors[1:] = _BASE_INVERSE
            self.down = np.multiply.accumulate(factors)
        return self.up, self.down


_POWERS = _Powers()


class Words:
    """The words of a run of texts: byte bounds, and the text each belongs to."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray = SPACED):
        self._data = data
        up, self._down = _POWERS.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=self._sums[1:])
        kind = np.zeros(len(data) + 2, dtype=np.uint8)
        kind[1:-1] = kinds[data]
        change = kind[1:] != kind[:-1]
        change[bounds] = True
        self.start = np.flatnonzero(change & (kind[1:] > 0))
        self.end = np.flatnonzero(change & (kind[:-1] > 0))
        #: Position of each text's first word; one more entry closes the last text.
        self.first = np.searchsorted(self.start, bounds)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``longest`` bytes."""
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        return mix((self._sums[end] - self._sums[self.start]) * self._down[self.start])

    def spelled(self, which: np.ndarray) -> pa.Array:
        """The chosen words themselves, with ``A-Z`` lower-cased."""
        size = self.end[which] - self.start[which]
        ends = np.concatenate([[0], np.cumsum(size)])
        letters = self._data[np.repeat(self.start[which] - ends[:-1], size) + np.arange(ends[-1])]
        letters = letters + np.uint8(32) * ((letters >= 65) & (letters <= 90))
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters.tobytes())).cast(pa.string())


def runs(texts: pa.Array, kinds: np.ndarray = SPACED) -> Iterator[tuple[int, Words]]:
    """Split a column of texts into runs; yield each run's first row and its words.

    A null text has no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, side="right")) - 1)
        low = offsets[row]
        yield row, Words(data[low : offsets[stop]], offsets[row : stop + 1] - low, kinds)
        row = stop


def shingle_sets(words: Words, length: int) -> list[np.ndarray]:
    """For each text of a run, the sorted distinct hashes of its ``length``-word shingles.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    hashed = words.hashes()
    count = max(0, len(hashed) - length + 1)
    rolled = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        rolled = rolled * np.uint64(_BASE) + hashed[k : k + count]
    rolled = mix(rolled)
    sets = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low >= length:
            own = np.sort(rolled[low : high - length + 1])
            keep = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        elif high > low:
            whole = 0
            for h in hashed[low:high].tolist():
                whole = (whole * _BASE + h + 1) & 0xFFFFFFFFFFFFFFFF
            sets.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
