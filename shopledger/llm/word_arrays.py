"""Many texts as arrays of words, so that tasks compare and hash words without a Python loop over them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BYTE_VALUES = np.random.default_rng(17).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, *range(9, 14)]] = True
#: Text bytes hashed at a time.
_SEGMENT = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every 64-bit value over all 64 bits; different values stay different."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class WordArrays:
    """The words of several texts: byte ranges in ``data``, and where each text's words begin.

    A word is a run of characters other than the space and the ASCII control
    blanks. NULL texts have no words.
    """

    def __init__(self, texts: list[str | None]):
        parts = [(text or "").encode() for text in texts]
        self.data = np.frombuffer(b" ".join([*parts, b""]), dtype=np.uint8)
        marks = np.flatnonzero(np.diff(_BLANK[self.data], prepend=True))
        self.starts, self.ends = marks[::2], marks[1::2]
        text_starts = np.cumsum([0, *(len(part) + 1 for part in parts)])
        self.bounds = np.searchsorted(self.starts, text_starts)  # text i has the words bounds[i]..bounds[i + 1]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word that depends on the word alone."""
        found, word = [np.empty(0, dtype=np.uint64)], 0
        while word < len(self.starts):
            first = int(self.starts[word])
            last = max(int(np.searchsorted(self.ends, first + _SEGMENT, "right")), word + 1)
            starts = self.starts[word:last] - first
            sizes = self.ends[word:last] - self.starts[word:last]
            data = self.data[first:int(self.ends[last - 1])]
            begins = np.zeros(len(data), dtype=np.int64)
            begins[starts] = np.diff(starts, prepend=0)
            place = np.arange(len(data)) - np.cumsum(begins)  # within the word, or behind it
            terms = mix(_BYTE_VALUES[data] + place.astype(np.uint64))
            terms[_BLANK[data]] = 0
            found.append(mix(np.add.reduceat(terms, starts) + sizes.astype(np.uint64)))
            word = last
        return np.concatenate(found)

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's words where ``keep`` holds, joined by one space."""
        chosen = np.flatnonzero(keep)
        before = np.concatenate([[0], np.cumsum(keep)])[self.bounds]  # kept words before each text
        ends = self.ends[chosen] + 1  # with the blank behind the word ...
        last = before[1:][before[1:] > before[:-1]] - 1
        ends[last] -= 1  # ... but for a text's last word
        change = np.zeros(len(self.data) + 1, dtype=np.int8)
        change[self.starts[chosen]] += 1
        change[ends] -= 1
        inside = np.cumsum(change[:-1], dtype=np.int8).view(bool)
        data = np.where(_BLANK[self.data], np.uint8(32), self.data)[inside]
        offsets = np.concatenate([[0], np.cumsum(ends - self.starts[chosen])])[before]
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype("<i8")), pa.py_buffer(data)).cast(pa.string())


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every sequence of ``width`` consecutive items, given a hash per item."""
    result, done, block, size = None, 0, hashes, 1
    while True:
        if width & size:
            result = block if result is None else pair(result[:max(len(result) - size, 0)], block[done:])
            done += size
        if done == width:
            return result
        block, size = pair(block[:max(len(block) - size, 0)], block[size:]), size * 2


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash for each pair of hashes, different if the two are exchanged."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + (right ^ np.uint64(0xD6E8FEB86659FD93)))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values
