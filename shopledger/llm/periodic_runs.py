"""Periodic runs: stretches of a text in which the same few words repeat over and over.

Broken crawls and templates leave texts such as "add to cart add to cart ...".
A run is a longest stretch of words with smallest period ``q``, so that words
``q`` apart are identical, that is at least ``LEAST_REPEATS`` periods and
``LEAST_WORDS`` words long.

Comparing a text with itself at every distance would take quadratic time.
Inside a run everything repeats at the distance of one period, and so do the
minima of a hash over sliding windows:

* Scale ``s`` looks for periods in (s/2, s]. Each sequence of ``s`` words gets a
  hash, and the smallest of every s/2 neighbouring ones is a minimizer. ``s``
  words hold at least one period, so within a run equal sequences are whole
  periods apart: neighbouring equal minimizers lie exactly one period apart.
* Each such pair seeds a candidate, which is extended word by word.
* Periods up to ``SHORT`` are too short for minimizers and are found by
  comparing all words with those 1, 2, ... places on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.word_arrays import WordArrays, mix, pair, sliding_min
from shopledger.llm.words import bounded_slices

#: Periods and words that a run has at least.
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: The longest period that is looked for directly; a power of two.
SHORT = 8


def _stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest range around ``at`` whose words equal those ``lag`` places on."""
    low, high, step = at, at, 64
    while high + lag < len(words):
        same = words[high:high + step][:len(words) - lag - high] == words[high + lag:high + lag + step]
        if not same.all():
            high += int(np.argmin(same))
            break
        high, step = high + len(same), step * 2
    step = 64
    while low:
        first = max(low - step, 0)
        same = words[first:low] == words[first + lag:low + lag]
        if not same.all():
            low -= int(np.argmin(same[::-1]))
            break
        low, step = first, step * 2
    return low, high


def _has_smaller_period(words: np.ndarray, start: int, length: int, period: int) -> bool:
    """Whether a stretch of several periods also has a smaller one, which then divides ``period``."""
    part = words[start:start + length]
    return any(period % d == 0 and part[d] == part[0] and np.array_equal(part[d:], part[:-d]) for d in range(1, period // 2 + 1))


def _long_enough(length, period):
    return (length >= LEAST_REPEATS * period) & (length >= LEAST_WORDS)


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs in a sequence of word hashes as (start, length, period), in order.

    No run is longer than ``longest``, the length of the longest text in it.
    """
    runs = []
    for lag in range(1, min(SHORT, longest // LEAST_REPEATS) + 1):
        same = np.concatenate([[False], words[:-lag] == words[lag:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + lag
        chosen = _long_enough(lengths, lag)
        runs += [(start, length, lag) for start, length in zip(starts[chosen].tolist(), lengths[chosen].tolist())]
    index_bits = np.uint64((1 << len(words).bit_length()) - 1)
    grams, scale = words, 1
    while LEAST_REPEATS * (scale // 2 + 1) <= longest:
        if scale > SHORT:
            keyed = (grams & ~index_bits) | np.arange(len(grams), dtype=np.uint64)  # the first of equal minima wins
            places = np.unique(sliding_min(keyed, scale // 2) & index_bits).astype(np.int64)
            order = np.argsort(grams[places], kind="stable")
            places, values = places[order], grams[places][order]
            gap = places[1:] - places[:-1]
            seeds = np.flatnonzero((values[1:] == values[:-1]) & (gap > scale // 2) & (gap <= scale))
            reached = (0, -1)  # period and end of the stretch extended last
            for lag, at in sorted(zip(gap[seeds].tolist(), places[seeds].tolist())):
                if lag == reached[0] and at < reached[1]:
                    continue
                low, high = _stretch(words, at, lag)
                reached = lag, high
                if _long_enough(high - low + lag, lag):
                    runs.append((low, high - low + lag, lag))
        if len(grams) <= scale:
            break
        grams, scale = pair(grams[:-scale], grams[scale:]), scale * 2
    return sorted((s, n, q) for s, n, q in runs if not _has_smaller_period(words, s, n, q))


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the periodic runs of every text and reduce each to its first period.

    Returns per row ``key``, ``runs`` (start as word number from 0, length and
    period, in this order) and ``collapsed``, the words left joined by one
    space. Words are compared as they are. Texts that are NULL or have no words
    have no runs and an empty ``collapsed``; repeated rows are treated each.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["" if text is None else text for text in batch.column("text").to_pylist()]
            for part in bounded_slices(texts):
                arrays = WordArrays([texts[i] for i in part])
                counts = np.diff(arrays.bounds)
                # A value of its own behind each text keeps runs from crossing over.
                fences = mix(np.arange(len(part), dtype=np.uint64) + np.uint64(1 << 63))
                words = np.insert(arrays.hashes(), arrays.bounds[1:], fences)
                firsts = arrays.bounds[:-1] + np.arange(len(part))
                runs: list[list[dict]] = [[] for _ in part]
                change = np.zeros(len(arrays.starts) + 1, dtype=np.int64)
                for start, length, period in find_runs(words, int(counts.max())):
                    number = int(np.searchsorted(firsts, start, "right")) - 1
                    runs[number].append({"start": start - int(firsts[number]), "length": length, "period": period})
                    change[start - number + period] += 1
                    change[start - number + length] -= 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(part.start, len(part)), pa.array(runs, type=_RUNS),
                     arrays.joined(np.cumsum(change[:-1]) == 0)], names=[key, "runs", "collapsed"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"`{key}` {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def most_repeated(runs: Column | str) -> Column:
    """The run with the most periods, ties to the first one and then the shortest period; NULL without runs."""
    def order(a: Column, b: Column) -> Column:
        left, right = a["length"] * b["period"], b["length"] * a["period"]  # compares length / period exactly
        return (F.when(left > right, -1).when(left < right, 1)
                .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                .when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0))
    return F.get(F.array_sort(runs, order), F.lit(0))
