"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopledger.llm import periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                part = words[start:start + length]
                if not any(part[d:] == part[:-d] for d in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found)


def made_up_texts(seed: int) -> list[str | None]:
    """Random texts over few words with repeated stretches of many lengths (made up for the test)."""
    rng = random.Random(seed)
    texts: list[str | None] = []
    for _ in range(150):
        words: list[str] = []
        for _ in range(rng.randint(0, 5)):
            part = rng.choices(["a", "b", "é", "dd"], k=rng.choice((1, 2, 3, 7, 8, 9, 16, 17, 31, 33, 70)))
            repeated = part * rng.randint(1, 7)
            words += repeated[:len(repeated) - rng.randrange(len(part))]
        texts.append(rng.choice((" ", "\n", " \t")).join(words))
    return [*texts, None, "", " \n", "one", "a " * 5, "a " * 6, "a " * 3000, " ".join(map(str, range(500))) + " x y" * 900]


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_and_remaining_words_match_brute_force(spark, seed):
    texts = made_up_texts(seed)
    rows = [(i - 9, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).withColumn("top", periodic_runs.most_repeated("runs")).collect()}
    assert len(found) == len(texts)
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = all_runs(words)
        assert [tuple(r) for r in found[doc_id].runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (top and tuple(found[doc_id].top)) == top


def test_long_periods_are_found_in_linear_steps():
    rng = np.random.default_rng(4)
    noise = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    for period in (9, 100, 1023, 1024, 1025, 5000):
        cycle = rng.integers(0, 2**63, period, dtype=np.uint64)
        words = np.concatenate([noise, np.tile(cycle, 5)[:period * 4 + 3], noise[::-1]])
        assert periodic_runs.find_runs(words, len(words)) == [(3000, period * 4 + 3, period)]


def test_empty_table_gives_no_rows(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_and_rows_without_id_are_kept(spark):
    docs = spark.createDataFrame([(None, "x " * 8), (1, "x " * 8), (1, "x " * 8)], "doc_id long, text string")
    assert periodic_runs.collapse_runs(docs).select(F.size("runs"), "collapsed").distinct().collect() == [(1, "x")]
