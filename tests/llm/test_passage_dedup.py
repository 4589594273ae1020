"""Repeated passages against a brute-force search over all windows."""

from __future__ import annotations

import random

import pytest

from shopledger.llm import passage_dedup

SCHEMA = "doc_id long, text string, row string, path string"


def expected(rows: list[tuple]) -> list[tuple]:
    first: dict[tuple, int] = {}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        for i in range(len(words) - 49 if doc_id is not None else 0):
            window = tuple(words[i:i + 50])
            first[window] = min(doc_id, first.get(window, doc_id))
    found = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        lost = {j for i in range(len(words) - 49 if doc_id is not None else 0) if first[tuple(words[i:i + 50])] < doc_id
                for j in range(i, i + 50)}
        found.append((doc_id, len(words), len(lost), " ".join(w for i, w in enumerate(words) if i not in lost)))
    return found


def corpus(seed: int) -> list[tuple]:
    """Random texts that share passages of about 50 words, whole or with a word changed (made up for the test)."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(200)]

    def some(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    passages = [some(n) for n in (20, 45, 49, 50, 51, 60, 90, 300)]
    texts: list[str | None] = []
    for _ in range(120):
        words = some(rng.randrange(60))
        for _ in range(rng.randrange(4)):
            words += rng.choice(passages)[rng.choice((0, 0, 1, 7)):] + some(rng.choice((0, 0, 3, 30)))
        if len(words) > 80 and rng.random() < 0.3:
            words[rng.randrange(len(words))] = "changed"
        texts += [rng.choice((" ", "\n", "  ")).join(words)] * rng.choice((1, 1, 1, 3))
    texts += [None, "", " \t", "one", "same " * 49, "same " * 50, "same " * 120, "same " * 130, "x y z " * 40, "y z x " * 40]
    rng.shuffle(texts)
    return [(i * 3 - 90, text, "clash", "clash") for i, text in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_removed_words_match_brute_force(spark, seed):
    rows = corpus(seed)
    found = passage_dedup.remove_passages(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_rows_without_id_and_with_shared_ids(spark):
    passage = " ".join(f"w{i}" for i in range(80))
    rows = [(None, passage), (None, passage), (7, passage), (7, passage), (7, f"{passage} more"), (9, f"so {passage}"), (9, f"so {passage}")]
    found = passage_dedup.remove_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected(rows)))


def test_a_very_common_passage_is_spread_over_tasks(spark, monkeypatch):
    from shopledger.llm import skew
    monkeypatch.setattr(skew, "HOT_SHARE", 20)
    rows = corpus(4)
    found = passage_dedup.remove_passages(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_empty_table_gives_no_rows(spark):
    assert passage_dedup.remove_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
