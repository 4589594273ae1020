"""Deduplication operators against brute-force versions on small made-up corpora."""

from __future__ import annotations

import hashlib
import random

import pytest

from shopledger.llm import exact_dedup, near_dedup, substring_dedup

SCHEMA = "doc_id long, text string, lang string, source string, digest string, id long"


def corpus(seed: int = 3) -> list[tuple]:
    """Random texts with copies, near copies, shared passages, NULLs and columns that clash with internal names."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    for text in texts[:20]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), text, f"{text[:rng.randrange(60)]}{passage}{text[60:]}"]
    texts += ["", None, " \t\n", "one", "One", "two words", "ab " * 200, "ab " * 150]
    rng.shuffle(texts)
    return [(i * 3 - 50, text, "en", "s", "clash", i) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r[0], set(near_dedup.shingle_set(r[1], 3).tolist())) for r in corpus()]
    root = {doc_id: doc_id for doc_id, _ in rows}
    for a, left in rows:
        for b, right in rows:
            if a < b and left and 100 * len(left & right) >= 85 * len(left | right):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    found = near_dedup.near_duplicates(docs, width=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert {r.doc_id: r.n_shingles for r in found} == {doc_id: len(s) for doc_id, s in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_members_apart_from_their_centre_are_still_linked(spark):
    rng = random.Random(1)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(30):  # copies a few words away from the base, some linked only with one another
        words = list(base)
        for i in rng.sample(range(120), rng.choice((2, 5, 6))):
            words[i] = f"x{rng.randrange(5)}"
        texts.append(" ".join(words))
    rows = [(i, text) for i, text in enumerate(texts)]
    sets = [set(near_dedup.shingle_set(text, 3).tolist()) for text in texts]
    root = list(range(30))
    for a in range(30):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == root


def test_exact_copies(docs):
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in corpus():
        groups.setdefault(text or "", []).append(doc_id)
    found = exact_dedup.find_copies(docs).select("doc.doc_id", "doc.text", "keep_id", "group_size", "kept", "digest").collect()
    assert len(found) == len(corpus())
    for r in found:
        same = groups[r.text or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert bytes(r.digest) == hashlib.sha256((r.text or "").encode()).digest()
    assert exact_dedup.distinct_documents(docs).columns == docs.columns


def test_repeated_rows_leave_one(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in exact_dedup.distinct_documents(rows).collect()) == [(0, "b"), (1, "a")]


def without_repeats(rows: list[tuple[int, bytes]]) -> dict[int, tuple]:
    first: dict[bytes, int] = {}
    for doc_id, text in rows:
        for i in range(len(text) - 49):
            first[text[i:i + 50]] = min(doc_id, first.get(text[i:i + 50], doc_id))
    result = {}
    for doc_id, text in rows:
        removed = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc_id:
                removed[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, r in zip(text, removed) if not r)
        spans = sum(r and not (i and removed[i - 1]) for i, r in enumerate(removed))
        result[doc_id] = (len(text), sum(removed), spans, kept)
    return result


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3000])
def test_repeated_passages_match_every_window(docs, monkeypatch, shard_bytes):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(substring_dedup, "MERGE_BYTES", shard_bytes * 2)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == without_repeats([(r[0], (r[1] or "").encode()) for r in corpus()])


def test_merge_keeps_order_and_prefixes():
    rng = random.Random(2)
    runs = []
    for _ in range(7):
        keys = sorted("".join(rng.choices("ab", k=rng.randint(0, 9))).encode() for _ in range(rng.randint(0, 40)))
        runs.append((keys, [substring_dedup.common_prefix(x, y, 0) for x, y in zip([b"", *keys], keys)]))
    merged, last = [], b""
    for run, position, shared in substring_dedup.merge_runs(runs):
        key = runs[run][0][position]
        assert shared == substring_dedup.common_prefix(last, key, 0)
        merged.append(key)
        last = key
    assert merged == sorted(key for keys, _ in runs for key in keys)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_duplicates(empty).count() == 0
    assert exact_dedup.find_copies(empty).count() == 0
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_rows_without_id(spark):
    long = "the same words again and again in a text of more than fifty bytes"
    rows = spark.createDataFrame([(None, long), (None, long), (4, long), (5, long)], "doc_id long, text string")
    near = {(r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicates(rows).collect()}
    assert near == {(None, None, True), (4, 4, True), (5, 4, False)}
    removed = sorted((r.doc_id or 0, r.n_removed) for r in substring_dedup.remove_repeats(rows).collect())
    assert removed == [(0, 0), (0, 0), (4, 0), (5, len(long))]
