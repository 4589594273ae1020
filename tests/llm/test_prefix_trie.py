"""The prefix trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shopledger.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def expected(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(prefix))))
        rows.add((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                  sum(len(p) == len(prefix) + 1 for p in below), len(leaves),
                  sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(spark, talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = [(c, t * 2, role or None, text or None, "clash") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    trie = prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA), ids)
    digests = trie.nodes.join(prefix_trie.end_digests(trie.ends), "node", "left")
    return [tuple(r) for r in digests.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                                             F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).collect()]


@pytest.mark.parametrize("longest", [1, 4, 9])
def test_nodes_match_dictionary_of_prefixes(spark, longest):
    rng = random.Random(longest)
    turn = [("user", "a b"), ("user", "c"), ("", "a b"), ("assistant", ""), ("usera", " b")]  # made-up turns
    talks = {i * 7 - 30: rng.choices(turn[:rng.randint(1, 5)], k=rng.randint(0, longest)) for i in range(60)}
    rows = found(spark, talks)
    assert len(rows) == len(set(rows)) and set(rows) == expected(talks)


def test_conversations_without_turns_and_none_at_all(spark):
    assert set(found(spark, {5: [], 3: []})) == expected({5: [], 3: []})
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.build_trie(nothing, nothing.select("conv_id")).nodes.count() == 0


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, 1, "u", "b", ""), (1, None, "u", "a", ""), (1, 1, "u", "b", ""), (None, 1, "u", "x", "")]
    numbered = prefix_trie.numbered_turns(spark.createDataFrame(rows, SCHEMA)).where("conv_id = 1").orderBy("place")
    assert [(r.text, r.place) for r in numbered.collect()] == [("a", 1), ("b", 2), ("b", 3)]


def test_ends_of_one_node_are_hashed_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        ends = spark.range(100).select(F.struct(F.lit(5).cast("long").alias("a"), F.floor(F.col("id") / 40).alias("b")).alias("node"), F.col("id").alias("conv_id"))
        digests = {r.node.b: r.ends_sha256 for r in prefix_trie.end_digests(ends).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert digests == {k: hashlib.sha256(",".join(str(i) for i in range(100) if i // 40 == k).encode()).hexdigest() for k in range(3)}
