"""The trie of conversation prefixes, built by halving depths.

Conversations that begin alike can share the work on their common beginning.
The trie has a node for every distinct sequence of first turns. Growing it turn
by turn would take as many steps as the longest conversation has turns, and
adding up totals from the leaves as many again. Both are done by recursion over
halves of the depth instead, as in a van Emde Boas layout, so the number of
steps grows with the logarithm of the longest conversation:

* Naming. All sequences are cut at half depth. The turns up to the cut give
  each cut prefix its name. The trie above the cut and the forests below it,
  which hang from the named prefixes, are cut in the same way, all at once.
* Grafting. On the way back each tree below a cut has its totals, and they are
  added to all nodes between the top of its block and the cut.

No step gathers a conversation or the members of a node in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.ordering import global_row_number
from shopledger.llm.mixing import word_count
from shopledger.llm.skew import join_by_key
from shopledger.session import new_run_dir


class PrefixTrie(NamedTuple):
    """The nodes, and for each conversation the node where it ends.

    ``nodes``: ``node`` (its name), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (both over the node's subtree). ``ends``: ``node``, ``conv_id``.
    """

    nodes: DataFrame
    ends: DataFrame


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with ``place`` from 1 in each conversation.

    NULL turns come first; NULL roles and texts become empty. Equal turn
    numbers are ordered by role and text.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = global_row_number(filled, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "row_num")
    first = rows.groupBy("conv_id").agg(F.min("row_num").alias("first"), F.count(F.lit(1)).alias("size"))
    return join_by_key(rows, first, ["conv_id"], "size").select(
        "conv_id", "turn", "role", "text", (F.col("row_num") - F.col("first") + 1).cast("int").alias("place"))


def _name(above: Column | None, *content: Column | str) -> Column:
    """A name of 128 bits for ``content`` below the node named ``above``."""
    parts = [[] if above is None else [above[half]] for half in ("a", "b")]
    return F.struct(F.xxhash64(F.lit(1), *parts[0], *content).alias("a"), F.xxhash64(F.lit(2), *parts[1], *content).alias("b"))


def build_trie(turns: DataFrame, conversations: DataFrame) -> PrefixTrie:
    """The prefix trie of ``conversations`` (``conv_id``), whose turns are in ``turns`` (see ``numbered_turns``).

    A conversation without turns belongs to the root only; turns of other
    conversations are left out. Without conversations there are no nodes.
    ``saved_tokens`` adds up, for every node, the words of its last turn once
    for each member but one: what need not be worked out again.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "prefix_trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = stored(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct(), "members")
    numbered = numbered_turns(turns.join(members, "conv_id", "left_semi"))
    said = stored(numbered.select(
        "conv_id", F.col("place").alias("depth"), F.xxhash64(F.lit(1), "place", "role", "text").alias("a"),
        F.xxhash64(F.lit(2), "place", "role", "text").alias("b"), word_count(F.col("text")).alias("words")), "turns")
    deepest = said.agg(F.max("depth")).first()[0] or 0
    height = 1 << int(deepest).bit_length()  # above every depth, so that each depth is cut once
    root = _name(None, F.lit(0))

    names = None
    block = height
    while block > 1:
        half = block // 2
        low = F.expr(f"depth - 1 - (depth - 1) % {block}").cast("int")
        upper = said.where((F.col("depth") - 1) % block < half).groupBy("conv_id", low.alias("low")).agg(
            F.bit_xor("a").alias("xa"), F.bit_xor("b").alias("xb"), F.count(F.lit(1)).alias("n")).where(F.col("n") == half)
        if names is None:
            cut = upper.withColumn("above", root)
        else:
            above = names.select("conv_id", F.col("depth").alias("low"), F.col("node").alias("above"))
            cut = upper.join(above, ["conv_id", "low"], "left").withColumn("above", F.coalesce("above", root))
        cut = stored(cut.select("conv_id", (F.col("low") + half).alias("depth"), _name(F.col("above"), "xa", "xb").alias("node")), f"names_{half}")
        names, block = cut if names is None else names.unionByName(cut), half
    top = members.select("conv_id", F.lit(0).alias("depth"), root.alias("node"))
    names = stored(top if names is None else names.unionByName(top), "names")

    parents = names.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    steps = names.join(parents, ["conv_id", "depth"], "left").join(said.select("conv_id", "depth", "words"), ["conv_id", "depth"], "left")
    found = stored(steps.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.coalesce(F.max("words"), F.lit(0)).alias("words")), "found")
    children = found.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(found.join(children, "node", "left").fillna(0, "n_children"), "nodes")

    totals = nodes.select("node", "conv_id", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).cast("long").alias("saved_tokens"))
    block = 2
    while block <= height:
        half = block // 2
        trees = totals.where(F.col("depth") % block == half)
        # Any member passes through all nodes above the tree; the smallest one stands for it.
        grafts = trees.select("conv_id", "n_leaves", "saved_tokens", F.explode(F.sequence(F.col("depth") - half, F.col("depth") - 1)).alias("depth"))
        added = grafts.join(names, ["conv_id", "depth"]).groupBy("node").agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens"))
        totals = stored(totals.join(added, "node", "left").select(
            "node", "conv_id", "depth", (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_tokens", F.lit(0))).alias("saved_tokens")), f"totals_{block}")
        block *= 2

    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    known = join_by_key(nodes.where("depth > 0").select("node", "parent"), above, ["parent"], "n_children").select("node", "parent_conv_id")
    whole = nodes.join(totals.select("node", "n_leaves", "saved_tokens"), "node").join(known, "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    last = said.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = members.join(last, "conv_id", "left").fillna(0, "depth").join(names, ["conv_id", "depth"]).select("node", "conv_id")
    return PrefixTrie(whole, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the digest of the ids that end there, ascending and joined by commas.

    The ids of a node are hashed as they stream by in order, so a node may have
    any number of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([digest.hexdigest()])],
                                              names=["a", "b", "ends_sha256"])

        for batch in batches:
            a, b, ids = (batch.column(name).to_numpy() for name in ("a", "b", "conv_id"))
            edges = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])) if len(a) else []
            for first, end in zip(edges, [*edges[1:], len(a)]):
                listed = ",".join(map(str, ids[first:end].tolist())).encode()
                if node == (a[first], b[first]):
                    digest.update(b"," + listed)
                    continue
                if node is not None:
                    yield close()
                node, digest = (a[first], b[first]), hashlib.sha256(listed)
        if node is not None:
            yield close()

    flat = ends.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return flat.mapInArrow(run, "a bigint, b bigint, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")
