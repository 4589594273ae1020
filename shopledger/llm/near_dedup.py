"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct word shingles. Each random permutation
of the shingles gives two signature values, the smallest and the largest, so
half the hash evaluations of plain MinHash fill the same signature. Values are
banded; documents that share a band are candidates, and each link is confirmed
on the full shingle sets.

Groups of copies stay cheap however large they are:

* documents with equal sets are represented by the smallest id;
* in each band bucket the documents are compared with the bucket's most
  central member first, not with each other;
* what is then still apart around one centre is compared in blocks that return
  a spanning forest, not all links. Members so close to the centre that they
  cannot reach anything apart are left out (Jaccard distance obeys the triangle
  inequality).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.components import connected_components
from shopledger.llm.words import folded_words
from shopledger.session import new_run_dir

#: Signature values per band.
BAND_ROWS = 5
#: Accepted chance that a pair exactly at the threshold shares no band.
MISS_CHANCE = 1e-7
#: Members of one centre that are compared with as many others in one task.
BLOCK_MEMBERS = 400


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of ``text``.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = folded_words(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):  # an odd multiplier and a shift per place make the order count
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(total)]
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(total ^ (total >> np.uint64(32)))


class Bands:
    """Band keys of min-max signatures for a similarity of at least ``percent`` of 100."""

    def __init__(self, percent: int, seed: int = 11):
        count = math.ceil(math.log(MISS_CHANCE) / math.log1p(-(percent / 100) ** BAND_ROWS) / 2) * 2
        draw = np.random.default_rng(seed).integers(0, 2**63, (3, count * BAND_ROWS // 2), dtype=np.uint64)
        self.factor, self.shift = (draw[0] << np.uint64(1) | np.uint64(1))[:, None], draw[1][:, None]
        self.number = np.arange(count, dtype=np.uint64)
        self.mix = draw[2][:BAND_ROWS] << np.uint64(1) | np.uint64(1)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One key per band; minima fill the first half of the bands, maxima the second."""
        low, high = [], []
        for i in range(0, len(shingles), 2048):
            ranks = shingles[i:i + 2048] * self.factor + self.shift
            low.append(ranks.min(axis=1))
            high.append(ranks.max(axis=1))
        values = np.concatenate([np.min(low, axis=0), np.max(high, axis=0)]).reshape(-1, BAND_ROWS)
        key = ((values ^ (values >> np.uint64(31))) * self.mix).sum(axis=1, dtype=np.uint64) + self.number
        return ((key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def _sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            counts, digests, keys = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                counts.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                keys.append(bands.keys(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, type=pa.int64()), pa.array(digests, type=pa.binary()),
                 pa.array(keys, type=pa.list_(pa.int64()))], names=["id", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(run, "id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                sets = [shingle_set(text.as_py(), width).view(np.int64) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, type=pa.list_(pa.int64()))],
                                                 names=["id", "shingles"])

    return docs.mapInArrow(run, "id bigint, shingles array<bigint>")


def _compare(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Add ``similarity``, from the full sets, to distinct pairs (``a``, ``b``)."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # Rows that share an id hold one document; one of them is enough.
    sets = _full_sets(docs.join(needed, "id", "left_semi"), width)
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b").withColumn("common", common)
            .select("a", "b", "common", (F.size("left") + F.size("right") - F.col("common")).alias("joint")))


def _link_members(members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the roots of members that share a centre and are similar.

    Every two members of a centre meet in blocks of bounded size. A block
    compares the full sets and returns at most one row per member.
    """
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    sets = _full_sets(docs.join(members.select("id").distinct(), "id", "left_semi"), width)
    placed = members.join(sets, "id").select("centre", F.explode(meetings).alias("blocks"), "root", "shingles").select(
        "centre", "blocks.*", "root", "shingles")

    def link(table: pa.Table) -> pa.Table:
        roots = table.column("root").to_numpy()
        shingles = table.column("shingles").combine_chunks()
        sizes = np.diff(shingles.offsets.to_numpy())
        member = np.repeat(np.arange(len(roots)), sizes)
        _, number, count = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = np.flatnonzero(count > 1)
        common = np.zeros((len(roots), len(roots)), dtype=np.float32)
        for at in range(0, len(shared), 8192):  # counts stay exact in single precision
            part = shared[at:at + 8192]
            inside = (number >= part[0]) & (number <= part[-1]) & (count[number] > 1)
            held = np.zeros((len(roots), len(part)), dtype=np.float32)
            held[member[inside], np.searchsorted(part, number[inside])] = 1
            common += held @ held.T
        linked = common * 100 >= (sizes[:, None] + sizes - common) * percent
        np.fill_diagonal(linked, True)
        label = roots
        while True:  # members take the smallest root that they can reach inside the block
            lower = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
            if (lower == label).all():
                break
            label = lower
        moved = label != roots
        return pa.table({"a": roots[moved], "b": label[moved]})

    return placed.groupBy("centre", "i", "j").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` of 100 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (whether the document
    has that id). Texts that are NULL, empty or without words are linked with
    nothing, and so are rows without an id, which are kept with a NULL
    component. An id must stand for one text; repeated rows share their result.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near_dedup")
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    _sketches(named, width, percent).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    same = sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("first_id"))
    firsts = (sketches.join(same, "digest").where("id = first_id").dropDuplicates(["id"])
              .select("id", "n_shingles", F.explode("bands").alias("bucket")))
    crowds = firsts.groupBy("bucket").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    firsts.join(crowds, "bucket").write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")

    # The member with the most company over all its buckets is the most central one.
    company = crowded.groupBy("id").agg(F.sum("crowd").alias("company"))
    centres = crowded.join(company, "id").groupBy("bucket").agg(
        F.max(F.struct("company", -F.col("id"), "n_shingles")).alias("best"))
    centres = centres.select("bucket", (-F.col("best.col2")).alias("centre"), F.col("best.n_shingles").alias("centre_size"))
    spokes = crowded.join(centres, "bucket").where("id != centre").select(
        F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    _compare(spokes, named, width).write.parquet(f"{folder}/spokes")
    spokes = spark.read.parquet(f"{folder}/spokes")
    linked = F.col("common") * 100 >= F.col("joint") * percent
    roots = connected_components(spokes.where(linked).select("a", "b"))

    # Two members of a bucket are both compared with its centre, so those still apart share a centre.
    around = (spokes.select(F.col("b").alias("centre"), F.col("a").alias("id"), (1 - F.col("common") / F.col("joint")).alias("distance"))
              .join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")))
    slack = 1 - percent / 100
    apart = around.groupBy("centre").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("members"),
        F.min(F.when(F.col("distance") > slack, F.col("distance"))).alias("nearest")).where("low != high")
    open_members = around.join(apart, "centre").where(F.col("distance") >= F.coalesce("nearest", F.lit(0.0)) - slack - 1e-9)
    _link_members(open_members, named, width, percent).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    if links.head(1):
        roots = connected_components(links.unionByName(roots.select(F.col("id").alias("a"), F.col("root").alias("b"))))

    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first_id", "doc_id"))
    return (sketches.select(F.col("id").alias("doc_id"), "n_shingles", "digest").join(same, "digest", "left")
            .join(roots.withColumnRenamed("id", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without those that a near-duplicate with a smaller id replaces."""
    dropped = near_duplicates(docs, **options).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
