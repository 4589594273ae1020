"""Repeated passages across documents, found in a compacted graph of word sequences.

Every window of ``WINDOW`` words that also starts in a document with a smaller
id is removed. The windows are the edges of a de Bruijn graph: each leads from
its first ``WINDOW - 1`` words to its last. A corpus has about as many edges as
words, so they are compacted early and hardly ever handled one by one:

1. Paths. Each edge is assigned its anchor, the sequence of ``ANCHOR`` words in
   it with the smallest hash. Neighbouring edges mostly share theirs and form one
   path. Equal edges have equal anchors, so documents that share a passage cut it
   into the same paths. Paths whose anchor occurs in one document end here.
2. Compaction. A path continues into another without branching if the places
   where the one ends are exactly the places where the other starts. Such
   paths are joined, and their source, the place in the document with the
   smallest id, gives their order. A long repeated span becomes one entry.
3. Branches. Where different paths share an anchor, as at both ends of a shared
   passage, their words are read at their source and compared edge by edge.
4. Each document looks up its places and loses the words found to be repeated.

Edges are told apart by two independent 64-bit hashes, their anchor's and
their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.skew import join_by_key
from shopledger.llm.word_arrays import WordArrays, mix, rolling, sliding_min
from shopledger.llm.words import bounded_slices
from shopledger.session import new_run_dir

#: Words of a passage that counts as repeated, and of an anchor.
WINDOW, ANCHOR = 50, 20


def edge_hashes(arrays: WordArrays) -> tuple[np.ndarray, np.ndarray]:
    """The anchor and the hash of the window that starts at each word; some windows run on into the next text."""
    hashes = arrays.hashes()
    return sliding_min(rolling(hashes, ANCHOR), WINDOW - ANCHOR + 1), rolling(hashes, WINDOW)


def local_paths(arrays: WordArrays) -> tuple[np.ndarray, ...]:
    """Paths of neighbouring windows with one anchor: text, start in it, windows, anchor and hash of each."""
    anchors, edges = edge_hashes(arrays)
    if not len(edges):
        return tuple(np.empty(0, dtype=kind) for kind in ("i8", "i8", "i8", "u8", "u8"))
    places = np.arange(len(edges))
    inside = np.repeat(arrays.bounds[1:], np.diff(arrays.bounds))[:len(edges)] - places >= WINDOW
    new = np.ones(len(edges), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(first, append=len(edges))
    order = (places - np.repeat(first, windows)).astype(np.uint64)
    paths = np.add.reduceat(mix(edges + order), first)
    first, windows, paths = first[inside[first]], windows[inside[first]], paths[inside[first]]
    text = np.searchsorted(arrays.bounds, first, "right") - 1
    return text, first - arrays.bounds[text], windows, anchors[first], paths


def _all_paths(texts: DataFrame) -> DataFrame:
    """Every path of every text that has an id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = ["" if text is None else text for text in batch.column("text").to_pylist()]
            for part in bounded_slices(bodies):
                text, start, windows, anchors, paths = local_paths(WordArrays(bodies[part.start:part.stop]))
                rows = pa.array(text + part.start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("row").take(rows), pa.array(start.astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(anchors.view(np.int64)), pa.array(paths.view(np.int64))],
                    names=["doc_id", "row", "start", "windows", "anchor", "path"])

    return texts.where("doc_id IS NOT NULL").mapInArrow(
        run, "doc_id bigint, row bigint, start int, windows int, anchor bigint, path bigint")


def _edges_at_source(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """The edges of ``paths``, read at their source: ``anchor``, ``path``, ``first_doc``, ``place`` in the path, ``edge``."""
    wanted = paths.groupBy(F.col("source.row").alias("row")).agg(
        F.collect_list(F.struct("anchor", "path", "first_doc", "source.start", "windows")).alias("paths"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, found in zip(batch.column("text"), batch.column("paths")):
                _, edges = edge_hashes(WordArrays([text.as_py()]))
                own = pa.RecordBatch.from_struct_array(found.values)
                windows = own.column("windows").to_numpy()
                path = np.repeat(np.arange(len(windows)), windows)
                place = np.arange(len(path)) - np.repeat(np.cumsum(windows) - windows, windows)
                edge = edges[own.column("start").to_numpy()[path] + place].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(name).take(pa.array(path)) for name in ("anchor", "path", "first_doc")),
                     pa.array(place.astype(np.int32)), pa.array(edge)], names=["anchor", "path", "first_doc", "place", "edge"])

    return texts.join(wanted, "row").select("text", "paths").mapInArrow(
        run, "anchor bigint, path bigint, first_doc bigint, place int, edge bigint")


def _compacted(paths: DataFrame) -> DataFrame:
    """Join ``paths`` that follow one another wherever they occur; each chain is looked up by its first path."""
    before = paths.select(F.col("ends").alias("starts"), "size", F.struct(
        "source.doc_id", "source.row", (F.col("source.start") + F.col("windows")).alias("start")).alias("source"), F.lit(True).alias("continued"))
    linked = paths.join(before, ["starts", "size", "source"], "left")
    along = Window.partitionBy("source.row").orderBy("source.start")
    chain = F.sum(F.when(F.col("continued"), 0).otherwise(1)).over(along)
    return linked.select("*", F.col("source.row").alias("row"), chain.alias("chain")).groupBy("row", "chain").agg(
        F.min_by(F.struct("anchor", "path", "first_doc", "size"), "source.start").alias("head"),
        F.sum("windows").cast("int").alias("windows")).select("head.*", "windows", F.lit(None).cast("array<int>").alias("places"))


def repeated_windows(texts: DataFrame, folder: str) -> DataFrame:
    """Where windows stand that also start in a document with a smaller id: ``row``, ``start`` and ``windows`` from there.

    ``texts`` has ``doc_id``, ``row`` (a key of the row's content) and
    ``text``. Steps that are read several times are written to ``folder``.
    """
    spark = texts.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    anchors = stored(_all_paths(texts).groupBy("anchor").agg(
        F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        (F.min("path") != F.max("path")).alias("branches")).where("low < high").drop("low", "high"), "anchors")
    places = stored(join_by_key(_all_paths(texts), anchors, ["anchor"], "size").drop("size"), "places")

    def ends(start: Column) -> Column:
        return F.sum(F.xxhash64("row", start).cast("decimal(20,0)"))

    paths = stored(places.groupBy("anchor", "path", "branches").agg(
        F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
        F.min("windows").alias("windows"), F.min(F.struct("doc_id", "row", "start")).alias("source"),
        ends(F.col("start")).alias("starts"), ends(F.col("start") + F.col("windows")).alias("ends")), "paths")

    edges = stored(_edges_at_source(texts, paths.where("branches")), "edges")
    shared = stored(edges.groupBy("anchor", "edge").agg(F.count(F.lit(1)).alias("edge_size"), F.min("first_doc").alias("edge_doc"),
                                                        F.max("first_doc").alias("last")).where("edge_doc < last").drop("last"), "shared")
    earlier = join_by_key(edges, shared, ["anchor", "edge"], "edge_size").where("edge_doc < first_doc").groupBy("anchor", "path").agg(
        F.collect_set("place").alias("places"))
    branches = paths.where("branches").join(earlier, ["anchor", "path"], "left").where("first_doc < last_doc OR places IS NOT NULL")
    known = stored(_compacted(paths.where("NOT branches")).unionByName(
        branches.select("anchor", "path", "first_doc", "size", "windows", "places")), "known")

    hits = join_by_key(places.drop("windows", "branches"), known, ["anchor", "path"], "size")
    # A path's first document only loses the windows that stand in a still earlier one.
    whole = F.array(F.struct("start", "windows"))
    single = F.transform("places", lambda place: F.struct((F.col("start") + place).alias("start"), F.lit(1).alias("windows")))
    return hits.select("row", F.inline(F.when(F.col("doc_id") > F.col("first_doc"), whole).otherwise(single)))


def remove_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``WINDOW`` words that also starts in a document with a smaller id.

    Words are compared as they are, in whole texts, and windows are judged on
    the input, not on what is left. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the words left joined by one space.
    NULL texts have no words. Rows without an id neither lose words nor make
    others lose them; rows that share an id count as one document and keep what
    they have in common.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(F.col(key).cast("long"), F.col(text)).alias("row"),
                        F.col(text).alias("text"))
    repeated = repeated_windows(texts, new_run_dir(docs.sparkSession, "passage_dedup"))
    covers = repeated.groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("covers"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = ["" if text is None else text for text in batch.column("text").to_pylist()]
            for part in bounded_slices(bodies):
                arrays = WordArrays(bodies[part.start:part.stop])
                change = np.zeros(len(arrays.starts) + 1, dtype=np.int64)
                covers = batch.column("covers").slice(part.start, len(part))
                text, spans = pc.list_parent_indices(covers).to_numpy(), covers.flatten()
                starts = spans.field("start").to_numpy() + arrays.bounds[text]
                np.add.at(change, starts, 1)
                np.add.at(change, starts + spans.field("windows").to_numpy() + WINDOW - 1, -1)
                removed = np.cumsum(change[:-1]) > 0
                lost = np.diff(np.concatenate([[0], np.cumsum(removed)])[arrays.bounds])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.start, len(part)), pa.array(np.diff(arrays.bounds)), pa.array(lost), arrays.joined(~removed)],
                    names=["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(covers, "row", "left").select("doc_id", "text", "covers").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
