"""Repeated substrings across documents, by a distributed merge sort of suffixes.

Every string of ``WINDOW`` bytes that also starts in a document with a smaller
id is removed. Sorting all suffixes of a corpus would move fifty times its
size, so the sort is given few and short suffixes without losing any match:

1. Anchors. Each window is assigned its anchor, the byte sequence inside it
   with the smallest hash. Equal windows have equal anchors, and consecutive
   windows mostly share theirs: they form one block, the suffix at the first
   window cut off after the last one. Blocks whose anchor occurs in a single
   document cannot match and are left out.
2. Runs. Each shard of documents sorts its blocks by anchor and bytes. Of equal
   blocks only those of the smallest document are passed on, so a passage in a
   third of all documents costs one entry per shard. Runs are front-coded: an
   entry holds only the bytes that differ from the entry before it.
3. Merge. The runs meet in a loser tree that remembers how many bytes each
   run's head shares with the last entry taken. Heads are compared from there
   on only, or not at all if these lengths differ.
4. In merged order equal blocks stand side by side. Different blocks with one
   anchor may still share windows; these are looked up window by window.

Documents are spread over shards by hash. All steps over the texts read the
same shuffled copy of them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.word_arrays import mix

#: Bytes of a string that counts as repeated, and of an anchor.
WINDOW, ANCHOR = 50, 20
#: Text bytes per shard of documents and per merge.
SHARD_BYTES, MERGE_BYTES = 6 << 20, 24 << 20
#: Text positions hashed at a time.
SEGMENT = 1 << 19

_BYTE_HASH = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """The anchor of each window of ``data``: the smallest hash in it, spread evenly over 64 bits."""
    hashes, width, factor = _BYTE_HASH[data], 1, _BASE
    widths = {1: hashes}
    while width * 2 <= ANCHOR:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = width * 2, factor * factor % 2**64
        widths[width] = hashes
    rest = ANCHOR - width
    if rest:  # two overlapping halves cover the anchor
        hashes = hashes[:-rest] * np.uint64(_BASE) + (hashes[rest:] ^ np.uint64(factor))
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    places, span = WINDOW - ANCHOR + 1, 1
    while span * 2 <= places:
        hashes, span = np.minimum(hashes[:-span], hashes[span:]), span * 2
    # The smallest of many hashes are small numbers; mixed once more, they fill the whole range evenly.
    return mix(np.minimum(hashes[:len(hashes) - (places - span)], hashes[places - span:]))


class Shard:
    """The texts of one shard in a fixed order, and their blocks."""

    def __init__(self, table: pa.Table):
        rows = sorted(zip(table.column("doc_id").to_pylist(), (t or "" for t in table.column("text").to_pylist())),
                      key=lambda row: (row[0] is None, row[0] or 0, row[1]))
        self.doc_ids = [doc_id for doc_id, _ in rows]
        self.texts = [text.encode() for _, text in rows]

    def find_blocks(self) -> None:
        """Set ``start``, ``windows``, ``anchor`` and ``row`` of every block; rows without an id have none."""
        named = [text for doc_id, text in zip(self.doc_ids, self.texts) if doc_id is not None]
        self.data = b"".join(named)
        data = np.frombuffer(self.data, dtype=np.uint8)
        self.ends = np.cumsum([len(text) for text in named], dtype=np.int64)
        whole = np.ones(len(data), dtype=bool)  # whether a window starting here stays in its document
        for end, text in zip(self.ends, named):
            whole[end - min(len(text), WINDOW - 1):end] = False
        found = []
        for at in range(0, len(data) - WINDOW + 1, SEGMENT):
            anchors = _anchor_hashes(data[at:at + SEGMENT + WINDOW - 1])
            inside = whole[at:at + len(anchors)]
            new = np.ones(len(anchors), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
            first = np.flatnonzero(new)
            count = np.diff(first, append=len(anchors))
            keep = inside[first]
            found.append((first[keep] + at, count[keep], anchors[first[keep]]))
        empty = np.empty(0, dtype=np.int64)
        self.start = np.concatenate([empty, *(f[0] for f in found)])
        self.windows = np.concatenate([empty, *(f[1] for f in found)])
        self.anchor = np.concatenate([empty.astype(np.uint64), *(f[2] for f in found)])
        self.row = np.searchsorted(self.ends, self.start, "right")

    def distinct_anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted anchors, and which of them occur in several documents of this shard."""
        anchors, inverse = np.unique(self.anchor, return_inverse=True)
        ids = np.array([i for i in self.doc_ids if i is not None], dtype=np.int64)[self.row]
        low, high = np.full(len(anchors), 2**63 - 1), np.full(len(anchors), -2**63)
        np.minimum.at(low, inverse, ids)
        np.maximum.at(high, inverse, ids)
        self.inverse = inverse
        return anchors, low != high


def _bucket_edges(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """Where each merge's share of the sorted ``anchors`` begins and ends."""
    limits = [(i << 64) // buckets for i in range(1, buckets)]
    inner = np.searchsorted(anchors, np.array(limits, dtype=np.uint64))
    return np.concatenate([[0], inner, [len(anchors)]]).astype(np.int64)


def common_prefix(x: bytes, y: bytes, known: int) -> int:
    """Length of the common prefix of ``x`` and ``y``, whose first ``known`` bytes are equal."""
    end = min(len(x), len(y))
    differing = int.from_bytes(x[known:end]) ^ int.from_bytes(y[known:end])
    return end - (differing.bit_length() + 7) // 8


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs given as keys and the prefix that each shares with the key before it.

    Yields (run, position, prefix shared with the entry yielded before).
    """
    count = len(runs)
    position, shared = [0] * count, [0 if keys else -1 for keys, _ in runs]  # -1: the run has ended
    heads = [keys[0] if keys else b"" for keys, _ in runs]

    def play(i: int, j: int) -> tuple[int, int]:
        """The winner and the loser; the loser then knows its common prefix with the winner."""
        if shared[i] != shared[j]:
            return (i, j) if shared[i] > shared[j] else (j, i)
        if shared[i] < 0:
            return i, j
        x, y = heads[i], heads[j]
        same = common_prefix(x, y, shared[i])
        winner, loser = (i, j) if x[same:same + 1] <= y[same:same + 1] else (j, i)
        shared[loser] = same
        return winner, loser

    losers = [0] * count
    nodes = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        nodes[node], losers[node] = play(nodes[2 * node], nodes[2 * node + 1])
    winner = nodes[1] if count > 1 else 0
    while count and shared[winner] >= 0:
        at = position[winner]
        yield winner, at, shared[winner]
        keys, prefixes = runs[winner]
        position[winner] = at = at + 1
        if at < len(keys):
            heads[winner], shared[winner] = keys[at], prefixes[at]
        else:
            shared[winner] = -1
        node = (winner + count) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _covered_windows(blocks: list[tuple[int, bytes, list]]) -> Iterator[tuple[tuple, int, int]]:
    """(entry, first window, windows) wherever blocks with one anchor repeat a smaller document's window."""
    seen: dict[bytes, int] = {}
    for doc_id, text, entries in sorted(blocks, key=lambda block: block[0]):
        first = None
        for i in range(len(text) - WINDOW + 2):
            repeated = i <= len(text) - WINDOW and seen.setdefault(text[i:i + WINDOW], doc_id) < doc_id
            if repeated and first is None:
                first = i
            elif not repeated and first is not None:
                yield from ((entry, first, i - first) for entry in entries)
                first = None


def _covers(bucket: int, covers: list[tuple[int, int, int, int]]) -> list[dict]:
    """One row per shard for covers given as (shard, row, start, windows)."""
    table = np.array(covers, dtype=np.int64).reshape(-1, 4)
    table = table[np.argsort(table[:, 0], kind="stable")]
    shards, first = np.unique(table[:, 0], return_index=True)
    return [{"bucket": bucket, "shard": int(shard), "covers": part[:, 1:].astype("<i4").tobytes()}
            for shard, part in zip(shards, np.split(table, first[1:]))]


_ENTRY = np.dtype([("doc_id", "<i8"), ("row", "<i4"), ("start", "<i4"), ("prefix", "<i4"), ("tail", "<i4")])
_RUN = pa.schema([("bucket", pa.int32()), ("shard", pa.int32()), ("entries", pa.binary()), ("tails", pa.binary()),
                  ("covers", pa.binary())])
_RUN_TYPE = "bucket int, shard int, entries binary, tails binary, covers binary"


def _sorted_runs(shard: Shard, number: int, repeated: np.ndarray, anchors: np.ndarray, buckets: int) -> list[dict]:
    """The front-coded runs of one shard, one per bucket, and what the shard can settle by itself."""
    ids = [i for i in shard.doc_ids if i is not None]
    chosen = np.flatnonzero(repeated[shard.inverse])
    begins = np.concatenate([[0], shard.ends])
    keys = []
    for anchor, start, windows, row in zip(shard.anchor[chosen].astype(">u8"), shard.start[chosen].tolist(),
                                           shard.windows[chosen].tolist(), shard.row[chosen].tolist()):
        keys.append((anchor.tobytes() + shard.data[start:start + windows + WINDOW - 1], ids[row], row, start - int(begins[row])))
    keys.sort()
    limits = [((i << 64) // buckets).to_bytes(8) for i in range(1, buckets)] + [b"\xff" * 9]
    rows, settled, entries, tails, bucket = [], [], [], [], 0
    last, last_id, packer = b"", None, zstandard.ZstdCompressor(3)

    def close() -> None:
        if entries:
            rows.append({"bucket": bucket, "shard": number, "entries": np.array(entries, dtype=_ENTRY).tobytes(),
                         "tails": packer.compress(b"".join(tails))})

    for key, doc_id, row, start in keys:
        if key == last and doc_id != last_id:  # the same block stands in a smaller document
            settled.append((number, row, start, len(key) - 8 - WINDOW + 1))
            continue
        while key >= limits[bucket]:
            close()
            entries, tails, last, bucket = [], [], b"", bucket + 1
        prefix = common_prefix(last, key, 0)
        entries.append((doc_id, row, start, prefix, len(key) - prefix))
        tails.append(key[prefix:])
        last, last_id = key, doc_id
    close()
    # What is settled needs no merge; it travels in a group of its own.
    return rows + _covers(buckets + number, settled)


def _merge(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    result = [row for row in rows if row["covers"] is not None]
    runs, payloads, shards = [], [], []
    for row in rows:
        if row["covers"] is not None:
            continue
        entries = np.frombuffer(row["entries"], dtype=_ENTRY)
        tails, keys, at, last = zstandard.ZstdDecompressor().decompress(row["tails"]), [], 0, b""
        prefixes = entries["prefix"].tolist()
        for prefix, size in zip(prefixes, entries["tail"].tolist()):
            last = last[:prefix] + tails[at:at + size]
            keys.append(last)
            at += size
        runs.append((keys, prefixes))
        payloads.append(list(zip(entries["doc_id"].tolist(), entries["row"].tolist(), entries["start"].tolist())))
        shards.append(row["shard"])
    covers: list[tuple[int, int, int, int]] = []
    blocks: list[tuple[int, bytes, list]] = []  # different blocks with one anchor: smallest document, bytes, its entries

    def settle() -> None:
        if len(blocks) > 1:
            covers.extend((shard, row, start + first, windows)
                          for (shard, row, start), first, windows in _covered_windows(blocks))

    last = b""
    for run, position, prefix in merge_runs(runs):
        key, (doc_id, row, start) = runs[run][0][position], payloads[run][position]
        entry = (shards[run], row, start)
        if prefix == len(key) == len(last):
            smallest, text, entries = blocks[-1]
            if doc_id == smallest:
                entries.append(entry)
            elif doc_id < smallest:
                covers.extend((*e, len(text) - WINDOW + 1) for e in entries)
                blocks[-1] = (doc_id, text, [entry])
            else:
                covers.append((*entry, len(text) - WINDOW + 1))
        else:
            if prefix < 8:
                settle()
                blocks = []
            blocks.append((doc_id, key[8:], [entry]))
        last = key
    settle()
    if covers:
        result += _covers(-1, covers)
    return pa.Table.from_pylist(result, schema=_RUN)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a ``WINDOW``-byte string that also starts in a document with a smaller id.

    Texts are taken as UTF-8 bytes, whole and as given: strings are judged on
    the input, not on what is left. Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept``
    (the remaining bytes) and ``kept_sha256``. NULL texts count as empty. Rows
    without an id neither lose bytes nor make others lose them; rows that share
    an id count as one document and keep what they have in common.
    """
    named = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, buckets = math.ceil(size / SHARD_BYTES) or 1, math.ceil(size / MERGE_BYTES) or 1
    placed = named.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int"))

    def list_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        shard = Shard(table)
        shard.find_blocks()
        anchors, _ = shard.distinct_anchors()
        edges, low = _bucket_edges(anchors, buckets), anchors.astype("<u4")
        parts = [low[a:b].tobytes() for a, b in zip(edges, edges[1:])]
        return pa.table({"bucket": pa.array(range(buckets), type=pa.int32()),
                         "shard": pa.array([key[0].as_py()] * buckets, type=pa.int32()), "anchors": pa.array(parts, type=pa.binary())})

    def find_repeated(table: pa.Table) -> pa.Table:
        # Within a bucket 32 bits tell anchors apart well enough: a mix-up lets a block through that matches nothing.
        lists = [np.frombuffer(part, dtype="<u4") for part in table.column("anchors").to_pylist()]
        values = np.sort(np.concatenate(lists))
        twice = np.unique(values[1:][values[1:] == values[:-1]])
        flags = []
        for part in lists:
            at = np.searchsorted(twice, part)
            at[at == len(twice)] = 0
            flags.append(np.packbits(twice[at] == part if len(twice) else np.zeros(len(part), dtype=bool)).tobytes())
        return pa.table({"shard": table.column("shard"), "bucket": table.column("bucket"), "flags": pa.array(flags, type=pa.binary())})

    def sort_blocks(key: tuple[pa.Scalar, ...], texts: pa.Table, flags: pa.Table) -> pa.Table:
        shard = Shard(texts)
        shard.find_blocks()
        anchors, repeated = shard.distinct_anchors()
        edges = _bucket_edges(anchors, buckets)
        for bucket, bits in zip(flags.column("bucket").to_pylist(), flags.column("flags").to_pylist()):
            a, b = edges[bucket], edges[bucket + 1]
            repeated[a:b] |= np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=b - a).astype(bool)
        return pa.Table.from_pylist(_sorted_runs(shard, key[0].as_py(), repeated, anchors, buckets), schema=_RUN)

    def cut(texts: pa.Table, covers: pa.Table) -> pa.Table:
        shard, rows = Shard(texts), []
        parts = [np.frombuffer(part, dtype="<i4").reshape(-1, 3) for part in covers.column("covers").to_pylist()]
        spans = np.concatenate([np.empty((0, 3), dtype=np.int32), *parts])
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        edges = np.searchsorted(spans[:, 0], np.arange(len(shard.texts) + 1))
        for i, (doc_id, body) in enumerate(zip(shard.doc_ids, shard.texts)):
            change = np.zeros(len(body) + 1, dtype=np.int32)
            own = spans[edges[i]:edges[i + 1]]
            np.add.at(change, own[:, 1], 1)
            np.add.at(change, own[:, 1] + own[:, 2] + WINDOW - 1, -1)
            removed = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(body, dtype=np.uint8)[~removed].tobytes()
            begins = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(len(body) > 0 and removed[0])
            rows.append((doc_id, len(body), len(body) - len(kept), begins, kept, hashlib.sha256(kept).hexdigest()))
        kinds = [pa.int64()] * 4 + [pa.binary(), pa.string()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
        return pa.table([pa.array(column, type=kind) for column, kind in zip(zip(*rows), kinds)] if rows else
                        [pa.array([], type=kind) for kind in kinds], names=names)

    listed = placed.groupBy("shard").applyInArrow(list_anchors, "bucket int, shard int, anchors binary")
    repeated = listed.groupBy("bucket").applyInArrow(find_repeated, "shard int, bucket int, flags binary")
    runs = placed.groupBy("shard").cogroup(repeated.groupBy("shard")).applyInArrow(sort_blocks, _RUN_TYPE)
    covers = runs.groupBy("bucket").applyInArrow(_merge, _RUN_TYPE).select("shard", "covers")
    return placed.groupBy("shard").cogroup(covers.groupBy("shard")).applyInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")
