"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

A token file is a Parquet folder whose rows are blocks of consecutive
documents in ascending document order. Within a block the ids are replaced by
their frequency rank, so the commonest 256 need one byte, the next 65,280 two
bytes and so on. The byte lengths are kept apart from the bytes themselves:
one control byte describes four ids (two bits each, length minus one). A
reader thus finds every position with a lookup table and a running sum and
never inspects ids one by one. The rank table is stored with its block, which
makes each block readable on its own.

    part, block   position of the block: write task, then number within it
    part_start    ids before the block in the same part
    doc_ids       documents of the block
    lengths       ids of each document, end id included
    by_rank       token id of each rank
    control, data the coded ranks
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.words import bounded_slices

BLOCK_TOKENS = 1 << 20
#: Encoded chunks that a worker remembers; the memory is emptied when full.
REMEMBERED_CHUNKS = 800_000
FILE_SCHEMA = ("part int, block int, part_start bigint, doc_ids array<bigint>, lengths array<int>, "
               "by_rank array<int>, control binary, data binary")
#: Byte length of each of the four ids that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1

#: Byte-level pre-tokenizers never join a blank that starts a word to what
#: stands before it, so a text can be encoded chunk by chunk.
_CHUNK = re.compile(r"(?= \S)")
#: What may follow a word as one run; apostrophes start contractions and underscores are left to the library.
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^`{|}~"
#: Byte-level vocabularies write each byte as a printable character: itself, or the next one from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = [chr(b) if b in _PRINTABLE else chr(256 + sum(x not in _PRINTABLE for x in range(b))) for b in range(256)]


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ``ranks``."""
    length = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-len(ranks) % 4 + len(ranks), dtype=np.uint8)
    codes[:len(ranks)] = length - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    raw = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), raw[np.arange(4) < length[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks behind ``control`` and ``data``."""
    length = LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    start = np.cumsum(length) - length
    raw = np.concatenate([np.frombuffer(data, dtype=np.uint8), np.zeros(3, dtype=np.uint8)])
    ranks = raw[start].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(length > k)
        ranks[longer] |= raw[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


class _Words(dict):
    """The ids of a blank followed by a chunk of text, worked out on first use.

    Raises ``ValueError`` for chunks that are empty or start with a blank: the
    pre-tokenizer may join those blanks to what stands before them.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.letters = str.maketrans(dict(enumerate(_BYTE_LETTERS)))

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace():
            raise ValueError("not the start of a word")
        body = chunk.rstrip(_PUNCTUATION)
        if not body.isalpha():
            coded = self.whole(" " + chunk)
        elif len(body) < len(chunk):
            coded = self[body] + self.run(chunk[len(body):])
        else:
            coded = self.run(" " + body)
        self[chunk] = coded
        return coded

    def run(self, text: str) -> bytes:
        """The ids of one word or run of punctuation, straight from the merge model."""
        spelled = text.replace(" ", _BYTE_LETTERS[32]) if text.isascii() else text.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def whole(self, text: str) -> bytes:
        """The ids of any text."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str):
    """A function from a text to its little-endian 32-bit ids."""
    from tokenizers import Tokenizer

    known = _Words(Tokenizer.from_str(tokenizer_json))

    def encode(text: str) -> bytes:
        if len(known) > REMEMBERED_CHUNKS:
            known.clear()
        try:
            first, *chunks = text.split(" ")
            return known.whole(first) + b"".join(map(known.__getitem__, chunks))
        except ValueError:  # several blanks in a row somewhere
            first, *chunks = _CHUNK.split(text)
            return known.whole(first) + b"".join([known[chunk[1:]] for chunk in chunks])

    return encode


def _block(part: int, number: int, start: int, doc_ids: list, coded: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(coded), dtype="<u4")
    values, inverse, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), dtype=np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    control, data = pack(rank[inverse])
    row = {"part": part, "block": number, "part_start": start, "doc_ids": doc_ids,
           "lengths": [len(c) // 4 for c in coded], "by_rank": values[order].astype(np.int32),
           "control": control, "data": data}
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()),
             pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(row.values(), types)], names=list(row))


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0,
                      block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to folder ``path`` in ascending document order.

    ``tokenizer_json`` is the content of a byte-level tokenizer file of the
    tokenizers library. ``end_id`` closes every document. A NULL text counts
    as empty and gives the end id alone; a NULL doc_id comes first; rows that
    repeat a doc_id are each written, next to one another.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        part, number, start, doc_ids, coded, held = 0, 0, 0, [], [], 0
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids = batch.column("doc_id").to_pylist()
            if ids:
                part = batch.column("part")[0].as_py()
            for rows in bounded_slices(texts):
                new = [encoder(texts[i]) + end for i in rows]
                doc_ids += [ids[i] for i in rows]
                coded += new
                held += sum(map(len, new)) // 4
                if held >= block_tokens:
                    yield _block(part, number, start, doc_ids, coded)
                    number, start, doc_ids, coded, held = number + 1, start + held, [], [], 0
        if coded:
            yield _block(part, number, start, doc_ids, coded)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("part", F.spark_partition_id()).mapInArrow(encode, FILE_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token file: ``doc_id``, ``start`` (ids before it), ``ids`` (end id included)."""
    return _read(spark, path, "ids array<int>", pa.list_(pa.int32()), lambda ids: ids.astype(np.int32))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token file: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of its 32-bit ids."""
    read = _read(spark, path, "ids_crc32 bigint", pa.int64(), lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    return read.select("doc_id", "start", "n_tokens", "ids_crc32")


def _read(spark: SparkSession, path: str, column: str, kind: pa.DataType, digest) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                lengths = row["lengths"].values.to_numpy().astype(np.int64)
                ranks = unpack(row["control"].as_py(), row["data"].as_py(), int(lengths.sum()))
                ids, ends = row["by_rank"].values.to_numpy()[ranks], np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(row["first"].as_py() + ends - lengths), pa.array(lengths),
                     pa.array([digest(ids[end - n:end]) for end, n in zip(ends, lengths)], type=kind)],
                    names=["doc_id", "start", "n_tokens", column.split()[0]])

    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, n: total + n)
    # One row per part: a window over them is tiny.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.max(F.col("part_start") + size).alias("part_size"))
             .select("part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("before_part")))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("first", F.col("before_part") + F.col("part_start"))
    return placed.select("first", "doc_ids", "lengths", "by_rank", "control", "data").mapInArrow(
        decode, f"doc_id bigint, start bigint, n_tokens bigint, {column}")
