"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds every piece of a SentencePiece model. One pass over a
text reports, at each position, all pieces that end there: the state's own
piece and those along its output links. Each of them relaxes the best score
at its end (Viterbi), so the cheapest segmentation is known when the pass
ends. Characters that no piece covers are written as byte pieces, so any text
can be encoded, and decoding gives back exactly the text that went in.

Pieces hold blanks only at their start, so no piece reaches over the place
where a blank follows another character. Texts are cut there and each worker
remembers the chunks it has met.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.words import bounded_slices

#: Chunks that a worker remembers; the memory is emptied when full.
REMEMBERED_CHUNKS = 400_000
#: How far an uncovered character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Piece types in a model file.
NORMAL, BYTE = 1, 6
#: Model type of merge-based vocabularies, whose scores are merge ranks.
MERGE_MODEL = 2

_CHUNK = re.compile(r"(?<=[^ ])(?= )")


class Vocabulary(NamedTuple):
    """Pieces by id, with the blank as a plain space; ``scores`` is NaN for pieces that text cannot match."""

    pieces: tuple[bytes, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]


@lru_cache(maxsize=2)
def load_vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary in the content of a SentencePiece ``.model`` file.

    Unigram models carry log probabilities. Merge models carry merge ranks
    instead; Zipf's law turns the rank into a log probability.
    """
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    merges = proto.trainer_spec.model_type == MERGE_MODEL
    pieces, scores, byte_ids = [], [], [0] * 256
    for i, piece in enumerate(proto.pieces):
        score = float("nan")
        text = piece.piece.replace("▁", " ").encode()
        if piece.type == BYTE:
            value = int(piece.piece[1:-1], 16)
            byte_ids[value], text = i, bytes([value])
        elif piece.type == NORMAL:
            score = -float(np.log(2.0 - piece.score)) if merges else piece.score
        else:
            text = b""
        pieces.append(text)
        scores.append(score)
    return Vocabulary(tuple(pieces), tuple(scores), tuple(byte_ids))


@lru_cache(maxsize=1)
def _segmenter(model: bytes):
    """A function from a chunk of text to its best piece ids."""
    import ahocorasick

    vocabulary = load_vocabulary(model)
    automaton = ahocorasick.Automaton()
    worst = 0.0
    for i, (piece, score) in enumerate(zip(vocabulary.pieces, vocabulary.scores)):
        if score == score:
            text = piece.decode()
            automaton.add_word(text, (len(text), score, i))
            worst = min(worst, score)
    automaton.make_automaton()
    unknown = worst - UNKNOWN_PENALTY

    def segment(chunk: str) -> list[int]:
        best = [0.0] + [None] * len(chunk)  # best score of each prefix, None until some piece ends there
        last = [None] * (len(chunk) + 1)  # length and id of the piece that ends the best prefix
        done = 0

        def close(upto: int) -> None:
            for end in range(done + 1, upto + 1):  # the character alone, as bytes, unless pieces do better
                score = best[end - 1] + unknown
                if best[end] is None or score > best[end]:
                    best[end], last[end] = score, (1, -1)

        for position, (length, score, piece) in automaton.iter(chunk):
            end = position + 1
            if end > done + 1:
                close(end - 1)
                done = end - 1
            score += best[end - length]
            if best[end] is None or score > best[end]:
                best[end], last[end] = score, (length, piece)
        close(len(chunk))
        ids, end = [], len(chunk)
        while end:
            length, piece = last[end]
            ids += [piece] if piece >= 0 else [vocabulary.byte_ids[b] for b in reversed(chunk[end - 1].encode())]
            end -= length
        return ids[::-1]

    return segment


@lru_cache(maxsize=1)
def _encoder(model: bytes):
    segment = _segmenter(model)
    known: dict[str, bytes] = {}

    def encode(text: str) -> bytes:
        chunks = _CHUNK.split(" " + text) if text else []
        if len(known) > REMEMBERED_CHUNKS:
            known.clear()
        for chunk in set(chunks).difference(known):
            known[chunk] = np.array(segment(chunk), dtype="<i4").tobytes()
        return b"".join(map(known.__getitem__, chunks))

    return encode


def encode_text(text: str, model: bytes) -> list[int]:
    """The piece ids of ``text``; none for an empty text."""
    return np.frombuffer(_encoder(model)(text), dtype="<i4").tolist()


def decode_ids(ids, model: bytes) -> str:
    """The text behind ``ids``; control pieces give no text."""
    pieces = load_vocabulary(model).pieces
    return b"".join([pieces[i] for i in ids])[1:].decode()


def encode_documents(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text with the model file whose content is ``model`` and decode it again.

    Returns one row per input row: ``doc_id``, ``piece_ids``, ``n_pieces`` and
    ``round_trip`` (whether decoding gave back the text). A NULL text counts
    as empty and has no pieces. Repeated rows and NULL keys pass through.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces = _encoder(model), load_vocabulary(model).pieces
        for batch in batches:
            texts = [value or "" for value in batch.column("text").to_pylist()]
            for rows in bounded_slices(texts):
                coded = [np.frombuffer(encode(texts[i]), dtype="<i4") for i in rows]
                same = [b"".join([pieces[j] for j in ids.tolist()])[1:] == texts[i].encode() for i, ids in zip(rows, coded)]
                ends = np.cumsum([0] + [len(ids) for ids in coded]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(rows.start, len(rows)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(coded))),
                     pa.array(np.diff(ends).astype(np.int64)), pa.array(same)],
                    names=["doc_id", "piece_ids", "n_pieces", "round_trip"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id bigint, piece_ids array<int>, n_pieces bigint, round_trip boolean")
