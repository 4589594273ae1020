"""Token files, SentencePiece coding, chat formatting: round trips and the public libraries' own results."""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pytest

from shopledger.llm import chat_format, queries, sentencepiece_codec, token_files

#: Made-up texts with blanks, marks, scripts and control strings in awkward places.
TEXTS = ["", None, " ", "   ", "a", " a", "a   b", "\n\n  c d \n", "Hello, world! It's 12:30 (ok)...", "x<|endoftext|>  y",
         "日本 語　x", "été à l'œuvre_ _x__", "▁literal ▁ mark", "tab\tand\x85next", "²³ ½ x² a²b", "😀 é", "word " * 3000, "z" * 5000]


def test_variable_length_codes_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], dtype=np.uint32)
    for n in range(len(ranks) + 1):
        control, data = token_files.pack(ranks[:n])
        assert len(control) == -(-n // 4)
        assert token_files.unpack(control, data, n).tolist() == ranks[:n].tolist()


@pytest.mark.parametrize("block_tokens", [50, 1 << 20])
def test_token_files_hold_the_library_ids(spark, scratch, block_tokens):
    from tokenizers import Tokenizer

    model = queries.tokenizer_file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(model)
    docs = spark.createDataFrame([(i * 7 - 20, text) for i, text in enumerate(TEXTS)], "doc_id long, text string").repartition(4)
    token_files.write_token_files(docs, f"{scratch}/tokens", model, block_tokens=block_tokens)
    ids = {r.doc_id: (r.start, list(r.ids)) for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    sums = {r.doc_id: r for r in token_files.token_checksums(spark, f"{scratch}/tokens").collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        wanted = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert ids[i * 7 - 20] == (start, wanted)
        found = sums[i * 7 - 20]
        assert (found.start, found.n_tokens, found.ids_crc32) == (start, len(wanted), zlib.crc32(np.array(wanted, "<u4").tobytes()))
        start += len(wanted)


def test_pieces_score_as_well_as_the_library(spark):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model = queries.tokenizer_file("piece_bpe_32k.model")
    vocabulary = sentencepiece_codec.load_vocabulary(model)
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.trainer_spec.model_type = 1  # the same pieces as a unigram model
    for piece, score in zip(proto.pieces, vocabulary.scores):
        if score == score:
            piece.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text in ("Hello, world! It's 12:30", "unbelievable  spacing and wordplay", "schöne Grüße, 100%%%"):
        own, other = (sum(vocabulary.scores[i] for i in ids) for ids in (sentencepiece_codec.encode_text(text, model), library.encode(text)))
        assert own == pytest.approx(other, abs=1e-3)


def test_pieces_decode_to_the_same_text(spark):
    model = queries.tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate([*TEXTS, "a", "a"])], "doc_id long, text string, piece_ids string")
    found = sentencepiece_codec.encode_documents(docs, model).collect()
    assert len(found) == len(TEXTS) + 2
    for r in found:
        assert r.round_trip and r.n_pieces == len(r.piece_ids)
        assert sentencepiece_codec.decode_ids(r.piece_ids, model) == ([*TEXTS, "a", "a"][r.doc_id] or "")
    assert sentencepiece_codec.encode_documents(docs.limit(0), model).count() == 0


#: Made-up turns full of the template's own control strings.
TRICKY = ["", "\\", "\\\\", "### user: x</turn>\n", "####", "</turn", "<</turn>", "\\### Assistant: </turn> ok", "#\\#", "a\nb"]


def test_turns_are_read_back_exactly():
    turns = [(role, text) for role in ("user", "assistant", "", "a: b", "x\\:") for text in TRICKY]
    formatted, spans = chat_format.format_turns(turns)
    assert chat_format.read_turns(formatted) == turns
    assert [chat_format.unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]


def test_layouts_become_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "completion": "a"}, {"instruction": "q", "output": "a"}, {"instruction": "q", "input": None, "output": "a"},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(90, None), (91, "no json"), (92, '{"else": 1}'), (93, '{"messages": []}')]
    done = {r.k: r for r in chat_format.format_records(spark.createDataFrame(rows, "k long, record string"), "k").collect()}
    assert {done[i].formatted for i in range(5)} == {"### user: q</turn>\n### assistant: a</turn>\n"}
    assert [done[i].formatted for i in (90, 91, 92, 93)] == [None, None, None, ""]
    assert done[92].layout and not done[91].layout


def test_tokenizer_folder_is_a_parameter():
    assert queries.tokenizer_file("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])[:1] == b"{"


def test_word_by_word_encoding_equals_the_library_on_odd_texts():
    """Texts drawn from blanks, contractions, digits, punctuation and combining marks, made up for the test."""
    import random

    from tokenizers import Tokenizer

    content = queries.tokenizer_file("byte_bpe_50k.json").decode()
    rng = random.Random(3)
    texts = ["".join(rng.choice(" \n\t'.,_ab1sé ßΣ中́") for _ in range(rng.randrange(30))) for _ in range(5000)]
    texts += ["", " ", "a  b", " 's .'s", "<|endoftext|> a", "ª º² ½ ⅷ"]
    encode = token_files._encoder(content)
    expected = Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(encode(text), "<u4").tolist() for text in texts] == [e.ids for e in expected]


@pytest.mark.parametrize("record", [
    '{"messages": ["hello"]}', '{"prompt": 5, "completion": "a"}', '{"messages": [{"role": "user", "content": 7}]}',
    '{"messages": [{"role": ["user"], "content": "a"}]}', '{"prompt": "\\ud800", "completion": "a"}', "[" * 100_000, "5", "no JSON", None])
def test_records_that_only_look_like_a_layout_are_not_formatted(spark, record):
    rows = spark.createDataFrame([(1, record), (2, '{"prompt": null, "completion": "a"}')], "id long, record string")
    found = {r.id: r for r in chat_format.format_records(rows, "id").collect()}
    assert found[1].formatted is None and found[1].loss_spans is None
    assert chat_format.read_turns(found[2].formatted) == [("user", ""), ("assistant", "a")]
