"""The corpus pipeline over a small folder of documents with planted copies (all texts made up for the test)."""

from __future__ import annotations

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_one_of_each_text_and_encode_it(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(6)
    vocabulary = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(300)]
                  for lang, letters in (("en", "abcdefgh"), ("de", "klmnopqü"))}
    texts = [(lang, " ".join(rng.choices(vocabulary[lang], k=120))) for lang in ("en", "de") for _ in range(40)]
    near = [(lang, f"{text} more") for lang, text in texts[:10]]
    rows = [(i, text, lang, f"s{i % 3}", len(text)) for i, (lang, text) in enumerate(texts + texts[:20] + near)]
    rows += [(900, None, "en", None, None), (901, "", None, "s1", 0), (902, "123 456 789", "en", "s1", 11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")

    left, ids = docs, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, left, scratch).write.parquet(f"{scratch}/{number}")
        left = spark.read.parquet(f"{scratch}/{number}")
        ids.append(sorted(r.doc_id for r in left.select("doc_id").collect()))
        assert number == 4 or left.columns == docs.columns
    assert ids[0] == list(range(110))  # nothing but texts without letters is left out
    assert len(ids[1]) == 90 and len(ids[2]) == 80
    assert {i % 100 if i >= 100 else i % 80 for i in ids[2]} == set(range(80))
    assert set(ids[3]) <= set(ids[2]) and ids[4] == ids[3]
    again = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id for r in again.select("doc_id").collect()) == ids[4]
