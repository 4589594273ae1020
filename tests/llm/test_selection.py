"""Mixing, language identification, licence scans and nearest neighbours on small made-up tables."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopledger.llm import language_id, license_scan, mixing, neighbours


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 30)), rng.choice(["a", "a", "a", "a", "b", "é", None]), 1) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (5000, "w w", "tiny", 1), (5001, None, "silent", 1)], "doc_id long, text string, source string, size int")
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    first = sorted(map(tuple, mixed.select("doc.doc_id", "copies").collect()))
    assert first == sorted(map(tuple, mixing.mix_sources(docs.repartition(7), mixing.word_count(F.col("text"))).select("doc.doc_id", "copies").collect()))
    found = {r.source: r for r in mixed.groupBy("doc.source").agg(
        F.first("source_size").alias("held"), F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"),
        F.max("copies").alias("most")).collect()}
    total = sum(r.held for r in found.values())
    assert sum(r.target for r in found.values()) == pytest.approx(total)
    assert found["tiny"].target == 6 and found["silent"].target == 0
    share = {"a": 1, "b": 2, "é": 2, None: 3}  # by name: a, b, silent, tiny, é, none
    free = [s for s in share if found[s].target < 3 * found[s].held]
    assert len({round(found[s].target / share[s], 6) for s in free}) == 1
    for r in found.values():
        assert r.most <= 3 and abs(r.taken - r.target) <= 60
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_small_sources_with_long_documents_come_near_their_targets(spark):
    rng = random.Random(11)
    sizes = [(i, f"s{i % 24}", int(rng.lognormvariate(5, 1.4)) + 1) for i in range(24 * 50)]
    docs = spark.createDataFrame(sizes, "doc_id long, source string, words long")
    found = mixing.mix_sources(docs, F.col("words")).groupBy("doc.source").agg(
        F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(found) == 24 and all(r.most <= 3 and abs(r.taken / r.target - 1) < 0.05 for r in found)


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts of two invented languages."""
    rng = random.Random(8)
    speak = {"xa": ["kal", "mor", "tin", "vesh"], "yb": ["ouli", "éam", "sio", "reau"]}
    rows = [(i, " ".join("".join(rng.choices(speak[lang], k=2)) for _ in range(30)), lang, "s") for i, lang in enumerate(["xa", "yb"] * 60)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_languages_of_held_out_texts(spark, labelled):
    model = language_id.train(labelled.where("doc_id < 60"))
    pages = labelled.where("doc_id >= 60").selectExpr("doc_id id", "text", "if(doc_id % 9 = 0, 'xa', lang) declared", "'h.example.com' host", "'com' suffix", "lang")
    right = language_id.identify(pages, model).join(pages.select("id", "lang"), "id")
    assert right.count() == 60 and right.where("language = lang").count() == 60


def test_copies_count_once_in_the_language_model(spark, labelled):
    copies = labelled.where("doc_id < 20").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("doc_id") * 3 + 1)))
    (names, once), (same, copied) = (language_id.train(rows, sample=6) for rows in (labelled.where("doc_id < 20"), copies))
    assert names == same and np.array_equal(once, copied)


def test_evidence_settles_ambiguous_pages(spark, labelled):
    site = [(i, f"http://xa.example.com/{i}", f'<html lang="xa"><p>{r.text}</p>') for i, r in enumerate(labelled.where("lang = 'xa'").collect())]
    odd = [(900, "http://xa.example.com/q", "<html lang=xa><p>o</p>"), (901, None, None), (902, "no address", "<p>123</p>"),
           (903, "http://other.example.org", "<p>" + "Ωψχ φυτ " * 30 + "</p>")]
    pages = spark.createDataFrame(site + odd, "page_id long, url string, html string")
    found = {r.page_id: r for r in language_id.identify_pages(pages, labelled).collect()}
    assert found[900].language == "xa" and found[901].language is None and found[902].language is None
    assert found[903].language == language_id.OTHER


def test_only_texts_without_language_are_left_out(spark, labelled):
    rows = labelled.unionByName(spark.createDataFrame([(900, None, None, None), (901, "12 34", "xa", "s"), (None, "kalmor tinkal", None, None)], labelled.schema))
    kept = language_id.documents_in_known_languages(rows)
    assert kept.columns == rows.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == [-1, *range(120)]


def test_licence_places_match_plain_search(spark):
    rng = random.Random(6)
    parts = ["MIT License", "the", "GNU General Public License", "gnu general", "Apache-License", "cc by", "CC BY-NC 4.0", "license", "été", "x1"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(200)] + [None, "", "Licensed under the Apache License, Version 2.0."]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in license_scan.BASE_PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(places, default=(None,))[0], max(places, default=(None,))[0])
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert 0 <= r.score <= 1
    assert found[202].labels == "apache,apache-2.0" and found[202].score == 1


def test_licence_labels_keep_to_the_version(spark):
    texts = {"This file is subject to the terms of the Mozilla Public License Version 1.1": "mpl",
             "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl,mpl-2.0",
             "Mozilla Public License Version 2.0": "mpl,mpl-2.0", "Mozilla Public License 2.0": "mpl,mpl-2.0"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_licence_words_agree_on_where_a_template_begins():
    index = license_scan.Index(license_scan.TEMPLATES, {b"the": 90, b"of": 80, b"license": 5}, 100)
    assert sum(map(len, index.postings.values())) == sum(len(words) for _, words, _ in index.templates)
    scattered = license_scan.license_words("mozilla and public or license with version about 2 then 0")
    assert not list(index.beginnings(scattered))
    rng = random.Random(7)
    parts = [part for t in license_scan.TEMPLATES for part in (t.text, t.key_phrase, *t.text.split())]
    for _ in range(500):
        words = license_scan.license_words(" ".join(rng.choices(parts, k=rng.randint(0, 30))))
        places = [(number, at) for number, (_, _, phrase) in enumerate(index.templates) for at in range(len(words))
                  if words[at:at + len(phrase)] == phrase]
        assert sorted(index.places(words)) == places


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 24)).astype(np.float32)
    vectors[700:760] = vectors[20]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [None] * 24), (5060, [float("nan")] * 24), (5080, [1.0, 2.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    exact, hits = vectors.astype(np.float64), 0
    assert set(found) == set(range(0, 1500, 20))
    for query, rows in found.items():
        scores = exact @ exact[query]
        assert [rank for rank, *_ in rows] == list(range(1, 21))
        assert all(score == pytest.approx(scores[v], abs=1e-12) and v != query for _, v, score in rows)
        scores[query] = -np.inf
        hits += len({v for _, v, _ in rows} & set(np.lexsort((np.arange(1500), -scores))[:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)
    assert [v for _, v, _ in found[20]] == list(range(700, 720))


def test_few_candidates_are_all_returned(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in neighbours.nearest(table, F.col("vec_id") == 0).collect()] == [1, 2]
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_visible_text_leaves_out_tags_and_hidden_parts():
    hidden = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)
    rng = random.Random(2)
    pieces = ["<", ">", "a", " ", "<b>", "<!--", "-->", "<script>", "</SCRIPT >", "<style x>", "</style>", "<scripts>", "é"]
    for _ in range(3000):
        html = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert language_id.visible_text(html) == hidden.sub(" ", html)


@pytest.mark.parametrize("piece", ["<!--", "<script>", "<style ", "<html ", "<", "</script ", "-->"])
def test_very_long_pages_of_unclosed_tags_are_read_once(piece):
    began = time.process_time()
    language_id.visible_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 2


def test_unclosed_page_tags_and_no_labels(spark):
    pages = spark.createDataFrame([(1, None, "<html " * 150_000), (2, "http://a.test", '<HTML class=x Lang="DE-at">wort'), (3, None, None)],
                                  "page_id long, url string, html string")
    unlabelled = spark.createDataFrame([], "text string, lang string")
    found = {r.page_id: r for r in language_id.identify_pages(pages, unlabelled).collect()}
    assert found[2].declared == "de" and found[2].language == "other" and found[3].language is None
    assert language_id.identify_pages(pages.limit(0), unlabelled).count() == 0
