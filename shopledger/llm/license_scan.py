"""Licence scans with a positional index of rare words.

Licence templates are split into words; the index lists, for each word, the
templates and positions where it stands. The words' frequencies over all
documents give their IDF. In each file the licence words with the highest IDF
are looked up: an occurrence at word i of a word that stands at position p of a
template suggests that the template begins at word i - p. Only beginnings on
which several words agree are kept. A template is reported where its mandatory
key phrase then stands word for word; its score is the IDF-weighted share of
template words found in place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """A licence text with the phrase that must stand in it word for word."""

    label: str
    text: str
    key_phrase: str


#: Phrases whose every place is counted, and their labels.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

TEMPLATES = (
    *(Template(label, phrase, phrase) for phrase, label in BASE_PHRASES.items()),
    Template("gpl-3.0", "licensed under the GNU General Public License, version 3", "GNU General Public License, version 3"),
    Template("gpl-2.0", "licensed under the GNU General Public License, version 2", "GNU General Public License, version 2"),
    Template("lgpl", "licensed under the GNU Lesser General Public License", "GNU Lesser General Public License"),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "CC BY-NC"),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", "CC BY-SA"),
    Template("cc0", "dedicated to the public domain under CC0 1.0 Universal", "CC0 1.0"),
    Template("mpl", "subject to the terms of the Mozilla Public License", "Mozilla Public License"),
    *(Template("mpl-2.0", f"subject to the terms of the Mozilla Public License{version}", f"Mozilla Public License{version}")
      for version in (", v. 2.0", ", version 2.0", " 2.0", " v2.0")),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
             "hereby granted, free of charge"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
             "Redistribution and use in source and binary forms"),
)

#: Template words that must suggest the same beginning (all words of a shorter key phrase).
AGREEING = 3

#: Letters and digits; everything else in ASCII separates words. Bytes above ASCII belong to words.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def license_words(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


class Index:
    """Word postings of templates, ranked by how rare the words are in the corpus."""

    def __init__(self, templates: tuple[Template, ...], frequency: dict[bytes, int], documents: int):
        self.templates = [(t.label, license_words(t.text), license_words(t.key_phrase)) for t in templates]
        self.n_base = len(BASE_PHRASES)
        vocabulary = {word for _, words, _ in self.templates for word in words}
        self.idf = {word: math.log((documents + 1) / (frequency.get(word, 0) + 0.5)) for word in vocabulary}
        self.offsets = [next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase) for _, words, phrase in self.templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for number, (_, words, _) in enumerate(self.templates):
            for position, word in enumerate(words):
                self.postings.setdefault(word, []).append((number, position))

    def beginnings(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(template number, its first word) wherever enough of the rarest words agree.

        Where a key phrase of k words stands, at most h - k of the h template
        words that the file holds are out of place. So among the h - k + n
        rarest of them at least n agree, and no key phrase is missed.
        """
        present = sorted(self.postings.keys() & set(words), key=lambda w: (-self.idf[w], w))
        held = Counter(number for word in present for number, _ in self.postings[word])
        needed = {number: min(AGREEING, len(phrase)) for number, (_, _, phrase) in enumerate(self.templates)
                  if held[number] >= len(phrase) and set(phrase).issubset(present)}
        lookups = {number: held[number] - len(self.templates[number][2]) + n for number, n in needed.items()}
        agreeing: Counter = Counter()
        for word in present:
            postings = [posting for posting in self.postings[word] if posting[0] in needed]
            places = [i for i, w in enumerate(words) if w == word] if any(lookups[number] for number, _ in postings) else []
            for number, position in postings:
                if lookups[number]:
                    lookups[number] -= 1
                    agreeing.update((number, i - position) for i in places)
        return (begin for begin, n in agreeing.items() if n >= needed[begin[0]])

    def places(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(template number, first word of its key phrase) of every verified place."""
        for number, begin in self.beginnings(words):
            phrase, first = self.templates[number][2], begin + self.offsets[number]
            if first >= 0 and words[first:first + len(phrase)] == phrase:
                yield number, first

    def coverage(self, words: list[bytes], number: int, first: int) -> float:
        """IDF-weighted share of the template's words that stand in place."""
        template, start = self.templates[number][1], first - self.offsets[number]
        total = sum(max(self.idf[word], 0.0) for word in template)
        found = sum(max(self.idf[word], 0.0) for i, word in enumerate(template)
                    if 0 <= start + i < len(words) and words[start + i] == word)
        return found / total if total else 1.0


def word_frequencies(docs: DataFrame, templates: tuple[Template, ...], text: str = "text") -> dict[bytes, int]:
    """In how many documents each template word occurs, and the number of documents under ``b""``."""
    vocabulary = {word for t in templates for word in license_words(t.text)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for value in batch.column("text"):
                found.update(vocabulary.intersection(license_words(value.as_py())))
                found[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(found), type=pa.binary()),
                                          pa.array(list(found.values()), type=pa.int64())], names=["word", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(
        F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in counts.collect()}  # at most one row per template word


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Find licence templates in every whole text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places
    of ``BASE_PHRASES``), ``first_word`` and ``last_word`` (their smallest and
    largest start, from 0; NULL without any), ``base_labels`` and ``labels``
    (distinct, sorted, comma-joined; empty without any) and ``score`` (best
    coverage of a template found, else 0). A NULL text counts as empty;
    repeated rows and NULL keys pass through.
    """
    frequency = word_frequencies(docs, templates, text)
    documents = frequency.pop(b"", 0)
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(templates, frequency, documents)
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = license_words(value.as_py())
                places = list(index.places(words))
                base = [first for number, first in places if number < index.n_base]
                labels = [{index.templates[n][0] for n, _ in places if n < limit}
                          for limit in (index.n_base, len(index.templates))]
                rows.append((doc_id, len(words), len(base), min(base, default=None), max(base, default=None),
                             *(",".join(sorted(found)) for found in labels),
                             max((index.coverage(words, *place) for place in places), default=0.0)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type=kind) for column, kind in zip(zip(*rows), types)] if rows else
                [pa.array([], type=kind) for kind in types], names=names)

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scan, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
              "labels string, score double")
