"""Language identification by Bayesian fusion of text, markup and address evidence.

The text gives a likelihood per language from a letter-trigram model. To its
logarithm come those of three more pieces of evidence: the language that the
markup declares, the suffix of the address, and a prior for the host. All
three are estimated from the corpus itself with grouped aggregations of what
the texts alone suggest, so a site that declares every page as English counts
for as little as it deserves. Host priors are smoothed hierarchically: a host
leans on its domain and the domain on the whole corpus, the more so the fewer
pages it has. A page's own text is taken out of its host's prior.

A further class, ``OTHER``, spreads its likelihood evenly over all trigrams. It
wins on texts in no known language.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.ordering import freeze

#: Labelled texts per language that train the trigram model.
SAMPLE_PER_LANGUAGE = 500
#: Trigrams are hashed into this many classes.
CLASSES = 1 << 15
#: Neighbouring trigrams overlap and repeat the same evidence.
OVERLAP = 3.0
#: Pages that a host, a domain or a suffix needs to count as much as what it leans on.
SMOOTHING = 10.0
#: Prior chance of a text in no known language.
OTHER, OTHER_PRIOR = "other", 1e-3

_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
_UNSEEN = re.compile(r"<(?:(script|style)\b|!--)", re.IGNORECASE)
_UNSEEN_ENDS = {"script": re.compile(r"</script\s*>", re.IGNORECASE), "style": re.compile(r"</style\s*>", re.IGNORECASE),
                "": re.compile("-->")}


def visible_text(html: str | None) -> str:
    """The text of a page without tags, scripts, styles and comments.

    What is never closed hides nothing but its own tag, and a tag without an
    end is text. The page is read once: an end that is missing is not looked
    for again.
    """
    html, parts, done, missing = html or "", [], 0, set()
    while (start := html.find("<", done)) >= 0:
        end, opened = 0, _UNSEEN.match(html, start)
        kind = (opened[1] or "").lower() if opened else None
        if opened and kind not in missing:
            closed = _UNSEEN_ENDS[kind].search(html, opened.end())
            if closed:
                end = closed.end()
            else:
                missing.add(kind)
        end = end or html.find(">", start) + 1
        if not end:
            break
        parts.append(html[done:start])
        done = end
    return unescape(" ".join([*parts, html[done:]]))


def trigram_classes(text: str) -> np.ndarray:
    """Hashed classes of the letter trigrams of ``text``, word boundaries included."""
    letters = np.frombuffer(b" %b " % b" ".join(text.encode().translate(_LETTERS).split()), dtype=np.uint8).astype(np.uint32)
    if len(letters) < 3:
        return np.empty(0, dtype=np.uint32)
    return ((letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(17)


def train(labelled: DataFrame, text: str = "text", language: str = "lang",
          sample: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their log likelihoods per trigram class, the class ``OTHER`` last.

    Fitted on at most ``sample`` different texts of each language, chosen by
    hash. Rows without a text or a label are left out.
    """
    rows = labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).where(
        "language IS NOT NULL AND length(text) > 0").withColumn("hash", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("language").orderBy("hash"))
    hashes = rows.select("language", "hash").distinct().withColumn("place", place).where(F.col("place") <= sample).drop("place")
    # At most ``sample`` hashes per language are broadcast, so only the chosen texts move.
    chosen = rows.join(F.broadcast(hashes), ["language", "hash"]).dropDuplicates(["language", "hash"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch.column("language").to_pylist(), batch.column("text")):
                seen = np.bincount(trigram_classes(value.as_py()), minlength=CLASSES)
                counts[name] = counts.get(name, 0) + seen
        for name, seen in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([seen], type=pa.list_(pa.int64()))], names=["language", "counts"])

    totals: dict[str, np.ndarray] = {}
    for row in chosen.select("language", "text").mapInArrow(count, "language string, counts array<bigint>").toLocalIterator():
        totals[row["language"]] = totals.get(row["language"], 0) + np.array(row["counts"])
    languages = sorted(totals)
    table = np.array([totals[name] for name in languages] + [np.ones(CLASSES)], dtype=np.float64)
    table[:-1] += 0.5
    return [*languages, OTHER], np.log(table / table.sum(axis=1, keepdims=True))


def _text_evidence(pages: DataFrame, table: np.ndarray, html: bool) -> DataFrame:
    """Replace ``text`` by ``evidence``: its log likelihood per language, NULL for texts without letters."""
    fields = [f for f in pages.schema.fields if f.name != "text"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + ", evidence array<double>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for value in batch.column("text"):
                classes = trigram_classes(visible_text(value.as_py()) if html else value.as_py() or "")
                seen = np.bincount(classes, minlength=CLASSES) if len(classes) else None
                scores.append(None if seen is None else table @ seen / OVERLAP)
            kept = [batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(scores, type=pa.list_(pa.float64()))],
                                             names=[*(f.name for f in fields), "evidence"])

    return pages.mapInArrow(score, schema)


def _add_chances(rows: DataFrame, name: str, scores: Column) -> DataFrame:
    """Add column ``name``: the array ``scores`` turned into chances that sum to one.

    Each step is a column of its own. As one expression, Spark would work out
    all scores again for every element.
    """
    raised = F.transform("_scores", lambda s: F.exp(s - F.array_max("_scores")))
    total = F.aggregate("_raised", F.lit(0.0), lambda a, x: a + x)
    return (rows.withColumn("_scores", scores).withColumn("_raised", raised)
            .withColumn(name, F.transform("_raised", lambda r: r / total)).drop("_scores", "_raised"))


def identify(pages: DataFrame, model: tuple[list[str], np.ndarray], html: bool = False) -> DataFrame:
    """Identify the language of every row of ``pages``.

    ``pages`` has columns ``id``, ``text`` (markup if ``html``), ``declared``,
    ``host`` and ``suffix``; all but the id may be NULL, which is no evidence.
    Returns ``id``, ``declared``, ``text_language`` (by the text alone),
    ``language`` and ``confidence`` (its posterior). Texts without letters have
    NULL in the last three. Repeated rows are judged each.
    """
    languages, table = model
    known = range(len(languages) - 1)
    domain = F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)
    keyed = pages.select("id", "text", F.lower("declared").alias("declared"), "host", F.lower("suffix").alias("suffix"),
                         F.when(domain == "", F.col("host")).otherwise(domain).alias("domain"))
    scored = freeze(_text_evidence(keyed, table, html))

    judged = _add_chances(scored, "chance", F.col("evidence"))

    def counted(key: str | None) -> DataFrame:
        """Expected pages per language for each value of ``key``."""
        sums = F.array(*[F.coalesce(F.sum(F.col("chance")[i]), F.lit(0.0)) for i in known])
        rows = judged.where(F.col(key).isNotNull()) if key else judged
        return rows.groupBy(*([key] if key else [])).agg(sums.alias(f"{key or 'all'}_pages"))

    corpus = np.array(counted(None).first()[0]) + 1.0  # one number per language
    prior = (corpus / corpus.sum()).tolist()
    joined = judged
    for key in ("declared", "suffix", "domain", "host"):
        joined = joined.join(counted(key), key, "left")

    def pages_in(key: str, i: int) -> Column:
        return F.coalesce(F.col(f"{key}_pages")[i], F.lit(0.0))

    def size(key: str) -> Column:
        return sum((pages_in(key, i) for i in known), F.lit(0.0))

    def own(key: str, i: int) -> Column:
        return F.when(F.col(key).isNotNull(), F.col("chance")[i]).otherwise(0.0)

    scores = []
    for i in known:
        by_domain = (pages_in("domain", i) - own("domain", i) + SMOOTHING * prior[i]) / (size("domain") + SMOOTHING)
        by_host = (pages_in("host", i) - own("host", i) + SMOOTHING * by_domain) / (size("host") + SMOOTHING)
        score = F.col("evidence")[i] + F.log(F.greatest(by_host, F.lit(1e-9)))
        for key in ("declared", "suffix"):  # chance of the declaration given the language, over its chance overall
            rest = pages_in(key, i) - own(key, i)
            lift = (rest + SMOOTHING * prior[i]) / (size(key) + SMOOTHING) / prior[i]
            score += F.when(F.col(key).isNull(), 0.0).otherwise(F.log(F.greatest(lift, F.lit(1e-3))))
        scores.append(score)
    scores.append(F.col("evidence")[len(languages) - 1] + math.log(OTHER_PRIOR))
    names = F.array(*map(F.lit, languages))

    def best(column: str) -> Column:
        return F.get(names, F.array_position(column, F.array_max(column)).cast("int") - 1)

    return _add_chances(joined, "posterior", F.when(F.col("evidence").isNotNull(), F.array(*scores))).select(
        "id", "declared", best("evidence").alias("text_language"), best("posterior").alias("language"),
        F.array_max("posterior").alias("confidence"))


def identify_pages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of every web page (``page_id``, ``url``, ``html``); see ``identify``.

    ``labelled`` (``text``, ``lang``) trains the text model. Without any labelled
    text, every page with letters is in language ``OTHER``.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    page_tag = F.regexp_extract("html", r"(?i)<html\b([^>]*)", 1)
    declared = F.regexp_extract(page_tag, r"""(?i)\blang\s*=\s*["']?([a-z]+)""", 1)
    evidence = pages.select(F.col("page_id").alias("id"), F.col("html").alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
                            F.nullif(host, F.lit("")).alias("host"), F.nullif(F.regexp_extract(host, r"([^.]+)$", 1), F.lit("")).alias("suffix"))
    return identify(evidence, train(labelled), html=True).withColumnRenamed("id", "page_id")


def documents_in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without texts that have no letters or are in no known language.

    The label ``lang`` trains the text model and serves as declared language;
    ``source`` takes the place of the host. Documents are told apart by id and
    text, so repeated rows share their fate.
    """
    address = F.xxhash64("doc_id", "text")
    mark = "_".join(["rejected", *docs.columns])  # a name that no column has
    evidence = docs.select(address.alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"),
                           F.lit(None).cast("string").alias("suffix"))
    judged = identify(evidence, train(docs))
    rejected = judged.where(F.col("language").isNull() | (F.col("language") == OTHER)).select(F.col("id").alias(mark))
    return docs.join(rejected, address == F.col(f"`{mark}`"), "left_anti")
