"""Mixing sources to target weights by systematic sampling.

Every document of a source starts with the same expected number of copies: the
source's target divided by its size. The documents of a source are laid out
in order of size, their expected copies are summed up to each document, one
random offset per source is added, and a document is emitted once for each
integer that its stretch of the running sum crosses. Ordering by size spreads
the picks evenly over short and long texts, so the words taken stay close to
the target, not only the number of documents.

A few very long documents can still throw a small source off its target. They
are settled first, with the best of several random offsets, and the expected
copies of all other documents make up for what the long ones took.

Rows are numbered with a range partitioned sort, so one source holding a
third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.ordering import global_row_number
from shopledger.llm.words import WORD_PATTERN

#: Relative weights of the sources in name order, repeating.
WEIGHTS = (1, 2, 3)
#: No source is repeated more often than this, and so no document is.
MAX_REPEATS = 3
#: A document is long if it holds more than this share of its source's target.
LONG_SHARE = 0.03
#: Random offsets tried for the long documents of a source.
DRAWS = 16


def word_count(text: Column) -> Column:
    """The number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    The sources share the whole size by weight. A source whose share exceeds
    ``max_repeats`` times its size gets that much, and the excess is shared
    again by weight among the others until no share is above its limit.
    """
    numbered = global_row_number(sizes, [F.col("source").asc_nulls_last()], "source_no")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_no") - 1, len(weights)) + 1).cast("int"))
    weighted = numbered.withColumn("weight", weight.cast("double"))
    limit = F.col("source_size") * float(max_repeats)
    total = weighted.agg(F.sum("source_size"), F.sum("weight")).first()
    share, limited = (total[0] or 0) / (total[1] or 1), 0
    while True:  # each pass reads three sums; the set of limited sources only grows
        over = limit < F.col("weight") * share
        full, free, count = weighted.agg(F.coalesce(F.sum(F.when(over, limit)), F.lit(0.0)),
                                         F.sum(F.when(~over, F.col("weight"))), F.count_if(over)).first()
        if count == limited or not free:
            break
        share, limited = (total[0] - full) / free, count
    return weighted.withColumn("target", F.least(limit, F.col("weight") * share)).drop("source_no", "weight")


def mix_sources(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
                weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns ``doc`` (a struct with every input column, so no name can clash),
    ``size``, ``source_size``, ``target`` and ``copies``. Reruns agree: the
    offsets of a source depend on its name and ``seed`` alone.

    NULL sources form one source, last in name order. Rows of size 0 are
    sampled like any other; a source without any words has target 0 and none
    of its rows is taken. Repeated rows are sampled separately. An empty
    table gives an empty result.
    """
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(source).alias("source"),
                        F.col(key).alias("key"), size.alias("size"))
    rows = global_row_number(sized, [F.col("source").asc_nulls_last(), F.col("size"), F.col("key")], "row_no")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row"))
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "of_source").withColumn("rate", rate)

    def draw(number: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed + number), F.col("of_source")), F.lit(1 << 30)) / float(1 << 30)

    def crossed(place: Column, rate: Column, offset: Column) -> Column:
        """The integers between the running sums before and after the document at ``place``."""
        return F.least(F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset), F.lit(max_repeats)).cast("long")

    is_long = F.col("size") > LONG_SHARE * F.col("target")
    from_longest, from_shortest = F.col("last_row") - F.col("row_no"), F.col("row_no") - F.col("first_row")
    in_source = F.col("source").eqNullSafe(F.col("of_source"))
    tried = (rows.select("source", "size", "row_no").join(targets, in_source).where(is_long).groupBy("of_source", "rate")
             .agg(F.sum("size").alias("long_size"),
                  *[F.sum(crossed(from_longest, F.col("rate"), draw(i)) * F.col("size")).alias(f"taken_{i}") for i in range(DRAWS)]))
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{i}") - F.col("rate") * F.col("long_size")).alias("miss"),
                                          F.col(f"taken_{i}").alias("taken"), draw(i).alias("offset")) for i in range(DRAWS)]))
    settled = tried.select(F.col("of_source").alias("long_source"), "long_size", best.alias("best"))
    left_to_take = F.col("target") - F.coalesce("best.taken", F.lit(0))
    other_rate = F.try_divide(left_to_take, F.col("source_size") - F.coalesce("long_size", F.lit(0)))
    plan = targets.join(settled, F.col("of_source").eqNullSafe(F.col("long_source")), "left").withColumn(
        "other_rate", F.greatest(F.lit(0.0), F.least(F.coalesce(other_rate, "rate"), F.lit(float(max_repeats)))))
    copies = F.when(is_long, crossed(from_longest, F.col("rate"), F.col("best.offset"))).otherwise(
        crossed(from_shortest, F.col("other_rate"), draw(0)))
    return rows.join(plan, in_source).select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, ``source`` and more), each as often as the mix takes it."""
    mixed = mix_sources(docs, word_count(F.col("text")), **options).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
