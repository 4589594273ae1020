"""Joining many rows with a table of keys when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than one in ``HOT_SHARE`` rows, so there are fewer hot keys than that.
HOT_SHARE = 10_000
#: Parts into which the rows of a hot key are dealt.
PARTS = 64


def join_by_key(rows: DataFrame, keys: DataFrame, on: list[str], size: str) -> DataFrame:
    """Inner join of ``rows`` with ``keys`` on the columns ``on``.

    ``keys`` has each key once, with its number of rows in column ``size``,
    and is read three times: pass a stored table. The rows of a hot key are
    dealt over ``PARTS`` tasks and its entry is copied to each of them. Only
    the hot keys, fewer than ``HOT_SHARE``, are broadcast.
    """
    total = keys.agg(F.sum(size)).first()[0] or 0
    hot = keys.where(F.col(size) > total / HOT_SHARE).select(*on, F.lit(PARTS).alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(F.broadcast(hot), on, "left").withColumn(
        "_part", F.when(F.col("_parts").isNull(), 0).otherwise(  # by content, so that a repeated task deals alike
            F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).cast("int"))).drop("_parts")
    copied = keys.join(F.broadcast(hot), on, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(copied, [*on, "_part"]).drop("_part")
