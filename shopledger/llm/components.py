"""Connected components of a link table, computed by joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.ordering import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id``, ``root`` for every id but the roots.

    ``links`` has columns ``a`` and ``b``. Alternating star steps: a large step
    hangs every larger neighbour of a node onto the node's smallest neighbour,
    a small step does the same with the smaller neighbours. The forest gets
    flatter until nothing moves. Neighbours are never gathered in one place; a
    node with very many links costs one minimum and one splittable join.
    """
    edges = freeze(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        edges = (both.join(lowest, F.col("a") == F.col("node")).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        joined = edges.join(lowest, F.col("a") == F.col("node"))
        edges = freeze(joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))).distinct())
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        mark = seen
