"""Sets of products that are bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.ordering import freeze
from shopledger.sources.tables import RetailTables


def product_bundles(t: RetailTables, min_orders: int = 4) -> DataFrame:
    """Sets of three or more active products that at least ``min_orders`` orders hold whole.

    Sets grow by one product at a time. Every part of a frequent set is
    frequent itself, so what falls below ``min_orders`` is dropped before the
    next step, and an order stays in the search only with products that some
    frequent set of it still holds. ``lift`` is how much more often the products
    meet than if each was bought on its own.
    """
    lines = t.items_raw.select("order_id", "product_id").distinct()
    total = t.items_raw.agg(F.count_distinct("order_id")).first()[0]
    active = t.products.where("is_active").select("product_id")
    bought = lines.join(active, "product_id")
    known = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_orders)
    items = bought.join(known, "product_id").select("order_id", "product_id", (F.col("_n") / total).alias("share"))
    large = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 3").select("order_id")
    items = freeze(items.join(large, "order_id"))

    found = []
    sets = items.select("order_id", F.array("product_id").alias("product_ids"), F.col("product_id").alias("last"), F.col("share").alias("chance"))
    while True:
        longer = freeze(sets.join(items, "order_id").where("product_id > last").select(
            "order_id", F.array_append("product_ids", F.col("product_id")).alias("product_ids"), F.col("product_id").alias("last"),
            (F.col("chance") * F.col("share")).alias("chance")))
        common = longer.groupBy("product_ids").agg(F.count(F.lit(1)).alias("orders"), F.min("chance").alias("chance")).where(F.col("orders") >= min_orders)
        sets = freeze(longer.join(common.select("product_ids"), "product_ids"))
        found.append(common)
        if sets.isEmpty():
            break
        still = sets.select("order_id", F.explode("product_ids").alias("product_id")).distinct()
        items = freeze(items.join(still, ["order_id", "product_id"]))
    # The first step finds pairs, which are no bundles yet.
    bundles = reduce(DataFrame.unionByName, found[1:], found[0].limit(0))
    return bundles.select("product_ids", "orders", (F.col("orders") / total / F.col("chance")).alias("lift"))
