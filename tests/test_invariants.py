"""Laws that hold across analyses on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopledger.operators import growth, history, placement, quality
from shopledger.sources.tables import RetailTables


def test_consistency_checks_pass(spark, sf001):
    rows = quality.revenue_consistency_checks(RetailTables(spark, sf001)).collect()
    assert len(rows) == 4 and all(r["passed"] for r in rows)


def test_first_month_retention_is_full(spark, sf001):
    cells = growth.cohort_retention(RetailTables(spark, sf001)).where("month_offset = 0").collect()
    assert cells and all(r["retention_pct"] == 100.0 and r["active_customers"] == r["cohort_size"] for r in cells)


def test_new_plus_returning_is_active(spark, sf001):
    rows = growth.new_vs_returning(RetailTables(spark, sf001)).collect()
    assert all(r["new_customers"] + r["returning_customers"] == r["active_customers"] for r in rows)


def test_price_versions_chain_without_gaps(spark, sf001):
    v = history.price_history_scd2(RetailTables(spark, sf001))["versions"]
    nxt = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    bad = v.withColumn("_next", nxt).where(
        (F.col("_next").isNotNull() & (F.date_add("valid_to", 1) != F.col("_next")))
        | (F.col("_next").isNull() & (~F.col("is_current") | (F.col("valid_to") != F.lit(dt.date(9999, 12, 31))))))
    assert bad.count() == 0
    assert v.groupBy("product_id").agg(F.count_if("is_current").alias("c")).where("c != 1").count() == 0
    assert v.select("product_sk").distinct().count() == v.count()


def test_placement_never_overdraws_stock(spark, sf001):
    t = RetailTables(spark, sf001)
    res = placement.place_orders(t)
    start = t.products.select("product_id", F.col("stock").alias("s0"))
    joined = res["stock"].join(start, "product_id")
    assert joined.where((F.col("s0") >= 0) & (F.col("stock") < 0)).count() == 0
    used = res["order_items"].groupBy("product_id").agg(F.sum("quantity").alias("u"))
    check = joined.join(used, "product_id", "left").where(F.col("stock") != F.col("s0") - F.coalesce("u", F.lit(0)))
    assert check.count() == 0
