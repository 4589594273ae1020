"""SQL users: published views, SQL functions, appended rows and seeded price versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from fixtures import customer, order, product, tables
from shopledger.operators.history import scd2_seed
from shopledger.plans.sql_functions import register_sql_functions
from shopledger.plans.views import VIEW_NAMES, Views, drop_views, register_views
from shopledger.sources.sinks import append_rows


def test_sql_functions(spark):
    t = tables(spark, customers=[customer(1)],
               orders=[order(1, 1, dt.date(2026, 1, 5), total="10.00"), order(2, 1, dt.date(2026, 2, 5), total="5.25"),
                       order(3, 1, dt.date(2026, 2, 6), status="CANCELLED", total="99.00")])
    register_sql_functions(spark, t.orders, view="test_orders")
    assert spark.sql("SELECT customer_lifetime_value(1), customer_lifetime_value(2)").first() == (D("15.25"), D("0.00"))
    rows = spark.sql("SELECT * FROM revenue_between(DATE'2026-01-01', DATE'2026-12-31') ORDER BY month").collect()
    assert [(r["month"], r["orders"], r["revenue"]) for r in rows] == [(dt.date(2026, 1, 1), 1, D("10.00")),
                                                                      (dt.date(2026, 2, 1), 1, D("5.25"))]


def test_views_register_and_drop(spark):
    t = tables(spark, customers=[customer(1)], products=[product(1)])
    counts = {r["view_name"]: r["rows"] for r in register_views(spark, Views(t)).collect()}
    assert set(counts) == set(VIEW_NAMES) and counts["v_customer_value"] == 1
    assert sorted(drop_views(spark)) == sorted(VIEW_NAMES)
    assert not any(spark.catalog.tableExists(v) for v in VIEW_NAMES)


def test_append_rows_aligns_by_name(spark):
    t = tables(spark, products=[product(1)])
    extra = spark.createDataFrame([(2, "lid", D("3.50"))], "product_id bigint, product_name string, price decimal(12,2)")
    out = append_rows(t.products, extra).orderBy("product_id").collect()
    assert out[1]["product_name"] == "lid" and out[1]["stock"] == 0 and out[1]["is_active"] and out[1]["price"] == D("3.50")


def test_scd2_seed_opens_one_current_version(spark):
    t = tables(spark, products=[product(5), product(3)])
    rows = scd2_seed(t.products).orderBy("product_id").collect()
    assert [(r["product_id"], r["product_sk"], r["is_current"], r["valid_to"]) for r in rows] == [
        (3, 1, True, dt.date(9999, 12, 31)), (5, 2, True, dt.date(9999, 12, 31))]
