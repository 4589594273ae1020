"""Change jobs on hand-made tables (rows invented for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from fixtures import customer, line, order, product, tables
from shopledger.operators import changes, history


def test_stock_guard_takes_all_or_nothing(spark):
    t = tables(spark, products=[product(1, stock=1), product(2, stock=5)], customers=[customer(1)],
               orders=[order(1, 1, dt.date(2026, 1, 1), status="PLACED")],
               items=[line(1, 1, 1, qty=2), line(2, 1, 2, qty=2)])
    got = {r["product_id"]: r["stock"] for r in changes.consume_stock(t).collect()}
    assert got == {1: 1, 2: 3}


def test_audit_logs_only_real_changes(spark):
    ts = dt.datetime(2026, 2, 1, 9)
    t = tables(spark, customers=[customer(1)],
               orders=[order(1, 1, dt.date(2026, 1, 1), status="PLACED"), order(2, 1, dt.date(2026, 1, 1), status="PLACED")],
               history=[(1, 1, "PLACED", "PLACED", ts, "bot"), (2, 2, "PLACED", "SHIPPED", ts, "bot"),
                        (3, 99, "PLACED", "SHIPPED", ts, "bot")])
    res = history.order_status_audit(t)
    audit = res["audit"].collect()
    assert [(r["order_id"], r["old_status"], r["new_status"]) for r in audit] == [(2, "PLACED", "SHIPPED")]
    logged = res["order_status_history"].where("changed_by = 'system'").collect()
    assert len(logged) == 1 and logged[0]["history_id"] == 4


def test_price_change_closes_the_day_before(spark):
    p = product(1, price="10.00", cost="4.00")
    t = tables(spark, products=[p], changes=[(1, 1, D("12.00"), dt.date(2024, 3, 10)),
                                              (2, 1, D("3.00"), dt.date(2024, 4, 1)),
                                              (3, 9, D("5.00"), dt.date(2024, 4, 1))])
    res = history.price_history_scd2(t)
    v = [(r["valid_from"], r["valid_to"], r["price"], r["is_current"])
         for r in res["versions"].orderBy("valid_from").collect()]
    assert v == [(dt.date(2023, 1, 1), dt.date(2024, 3, 9), D("10.00"), False),
                 (dt.date(2024, 3, 10), dt.date(9999, 12, 31), D("12.00"), True)]
    assert res["products"].first()["price"] == D("12.00")


def test_refresh_sets_zero_without_lines(spark):
    import pyspark.sql.functions as F
    t = tables(spark, products=[product(1)], customers=[customer(1)],
               orders=[order(1, 1, dt.date(2026, 1, 1), total="7.00"), order(2, 1, dt.date(2026, 1, 1), total="8.00")],
               items=[line(1, 1, 1, qty=1, price="10.05", disc="0.1000"), line(2, 1, 1, qty=1, price="10.05", disc="0.1000")])
    ids = t.orders.select("order_id").where(F.col("order_id") == 2).unionByName(t.items.select("order_id"))
    got = {r["order_id"]: r["total_amount"] for r in changes.refresh_order_totals(t, ids).collect()}
    assert got == {1: D("18.10"), 2: D("0.00")}
