"""Hand-computed cases for the views, reports and checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from fixtures import customer, line, order, payment, product, tables
from shopledger.operators import growth, quality, ranking
from shopledger.plans import reports
from shopledger.plans.views import Views
from shopledger.sources import tables as source_tables
from shopledger.sources.tables import lines_of

DAY = dt.date(2026, 1, 31)


def test_payment_states(spark):
    orders = [order(i, 1, DAY, total="10.00") for i in range(1, 6)]
    items = [line(i, i, 1) for i in range(1, 6)]
    pays = [payment(1, 1, DAY, status="PAID"), payment(2, 1, DAY, status="REFUNDED"),
            payment(3, 2, DAY, status="FAILED"), payment(4, 2, DAY, status="PAID"),
            payment(5, 3, DAY, status="PENDING"), payment(6, 3, DAY, status="FAILED"),
            payment(7, 4, DAY, status="FAILED")]
    t = tables(spark, products=[product(1)], customers=[customer(1)], orders=orders, items=items, payments=pays)
    got = {r["order_id"]: r["payment_state"] for r in Views(t).order_summary.collect()}
    assert got == {1: "REFUNDED", 2: "COLLECTED", 3: "AWAITING_PAYMENT", 4: "PAYMENT_FAILED", 5: "NO_PAYMENT_RECORD"}


def test_buyer_types(spark):
    counts = {1: 0, 2: 1, 3: 2, 4: 4, 5: 5}
    orders, items, oid = [], [], 0
    for cid, n in counts.items():
        for _ in range(n):
            oid += 1
            orders.append(order(oid, cid, DAY))
            items.append(line(oid, oid, 1))
    t = tables(spark, products=[product(1)], customers=[customer(c) for c in counts], orders=orders, items=items)
    got = {r["customer_id"]: r["buyer_type"] for r in Views(t).customer_value.collect()}
    assert got == {1: "NEVER_PURCHASED", 2: "ONE_TIME", 3: "OCCASIONAL", 4: "OCCASIONAL", 5: "REPEAT"}


def test_header_tolerance(spark):
    orders = [order(1, 1, DAY, total="10.01"), order(2, 1, DAY, total="10.02")]
    items = [line(1, 1, 1), line(2, 2, 1)]
    t = tables(spark, products=[product(1)], customers=[customer(1)], orders=orders, items=items)
    assert [r["order_id"] for r in quality.header_vs_lines(t).collect()] == [2]


def test_missing_month_growth(spark):
    orders = [order(1, 1, dt.date(2026, 1, 5), total="100.00"), order(2, 1, dt.date(2026, 3, 5), total="150.00")]
    t = tables(spark, customers=[customer(1)], orders=orders)
    rows = growth.monthly_growth(t).orderBy("month").collect()
    assert len(rows) == 2 and rows[1]["mom_growth_pct"] == 50.0 and rows[0]["mom_growth_pct"] is None


def test_pareto_ties_share_running_sum(spark):
    revs = {1: "50.00", 2: "20.00", 3: "20.00", 4: "10.00"}
    products = [product(p, price=v, name=f"n{p}") for p, v in revs.items()]
    orders = [order(p, 1, DAY) for p in revs]
    items = [line(p, p, p, price=v) for p, v in revs.items()]
    t = tables(spark, products=products, customers=[customer(1)], orders=orders, items=items)
    rows = ranking.pareto(t).orderBy("rank").collect()
    assert [r["cumulative_revenue_pct"] for r in rows] == [50.0, 90.0, 90.0, 100.0]
    assert [r["pareto_band"] for r in rows] == ["CORE 80%", "LONG TAIL", "LONG TAIL", "LONG TAIL"]


def test_reorder_actions(spark):
    products = [product(1, stock=0), product(2, stock=3), product(3, stock=4), product(4, stock=12),
                product(5, stock=0)]
    orders = [order(i, 1, dt.date(2026, 8, 1)) for i in range(1, 5)]
    items = [line(i, i, i, qty=13) for i in range(1, 5)]
    t = tables(spark, products=products, customers=[customer(1)], orders=orders, items=items)
    got = {r["product_id"]: (r["action"], r["weeks_of_cover"]) for r in reports.r13_reorder_alert(Views(t)).collect()}
    assert got[1][0] == "STOCKOUT - reorder now"
    assert got[2][0] == "REORDER" and got[3][0] == "MONITOR" and got[4][0] == "SUFFICIENT"
    assert got[5] == ("NO RECENT DEMAND", None)


def test_r12_window_has_no_upper_bound(spark):
    as_of = dt.date(2026, 9, 4)
    days = [as_of - dt.timedelta(days=91), as_of - dt.timedelta(days=90), as_of + dt.timedelta(days=1)]
    orders = [order(i + 1, 1, d, status="SHIPPED") for i, d in enumerate(days)]
    items = [line(i + 1, i + 1, 1) for i in range(3)]
    t = tables(spark, products=[product(1)], customers=[customer(1)], orders=orders, items=items)
    assert reports.r12_recent_90_days(Views(t)).first()["orders"] == 2


def test_money_totals_are_exact(spark):
    orders = [order(1, 1, DAY, total="0.10"), order(2, 1, DAY, total="0.20")]
    t = tables(spark, customers=[customer(1)], orders=orders)
    from shopledger.operators import sales
    assert sales.headline_kpis(t).first()["revenue"] == D("0.30")


def test_order_lines_keep_their_partitions(spark):
    """Small partitions are not merged, so that no task gets most lines of a well-compressed table."""
    t = tables(spark, items=[line(i, i, 1) for i in range(40)])
    assert t.items.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_stored_view_feeds_the_views_built_on_it(spark, scratch):
    day = dt.date(2026, 1, 5)
    t = tables(spark, products=[product(1)], customers=[customer(1), customer(2)], items=[line(1, 1, 1), line(2, 2, 1), line(3, 3, 1)],
               orders=[order(1, 1, day), order(2, 1, day), order(3, 2, day)])
    views = Views(t)
    views.store("v_order_lines", f"{scratch}/lines")
    assert views.order_lines.inputFiles() and all("/lines/" in f for f in views.order_lines.inputFiles())
    sold = views.product_performance.first()
    assert (sold.units_sold, sold.orders, sold.distinct_buyers) == (3, 3, 2)


def test_lines_of_many_orders_keep_their_partitions(spark):
    """Where the orders are too many to be broadcast, their lines still spread over all tasks."""
    t = tables(spark, orders=[order(i, 1, DAY) for i in range(40)], items=[line(i, i, 1) for i in range(40)])
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        lines = lines_of(t, t.orders)
        assert lines.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert lines.count() == 40
    finally:
        spark.conf.set(threshold, before)


def test_partitions_grow_with_the_tables(spark, monkeypatch):
    """A task gets a bounded number of order lines even where few shuffle partitions are configured."""
    monkeypatch.setattr(source_tables, "ROWS_PER_TASK", 5)
    t = tables(spark, orders=[order(i, 1, DAY) for i in range(40)], items=[line(i, i, 1) for i in range(40)],
               payments=[payment(i, i, DAY) for i in range(20)])
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < 12
    assert t.items.rdd.getNumPartitions() == t.payments.rdd.getNumPartitions() == 12
    assert (t.items.count(), t.payments.count()) == (40, 20)
