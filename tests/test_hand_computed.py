"""Results worked out by hand on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal as D

from fixtures import customer, order, product, tables
from pyspark.sql import functions as F

from shopledger.operators import catalogue, history, placement
from shopledger.sources import schemas as S
from shopledger.streaming import jobs as streams
from shopledger.streaming.store import KeyedStore


def day(month: int, d: int = 5, year: int = 2026) -> dt.date:
    return dt.date(year, month, d)


def test_audit_time_is_utc_whatever_the_session(spark):
    t = tables(spark, orders=[order(1, 1, day(1), "PLACED")],
               history=[(1, 1, "PLACED", "SHIPPED", dt.datetime(2026, 1, 6, 12), "x")])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = history.order_status_audit(t)["audit"].select(F.unix_seconds("changed_at")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == int(dt.datetime(2026, 9, 4, tzinfo=dt.timezone.utc).timestamp())


def test_request_without_lines_costs_nothing(spark):
    t = tables(spark, products=[product(1)], customers=[customer(1)],
               requests=[(1, 1, [], [], None, None, dt.datetime(2026, 8, 1))])
    out = placement.place_orders(t)["outcome"].first()
    assert (out["accepted"], out["reason"], out["total_amount"]) == (True, None, D("0.00"))


def test_products_from_a_feed(spark, scratch):
    schema = "entry_id long, product_id long, product_name string, category string, price decimal(12,2), cost_price decimal(12,2), stock int, is_active boolean"
    feed = spark.createDataFrame([
        (1, 1, "old", "K", D(5), D(1), 3, True), (2, 2, "no category", None, D(5), D(1), 3, True), (3, 2, "first", "K", D(5), D(1), None, None),
        (4, 2, "second", "K", D(5), D(1), 3, True), (5, 3, "free", "K", D(0), D(0), 3, True), (6, 4, "x" * 151, "K", D(5), D(1), 3, True),
        (7, 5, "dear", "K", D(5), D(6), 3, True), (8, 6, "owed", "K", D(5), D(1), -1, True)], schema)
    products = spark.createDataFrame([product(1)], S.PRODUCTS)
    catalogue.append_products(products, feed, f"{scratch}/once")
    after = spark.read.parquet(f"{scratch}/once/products")
    assert sorted((r.product_id, r.product_name, r.stock, r.is_active) for r in after.collect()) == [(1, "item 1", 10, True), (2, "first", 0, True)]
    assert {r.entry_id for r in spark.read.parquet(f"{scratch}/once/refused").collect()} == {1, 2, 4, 5, 6, 7, 8}
    catalogue.append_products(after, feed, f"{scratch}/twice")
    assert spark.read.parquet(f"{scratch}/twice/products").count() == 2


def test_stock_after_each_movement(spark):
    t = tables(spark, products=[product(1, stock=5)], movements=[
        (2, 1, -4, "DAMAGE", dt.datetime(2026, 1, 2)), (1, 1, -3, "DAMAGE", dt.datetime(2026, 1, 2)), (2, 1, -4, "DAMAGE", dt.datetime(2026, 1, 2)),
        (3, 1, 9, "RESTOCK", dt.datetime(2026, 1, 3)), (4, 9, 1, "RESTOCK", dt.datetime(2026, 1, 3))])
    found = [(r.movement_id, r.stock_after, r.first_negative_on) for r in catalogue.stock_ledger(t.products, t.load("stock_movements")).orderBy("movement_id").collect()]
    assert found == [(1, 2, day(1, 2)), (2, -2, day(1, 2)), (3, 7, day(1, 2))]


def test_stock_of_a_busy_product_is_summed_day_by_day(spark):
    start = dt.datetime(2026, 1, 1)
    moves = [(i, 1 + (i % 5 == 0), (i * 7) % 11 - 5, "RECOUNT", start + dt.timedelta(hours=(i * 37) % 200)) for i in range(1, 150)]
    t = tables(spark, products=[product(1, stock=5), product(2, stock=900)], movements=moves)
    ledger = catalogue.stock_ledger(t.products, t.load("stock_movements"))
    stock, expected, negative = {1: 5, 2: 900}, {}, {}
    for i, p, delta, _, at in sorted(moves, key=lambda m: (m[4], m[0])):
        stock[p] += delta
        expected[i] = p, stock[p]
        if stock[p] < 0:
            negative.setdefault(p, at.date())
    assert 1 in negative and 2 not in negative
    assert {r.movement_id: (r.product_id, r.stock_after, r.first_negative_on) for r in ledger.collect()} == {
        i: (p, after, negative.get(p)) for i, (p, after) in expected.items()}
    # Only daily totals of a product may meet in one window, not its movements.
    windows = re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", ledger._jdf.queryExecution().optimizedPlan().toString())
    assert windows and all("_day#" in w for w in windows)


def test_upsert_stopped_half_way_loses_nothing(spark, scratch):
    store = KeyedStore(spark, os.path.join(scratch, "t"), "payment_date", streams.DAILY_CASH)
    row = lambda d, n: (day(1, d), D(n), D(0), n)
    store.initialize(spark.createDataFrame([row(d, 1) for d in range(1, 9)], streams.DAILY_CASH))
    failing = spark.createDataFrame([row(1, 2)], streams.DAILY_CASH).withColumn("payments", F.raise_error(F.lit("stopped")).cast("bigint"))
    try:
        store.upsert(failing, 0)
    except Exception:
        pass
    assert store.read().count() == 8
    store.upsert(spark.createDataFrame([row(1, 2)], streams.DAILY_CASH), 0)
    assert sorted(r.payments for r in store.read().collect()) == [1] * 7 + [2]
