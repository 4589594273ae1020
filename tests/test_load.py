"""Loading raw files: defaults for missing columns, repeats, quarantine rules (rows invented for the test)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq

from shopledger.plans.load import load_raw_tables
from shopledger.sources.tables import load_table

DAY = dt.date(2025, 5, 1)


def _write(folder, name, table):
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _money(values):
    return pa.array([D(v) if v is not None else None for v in values], pa.decimal128(12, 2))


def make_raw(folder):
    # Products without stock and is_active columns: both take their defaults.
    _write(folder, "products", pa.table({
        "product_id": pa.array([1, 2, 3], pa.int64()), "product_name": ["pan", "pot", "x" * 151],
        "category": ["Kitchen", "Kitchen", "Kitchen"], "price": _money(["10.00", "5.00", "1.00"]),
        "cost_price": _money(["4.00", "6.00", "0.50"])}))
    _write(folder, "customers", pa.table({
        "customer_id": pa.array([1, 2, 3, 4], pa.int64()), "name": ["a", "b", "c", "d"],
        "email": ["a@x.test", "a@x.test", "no-at-sign", "d@x.test"], "phone": pa.array([None] * 4, pa.string()),
        "city": ["t", "t", "t", "t"], "state": ["s", "s", "s", "s"],
        "signup_date": pa.array([DAY, DAY, DAY, dt.date(2019, 1, 1)], pa.date32())}))
    _write(folder, "order_headers", pa.table({
        "order_id": pa.array([10, 11, 12], pa.int64()), "customer_id": pa.array([1, 2, 9], pa.int64()),
        "order_date": pa.array([DAY] * 3, pa.date32()), "status": ["COMPLETED", "COMPLETED", "PLACED"],
        "channel": ["WEB", "WEB", "WEB"], "total_amount": _money(["10.00", "10.00", "1.00"])}))
    _write(folder, "order_items", pa.table({
        "order_item_id": pa.array([100, 100, 101, 102, 103], pa.int64()),
        "order_id": pa.array([10, 10, 10, 11, 10], pa.int64()), "product_id": pa.array([1, 1, 2, 1, 1], pa.int64()),
        "quantity": pa.array([1, 1, 1, 1, 2], pa.int32()), "unit_price": _money(["10.00"] * 5),
        "discount_pct": pa.array([D("0")] * 5, pa.decimal128(5, 4))}))
    _write(folder, "payments", pa.table({
        "payment_id": pa.array([1000, 1001], pa.int64()), "order_id": pa.array([10, 12], pa.int64()),
        "payment_date": pa.array([DAY, DAY], pa.date32()), "amount": _money(["10.00", "1.00"]),
        "method": ["UPI", "UPI"], "payment_status": ["PAID", "PAID"]}))


def test_defaults_fill_missing_columns(spark, scratch):
    make_raw(scratch)
    p = load_table(spark, scratch, "products").orderBy("product_id").collect()
    assert [(r["stock"], r["is_active"]) for r in p] == [(0, True)] * 3


def test_quarantine_rules(spark, scratch):
    make_raw(scratch)
    out = os.path.join(scratch, "out")
    stats = {r["table_name"]: r for r in load_raw_tables(spark, scratch, out).collect()}
    q = {(r["table_name"], r["broken_rule"]) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    # Product 2 costs more than its price; product 3's name is too long.
    assert ("products", "rule:cost_le_price") in q and ("products", "length:product_name") in q
    # Customer 2 repeats customer 1's email; 3 has no @; 4 signed up too early.
    assert {("customers", "duplicate_key:email"), ("customers", "rule:email_format"),
            ("customers", "rule:signup_min")} <= q
    # Order 11 belongs to a quarantined customer, order 12 to an unknown one.
    assert stats["order_headers"]["rows_loaded"] == 1
    # Line 100 arrives twice; line 101's product is quarantined; 102's order is; 103 repeats (10, 1).
    items = stats["order_items"]
    assert (items["rows_read"], items["repeats_dropped"], items["rows_loaded"], items["rows_quarantined"]) == (5, 1, 1, 3)
    assert ("order_items", "duplicate_key:order_id,product_id") in q
    assert stats["payments"]["rows_loaded"] == 1
    for r in stats.values():
        assert r["rows_read"] == r["rows_loaded"] + r["rows_quarantined"] + r["repeats_dropped"]
