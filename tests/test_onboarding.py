"""New customers with their first orders (all rows invented for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from fixtures import customer, line, order, payment, product, tables

from shopledger.operators.onboarding import onboard_customers
from shopledger.sources import schemas as S

DAY = dt.date(2026, 7, 1)


def person(cid, email, city="Town"):
    row = list(customer(cid, city=city))
    row[2] = email
    return tuple(row)


def test_each_customer_is_admitted_whole_or_not_at_all(spark):
    t = tables(spark, products=[product(1), product(2)], customers=[person(1, "old@x.test")],
               orders=[order(1, 1, DAY)], items=[line(1, 1, 1)], payments=[payment(5, 1, DAY)])
    new = [person(10, "a@x.test"), person(11, "old@x.test"), person(12, "b@x.test", city=None), person(13, "b@x.test"),
           person(14, "b@x.test"), person(15, "c@x.test"), person(16, "c@x.test"), person(17, "no address"), person(18, "A@x.test")]
    orders = [order(20, 10, DAY, total="99.00"), order(21, 10, DAY), order(22, 15, DAY), order(23, 15, DAY), order(24, 16, DAY),
              order(25, 11, DAY), order(26, 999, DAY)]
    lines = [line(30, 20, 1, qty=3, price="0.35", disc="0.1000"), line(30, 20, 1, qty=3, price="0.35", disc="0.1000"), line(31, 20, 2),
             line(32, 22, 1), line(33, 23, 77), line(34, 24, 2), line(35, 25, 1), line(36, 26, 1)]
    found = onboard_customers(t, spark.createDataFrame(new, S.CUSTOMERS), spark.createDataFrame(orders, S.ORDER_HEADERS),
                              spark.createDataFrame(lines, S.ORDER_ITEMS))
    assert {tuple(r) for r in found["outcome"].collect()} == {
        (10, True, None, 2, 2, D("10.95")),  # 0.945 rounds to 0.95; the second order has no line
        (11, False, "email_taken", 1, 1, None),
        (12, False, "bad_account", 0, 0, None),
        (13, True, None, 0, 0, D("0.00")),  # the faulty account before it does not hold the address
        (14, False, "email_taken", 0, 0, None),
        (15, False, "bad_order", 2, 2, None),  # one unknown product refuses both orders
        (16, True, None, 1, 1, D("10.00")),
        (17, False, "bad_account", 0, 0, None),
        (18, True, None, 0, 0, D("0.00"))}
    assert {r.customer_id for r in found["customers"].collect()} == {1, 10, 13, 16, 18}
    assert {(r.order_id, r.total_amount) for r in found["order_headers"].collect()} == {
        (1, D("10.00")), (20, D("10.95")), (21, D("0.00")), (24, D("10.00"))}
    assert sorted(r.order_item_id for r in found["order_items"].collect()) == [1, 30, 31, 34]
    assert sorted((r.payment_id, r.order_id, r.amount) for r in found["payments"].collect()) == [
        (5, 1, D("10.00")), (6, 20, D("10.95")), (7, 21, D("0.00")), (8, 24, D("10.00"))]
    assert {(r.customer_id, r.reason) for r in found["refused"].collect()} == {
        (11, "email_taken"), (12, "bad_account"), (14, "email_taken"), (15, "bad_order"), (17, "bad_account")}
