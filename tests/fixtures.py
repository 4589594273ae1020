"""Small hand-made tables (all rows invented for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopledger.sources import schemas as S
from shopledger.sources.tables import FrameTables

D = Decimal


def tables(spark, products=(), customers=(), orders=(), items=(), payments=(), history=(), requests=(),
           changes=(), movements=()):
    frames = {
        "products": spark.createDataFrame(list(products), S.PRODUCTS),
        "customers": spark.createDataFrame(list(customers), S.CUSTOMERS),
        "order_headers": spark.createDataFrame(list(orders), S.ORDER_HEADERS),
        "order_items": spark.createDataFrame(list(items), S.ORDER_ITEMS),
        "payments": spark.createDataFrame(list(payments), S.PAYMENTS),
        "order_status_history": spark.createDataFrame(list(history), S.ORDER_STATUS_HISTORY),
        "order_requests": spark.createDataFrame(list(requests), S.ORDER_REQUESTS),
        "price_changes": spark.createDataFrame(list(changes), S.PRICE_CHANGES),
        "stock_movements": spark.createDataFrame(list(movements), S.STOCK_MOVEMENTS),
    }
    return FrameTables(spark, frames)


def product(pid, price="10.00", cost="5.00", stock=10, active=True, name=None, category="Kitchen"):
    return (pid, name or f"item {pid}", category, D(price), D(cost), stock, active)


def customer(cid, name=None, city="Town", state="Shire", signup=dt.date(2021, 1, 1)):
    return (cid, name or f"person {cid}", f"p{cid}@mail.test", None, city, state, signup)


def order(oid, cid, day, status="COMPLETED", total="10.00", channel="WEB"):
    return (oid, cid, day, status, channel, D(total))


def line(lid, oid, pid, qty=1, price="10.00", disc="0.0000"):
    return (lid, oid, pid, qty, D(price), D(disc))


def payment(pid, oid, day, amount="10.00", status="PAID", method="UPI"):
    return (pid, oid, day, D(amount), method, status)
