"""Order placement settles requests exactly as a one-by-one model does."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from fixtures import customer, product, tables
from shopledger.operators.placement import place_orders

AT = dt.datetime(2026, 8, 1, 12, 0, 0)


def sequential(products, customers, requests):
    stock = {p[0]: p[5] for p in products}
    info = {p[0]: p for p in products}
    known = {c[0] for c in customers}
    out = {}
    for rid, cid, pids, qtys, *_ in sorted(requests):
        if len(pids) != len(qtys):
            out[rid] = (False, "unequal_arrays", None)
        elif cid not in known:
            out[rid] = (False, "unknown_customer", None)
        elif any(p not in info or not info[p][6] for p in pids):
            out[rid] = (False, "product_unavailable", None)
        elif any(q <= 0 for q in qtys) or len(set(pids)) != len(pids):
            out[rid] = (False, "bad_quantity", None)
        elif any(q > stock[p] for p, q in zip(pids, qtys)):
            out[rid] = (False, "insufficient_stock", None)
        else:
            for p, q in zip(pids, qtys):
                stock[p] -= q
            total = sum(Decimal(q) * info[p][3] for p, q in zip(pids, qtys))
            out[rid] = (True, None, total.quantize(Decimal("0.01"), ROUND_HALF_UP))
    return out, stock


def run(spark, products, customers, requests):
    t = tables(spark, products=products, customers=customers, requests=requests)
    res = place_orders(t)
    got = {r["request_id"]: (r["accepted"], r["reason"], r["total_amount"]) for r in res["outcome"].collect()}
    stock = {r["product_id"]: r["stock"] for r in res["stock"].collect()}
    return got, stock, res


def test_freed_stock_goes_to_later_requests(spark):
    products = [product(1, stock=5)]
    customers = [customer(1)]
    requests = [(10, 1, [1], [4], None, None, AT), (11, 1, [1], [3], None, None, AT),
                (12, 1, [1], [1], None, None, AT)]
    got, stock, res = run(spark, products, customers, requests)
    assert [got[r][0] for r in (10, 11, 12)] == [True, False, True]
    assert got[11][1] == "insufficient_stock"
    assert stock[1] == 0
    assert res["order_headers"].count() == 2 and res["payments"].where("payment_status = 'PENDING'").count() == 2


def test_reasons_in_order(spark):
    products = [product(1, stock=5), product(2, stock=5, active=False)]
    customers = [customer(1)]
    requests = [(1, 1, [1, 1], [1], None, None, AT), (2, 9, [1], [1], None, None, AT),
                (3, 1, [2], [1], None, None, AT), (4, 1, [3], [1], None, None, AT),
                (5, 1, [1], [0], None, None, AT), (6, 1, [1, 1], [1, 1], None, None, AT)]
    got, _, _ = run(spark, products, customers, requests)
    assert [got[i][1] for i in range(1, 7)] == ["unequal_arrays", "unknown_customer", "product_unavailable",
                                                 "product_unavailable", "bad_quantity", "bad_quantity"]


def test_random_batches_match_one_by_one(spark):
    rnd = random.Random(11)
    for _ in range(3):
        products = [product(p, price=f"{rnd.randint(1, 50)}.{rnd.randint(0, 99):02d}", stock=rnd.randint(0, 8))
                    for p in range(1, 6)]
        customers = [customer(1), customer(2)]
        requests = []
        for rid in range(1, 40):
            k = rnd.randint(1, 3)
            pids = rnd.sample(range(1, 6), k)
            requests.append((rid, rnd.choice([1, 2]), pids, [rnd.randint(1, 4) for _ in pids], None, None, AT))
        expected, exp_stock = sequential(products, customers, requests)
        got, stock, _ = run(spark, products, customers, requests)
        assert got == expected
        assert stock == exp_stock
