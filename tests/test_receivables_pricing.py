"""Late payments, price history faults, balances and merged accounts on small tables (all rows invented for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from fixtures import customer, order, payment, tables

from shopledger.operators import accounts, pricing, receivables
from shopledger.sources import schemas as S

DAY = dt.date(2026, 1, 1)


def test_late_payments_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    pays = [payment(i, i, DAY + dt.timedelta(days=rng.randrange(70))) for i in range(60)]
    came = [(i, rng.randrange(65), dt.datetime(2026, 1, 1, rng.randrange(24), tzinfo=dt.timezone.utc)
             + dt.timedelta(days=rng.randrange(90))) for i in range(120)]
    t = tables(spark, payments=pays + pays[:5])
    t.frames["payment_arrivals"] = spark.createDataFrame(came, S.PAYMENT_ARRIVALS)

    first = {}
    for _, pid, at in came:
        first[pid] = min(at, first.get(pid, at))
    known = [(p[2], first[p[0]]) for p in pays if p[0] in first]
    expected = {}
    for day, at in known:
        late = any(d > day and a < at for d, a in known)
        n, n_late, days = expected.get(day.replace(day=1), (0, 0, None))
        delay = (at.date() - day).days
        expected[day.replace(day=1)] = (n + 1, n_late + late, max(delay, days if days is not None else delay) if late else days)
    assert {r[0]: tuple(r)[1:] for r in receivables.payment_lateness(t).collect()} == expected


def test_price_history_faults_match_a_day_by_day_count(spark):
    rng = random.Random(9)
    versions = []
    for pid in range(40):
        for _ in range(rng.randrange(1, 5)):
            start = rng.randrange(30)
            versions.append((len(versions), pid, D("1.00"), DAY + dt.timedelta(days=start),
                             DAY + dt.timedelta(days=start + rng.randrange(-2, 12)), rng.random() < 0.5))
    versions += [(900, 90, D("1.00"), DAY, DAY, False), (901, 90, D("2.00"), DAY + dt.timedelta(days=1), dt.date(9999, 12, 31), True)]

    expected = set()
    for pid in {v[1] for v in versions}:
        own = [v for v in versions if v[1] == pid]
        spans = [(v[3].toordinal(), v[4].toordinal()) for v in own if v[4] >= v[3]]
        overlapping = sum(any(i != j and a <= d and c <= b for j, (c, d) in enumerate(spans)) for i, (a, b) in enumerate(spans))
        end = min(max((b for _, b in spans), default=0), DAY.toordinal() + 99)
        missing = sum(not any(a <= x <= b for a, b in spans) for x in range(min((a for a, _ in spans), default=1), end + 1))
        row = (pid, sum(v[5] for v in own), len(own) - len(spans), overlapping, missing)
        if row[1:] != (1, 0, 0, 0):
            expected.add(row)
    found = pricing.check_price_history(spark.createDataFrame(versions, S.PRODUCT_VERSIONS))
    assert {tuple(r) for r in found.collect()} == expected and 90 not in {r[0] for r in expected}


def test_built_price_history_has_no_fault(spark, sf0001):
    from shopledger.functions.ordering import global_row_number
    from shopledger.sources.tables import RetailTables
    versions = pricing.price_versions(RetailTables(spark, sf0001))
    assert pricing.check_price_history(global_row_number(versions, ["product_id", "valid_from"], "version_id")).count() == 0


def test_balances(spark):
    t = tables(spark, orders=[order(1, 1, DAY), order(2, 1, DAY, "SHIPPED"), order(3, 1, DAY, "RETURNED"), order(4, 1, DAY, "PLACED")],
               payments=[payment(1, 1, DAY), payment(1, 1, DAY), payment(2, 2, DAY, "4.00"), payment(3, 2, DAY, "9.00", "FAILED"),
                         payment(4, 3, DAY, "10.00"), payment(5, 3, DAY, "3.00", "REFUNDED")])
    assert {(r["order_id"], r["balance"]) for r in receivables.order_balances(t).collect()} == {(2, D("6.00")), (3, D("-7.00"))}


def test_merging_accounts_twice_changes_nothing(spark):
    people = [customer(i) for i in range(1, 7)]
    shared = {1: " A@x.test", 3: "a@X.test ", 4: "", 5: " "}
    people = [(p[0], p[1], shared.get(p[0], p[2]), "55" if p[0] == 3 else None, *p[4:]) for p in people]
    t = tables(spark, customers=people, orders=[order(1, 3, DAY), order(2, 99, DAY), order(3, 1, DAY)])
    once = accounts.merge_customer_accounts(t)
    rows = {r["customer_id"]: r for r in once["customers"].collect()}
    assert set(rows) == {1, 2, 4, 5, 6} and rows[1]["accounts"] == 2 and rows[1]["phone"] == "55"
    assert [tuple(r) for r in once["moves"].collect()] == [(3, 1)]
    assert {(r["order_id"], r["customer_id"]) for r in once["order_headers"].collect()} == {(1, 1), (2, 99), (3, 1)}
    t.frames["customers"] = once["customers"].select(*t.customers.columns)
    t.__dict__.pop("customers", None)
    assert accounts.merge_customer_accounts(t)["moves"].count() == 0


def _allocated(orders, balances):
    """Plain queues of credits and debts per customer."""
    rows = set()
    for cid in {o[1] for o in orders}:
        own = sorted((o[2], o[0]) for o in orders if o[1] == cid)
        left = {oid: balances[oid] for _, oid in own}
        credits, debts = [i for _, i in own if left[i] < 0], [i for _, i in own if left[i] > 0]
        while credits and debts:
            moved = min(-left[credits[0]], left[debts[0]])
            rows.add((cid, credits[0], debts[0], moved))
            left[credits[0]] += moved
            left[debts[0]] -= moved
            credits, debts = [i for i in credits if left[i]], [i for i in debts if left[i]]
    return rows


@pytest.mark.parametrize("together", [1, 7, 1000])
def test_credits_settle_the_oldest_debts(spark, monkeypatch, together):
    monkeypatch.setattr(receivables, "MATCHED_TOGETHER", together)
    rng = random.Random(together)
    orders = [order(i, rng.choice((1, 1, 1, 2, 3, 4)), DAY + dt.timedelta(days=rng.randrange(9)), rng.choice(("COMPLETED", "RETURNED", "PLACED")),
                    str(rng.choice((1, 2, 5, D("0.01"), 400)))) for i in range(90)]
    pays = [payment(i, i, DAY, str(rng.choice((1, 2, 7, 30)))) for i in range(90) if rng.random() < 0.6]
    balances = {o[0]: {"COMPLETED": o[5], "RETURNED": D(0)}.get(o[3], None) for o in orders}
    for p in pays:
        if balances[p[1]] is not None:
            balances[p[1]] -= p[3]
    t = tables(spark, orders=orders, payments=pays + pays[:9])
    found = receivables.allocate_credits(t)
    expected = _allocated(orders, {k: v or D(0) for k, v in balances.items()})
    assert {tuple(r) for r in found["transfers"].collect()} == expected and len(expected) > 10
    booked = [r for r in found["payments"].collect() if r.payment_id > max(p[0] for p in pays)]
    assert len({r.payment_id for r in booked}) == len(booked) == 2 * len(expected)
    again = tables(spark, orders=orders)
    again.frames["payments"] = found["payments"]
    assert receivables.allocate_credits(again)["transfers"].count() == 0
