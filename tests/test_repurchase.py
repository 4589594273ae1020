"""Repurchase scores judged on the orders that followed (all rows invented for the tests)."""

from __future__ import annotations

import datetime as dt

from fixtures import order, tables
from pyspark.sql import functions as F

from shopledger.operators.repurchase import repurchase_scores
from shopledger.sources.tables import RetailTables

CUTOFF = dt.date(2026, 6, 1)


def share_of_pairs_in_order(rows):
    """How often a customer who came back has a higher score than one who did not; ties count half."""
    back, away = [s for s, b in rows if b], [s for s, b in rows if not b]
    return sum((b > a) + (b == a) / 2 for b in back for a in away) / (len(back) * len(away))


def test_scores_foretell_the_next_ninety_days(spark, sf001):
    orders = RetailTables(spark, sf001).orders
    later = orders.where(F.col("order_date").between(CUTOFF, CUTOFF + dt.timedelta(days=89))).select("customer_id").distinct()
    came_back = {r.customer_id for r in later.collect()}
    scores = {r.customer_id: r.score for r in repurchase_scores(orders).collect()}
    buyers = orders.where((F.col("status") == "COMPLETED") & (F.col("order_date") < CUTOFF)).select("customer_id").distinct()
    assert scores.keys() == {r.customer_id for r in buyers.collect()}
    rows = [(score, customer in came_back) for customer, score in scores.items()]
    assert all(0 <= score <= 1 for score, _ in rows) and share_of_pairs_in_order(rows) >= 0.77
    assert abs(sum(s for s, _ in rows) / len(rows) - sum(b for _, b in rows) / len(rows)) < 0.10


def test_later_orders_change_no_score(spark):
    past = [order(i, i % 7, CUTOFF - dt.timedelta(days=5 + 11 * i % 400), "PLACED" if i % 7 == 3 else "COMPLETED") for i in range(60)]
    future = [order(100 + i, i, CUTOFF + dt.timedelta(days=i)) for i in range(9)]
    before = {tuple(r) for r in repurchase_scores(tables(spark, orders=past).orders).collect()}
    assert before == {tuple(r) for r in repurchase_scores(tables(spark, orders=past + future).orders).collect()}
    assert {c for c, _ in before} == {0, 1, 2, 4, 5, 6}


def test_without_buyers_to_learn_from(spark):
    fresh = [order(1, 5, CUTOFF - dt.timedelta(days=3)), order(2, 6, CUTOFF)]
    assert [tuple(r) for r in repurchase_scores(tables(spark, orders=fresh).orders).collect()] == [(5, 0.5)]
    assert repurchase_scores(tables(spark).orders).collect() == []
    always = [order(10 + i, c, CUTOFF - dt.timedelta(days=d)) for i, (c, d) in enumerate([(1, 200), (1, 20), (2, 300), (2, 30)])]
    assert all(r.score == 1.0 for r in repurchase_scores(tables(spark, orders=always).orders).collect())


def test_scores_need_no_model_in_the_tasks(spark):
    past = [order(i, i % 7, CUTOFF - dt.timedelta(days=5 + 11 * i % 400)) for i in range(60)]
    plan = repurchase_scores(tables(spark, orders=past).orders)._jdf.queryExecution().optimizedPlan().toString()
    assert "UDF" not in plan
