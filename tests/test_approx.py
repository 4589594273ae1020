"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from oracle import duck
from shopledger.operators import sales
from shopledger.sources.tables import RetailTables


def test_monthly_buyers_within_five_percent(spark, sf001):
    got = {r["order_month"]: r["approx_buyers"] for r in sales.approx_monthly_buyers(RetailTables(spark, sf001)).collect()}
    exact = dict(duck(sf001).sql(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id) FROM order_headers "
        "WHERE status = 'COMPLETED' GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_are_observed_values_near_their_rank(spark, sf001):
    con = duck(sf001)
    out = sales.approx_order_value_quantiles(RetailTables(spark, sf001)).collect()
    for r in out:
        where = "channel IS NULL" if r["channel"] is None else f"channel = '{r['channel']}'"
        values = [v[0] for v in con.sql(
            f"SELECT total_amount FROM order_headers WHERE status = 'COMPLETED' AND {where} ORDER BY 1").fetchall()]
        assert r["orders"] == len(values)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95"), (0.99, "p99")]:
            v = r[col]
            assert v in values
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))
