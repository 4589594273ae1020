"""Exact half-away-from-zero rounding of money, ratios and line amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shopledger.functions import money as M


def test_rounded_ratio_half_away_from_zero(spark):
    rows = [(Decimal("1.00"), 8), (Decimal("-1.00"), 8), (Decimal("1.00"), 3), (Decimal("5.00"), 0),
            (Decimal("2.50"), 2), (None, 4)]
    df = spark.createDataFrame(rows, "a decimal(12,2), b bigint")
    out = df.select(M.rounded_ratio("a", "b", 2).alias("r"), M.pct("a", "b", 1).alias("p")).collect()
    assert [r["r"] for r in out] == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.33"), None, Decimal("1.25"), None]
    assert [r["p"] for r in out] == [12.5, -12.5, 33.3, None, 125.0, None]


def test_tie_just_below_half_is_not_rounded_up(spark):
    # 2000001 / 4000000 = 0.50000025 and 1999999 / 4000000 = 0.49999975: only exact ties round up.
    df = spark.createDataFrame([(2000001, 4000000), (1999999, 4000000), (1, 2)], "a bigint, b bigint")
    out = [r[0] for r in df.select(M.rounded_ratio("a", "b", 0)).collect()]
    assert out == [Decimal("1"), Decimal("0"), Decimal("1")]


def test_lines_round_before_summing(spark):
    # Two lines of 1 x 10.05 at 10% discount: each rounds to 9.05 (sum 18.10); the raw sum is 18.09.
    df = spark.createDataFrame([(1, Decimal("10.05"), Decimal("0.1000"))] * 2,
                               "quantity int, unit_price decimal(12,2), discount_pct decimal(5,4)")
    per_line = df.agg(F.sum(F.round(M.net_amount(), 2)).alias("t")).first()["t"]
    raw = df.agg(M.round_money(F.sum(M.net_amount())).alias("t")).first()["t"]
    assert per_line == Decimal("18.10")
    assert raw == Decimal("18.09")
