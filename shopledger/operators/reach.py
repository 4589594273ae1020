"""How many different customers bought within any range of dates, from small stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dates import date_lit

#: Size of a sketch (log2 of its cells): about 1.6% error in 4 KB.
CELLS = 12


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """One row per day with completed orders: ``order_date`` and ``buyers``, a sketch of the customers who ordered."""
    return orders.where("status = 'COMPLETED'").groupBy("order_date").agg(F.hll_sketch_agg("customer_id", CELLS).alias("buyers"))


def distinct_buyers(sketches: DataFrame, start, end) -> int:
    """About how many different customers ordered from ``start`` to ``end``, both included."""
    chosen = sketches.where(F.col("order_date").between(date_lit(start), date_lit(end)))
    return chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("buyers"))).first()[0] or 0


def buyer_reach(sketches: DataFrame, days: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """Per month, the different buyers in the last 30, 90 and 365 days up to its end.

    Merges stored days only; the orders are not read again.
    """
    ends = sketches.select(F.last_day("order_date").alias("month_end")).distinct()
    age = F.datediff("month_end", "order_date")
    # One row per day of the business's history on one side and one per month on the other.
    near = F.broadcast(ends).join(sketches, age.between(0, max(days) - 1))
    merged = [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col("buyers")))), F.lit(0)).alias(f"buyers_{n}d") for n in days]
    return near.groupBy("month_end").agg(*merged)
