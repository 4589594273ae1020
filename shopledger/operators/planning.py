"""Figures to plan with: purchases, reminders, and what moved revenue between two years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import money as M
from shopledger.functions.dates import as_date, date_lit, days_between
from shopledger.functions.sqltext import ITEMS, NET
from shopledger.sources.schemas import DEFAULT_AS_OF
from shopledger.sources.tables import RetailTables, by_order, lines_of, with_products


def replenishment_plan(t: RetailTables, as_of=DEFAULT_AS_OF, smoothing: float = 0.25, short_weeks: int = 4, order_weeks: int = 12) -> DataFrame:
    """What to buy: active products whose stock covers less than ``short_weeks`` of forecast demand.

    The weekly forecast is smoothed exponentially, from a product's first week
    with sales to the week before ``as_of``. Written out, each week counts with
    a weight that depends on its age alone, so the forecast is a plain sum and
    needs no pass over the weeks in order.
    """
    age = F.floor((days_between("order_date", date_lit(as_of)) - 1) / 7).cast("int")
    orders = t.orders.where((F.col("order_date") < date_lit(as_of)) & F.col("status").isin("COMPLETED", "SHIPPED", "PLACED")).select(
        "order_id", age.alias("age"))
    weeks = lines_of(t, orders).join(orders, "order_id").groupBy("product_id", "age").agg(F.sum("quantity").alias("units"))
    fade = F.pow(F.lit(1 - smoothing), F.col("age"))
    # The first week starts the forecast in full; all later ones enter with the smoothing factor.
    forecast = F.sum(smoothing * fade * F.col("units")) + (1 - smoothing) * F.max_by(fade * F.col("units"), "age")
    demand = weeks.groupBy("product_id").agg(F.round(F.round(forecast.cast("decimal(38,12)"), 10), 2).cast(M.SUM_MONEY).alias("weekly_forecast"))
    short = t.products.where("is_active").join(demand, "product_id").where(
        (F.col("weekly_forecast") > 0) & (F.col("stock") < short_weeks * F.col("weekly_forecast")))
    units = (F.ceil(order_weeks * F.col("weekly_forecast")) - F.col("stock")).cast("bigint")
    return short.withColumn("order_units", units).select(
        "product_id", "stock", "weekly_forecast", "order_units",
        (F.col("order_units").cast("decimal(20,0)") * F.col("cost_price")).cast("decimal(24,2)").alias("order_cost"))


def second_purchase_curve(t: RetailTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The share of buyers who have come back by each day after their first order.

    Buyers who have not returned yet count among those at risk up to the day
    for which they have been watched, so recent buyers do not lower the curve.
    """
    days = t.orders.where((F.col("status") == "COMPLETED") & (F.col("order_date") <= date_lit(as_of))).groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("_n"))
    # One row per customer and day, so that a busy account stays small.
    along = Window.partitionBy("customer_id").orderBy("order_date")
    first = days.select("*", F.row_number().over(along).alias("_rank"), F.lead("order_date").over(along).alias("_next")).where("_rank = 1")
    back = F.when(F.col("_n") > 1, F.col("order_date")).otherwise(F.col("_next"))
    watched = first.select(days_between("order_date", F.coalesce(back, date_lit(as_of))).alias("day"), back.isNotNull().alias("_back"))
    counts = watched.groupBy("day").agg(F.count(F.lit(1)).alias("_all"), F.count_if("_back").alias("returned"))
    # From here on there is one row per day of the business's history.
    later = Window.orderBy(F.col("day").desc())
    curve = counts.withColumn("at_risk", F.sum("_all").over(later)).where("returned > 0")
    stayed_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("day"))
    return curve.select("day", "at_risk", "returned", (1 - stayed_away).alias("returned_share"))


def revenue_bridge(t: RetailTables, start=dt.date(2026, 1, 1), end=dt.date(2026, 8, 31)) -> DataFrame:
    """Per category, what changed completed revenue against the same dates a year before.

    More orders count at the earlier revenue per order, bigger baskets at the
    earlier revenue per unit, and price changes within each product sold in both
    periods; the rest comes from selling other products.
    """
    start, end = as_date(start), as_date(end)
    periods = [(start.replace(year=start.year - 1), end.replace(year=end.year - 1)), (start, end)]
    within = [F.col("order_date").between(F.lit(a), F.lit(b)) for a, b in periods]
    orders = t.orders.where((F.col("status") == "COMPLETED") & (within[0] | within[1])).select("order_id", F.when(within[1], 1).otherwise(0).alias("period"))
    lines = by_order(t, with_products(t, lines_of(t, orders).where("quantity > 0").join(orders, "order_id"), "category", how="left"))
    lines = lines.select("category", "product_id", "period", "order_id", "quantity", M.net_amount().alias("amount"))

    def by_period(name: str, value: Column) -> list[Column]:
        return [F.coalesce(F.sum(F.when(F.col("period") == p, value)), F.lit(0)).cast("double").alias(f"{name}{p}") for p in (0, 1)]

    sold = [*by_period("u", F.col("quantity")), *by_period("r", F.col("amount"))]
    prices = lines.groupBy("category", "product_id").agg(*sold).where("u0 > 0 AND u1 > 0").groupBy("category").agg(
        F.sum(F.expr("r1 - u1 * r0 / u0")).alias("price"))
    # An order's lines meet first, so that counting orders needs no set of ids.
    orders_of = lines.groupBy("category", "period", "order_id").agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    totals = orders_of.groupBy("category").agg(*by_period("o", F.lit(1)), *sold)
    parts = totals.join(prices, totals.category.eqNullSafe(prices.category), "left").select(
        totals.category, "r0", "r1", F.expr("try_divide((o1 - o0) * r0, o0)").alias("orders_effect"),
        F.expr("try_divide((u1 - try_divide(o1 * u0, o0)) * r0, u0)").alias("basket_effect"),
        F.coalesce("price", F.lit(0.0)).alias("price_effect"), F.expr("o0 > 0 AND o1 > 0").alias("_both"))
    parts = parts.withColumn("mix_effect", F.expr("r1 - r0 - orders_effect - basket_effect - price_effect"))
    effects = [F.when(F.col("_both"), F.round(name, 2)).alias(name) for name in ("orders_effect", "basket_effect", "price_effect", "mix_effect")]
    return parts.select("category", F.round("r0", 2).alias("revenue_before"), F.round("r1", 2).alias("revenue_after"), *effects)


# Reference SQL (DuckDB), for tests.
REPLENISHMENT_PLAN_SQL = f"""
WITH RECURSIVE w AS (SELECT product_id, (DATE '2026-09-04' - order_date - 1) // 7 AS age, sum(quantity) AS units
                     FROM {ITEMS} i JOIN order_headers USING (order_id)
                     WHERE order_date < DATE '2026-09-04' AND status IN ('COMPLETED', 'SHIPPED', 'PLACED') GROUP BY 1, 2),
     f AS (SELECT product_id, age, CAST(units AS DOUBLE) AS forecast FROM w QUALIFY age = max(age) OVER (PARTITION BY product_id)
           UNION ALL
           SELECT f.product_id, f.age - 1, 0.25 * coalesce(w.units, 0) + 0.75 * forecast
           FROM f LEFT JOIN w ON w.product_id = f.product_id AND w.age = f.age - 1 WHERE f.age > 0),
     d AS (SELECT product_id, CAST(round(round(forecast, 10), 2) AS DECIMAL(22,2)) AS weekly_forecast FROM f WHERE age = 0)
SELECT product_id, stock, weekly_forecast, CAST(ceil(12 * weekly_forecast) AS BIGINT) - stock AS order_units,
       CAST((CAST(ceil(12 * weekly_forecast) AS BIGINT) - stock) * cost_price AS DECIMAL(24,2)) AS order_cost
FROM products JOIN d USING (product_id) WHERE is_active AND weekly_forecast > 0 AND stock < 4 * weekly_forecast"""

SECOND_PURCHASE_CURVE_SQL = """
WITH o AS (SELECT customer_id, order_date, row_number() OVER w AS n, lead(order_date) OVER w AS next FROM order_headers
           WHERE status = 'COMPLETED' AND order_date <= DATE '2026-09-04' WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)),
     b AS (SELECT coalesce(next, DATE '2026-09-04') - order_date AS day, next IS NOT NULL AS back FROM o WHERE n = 1),
     d AS (SELECT day, sum(count(*)) OVER (ORDER BY day DESC) AS at_risk, count(*) FILTER (WHERE back) AS returned FROM b GROUP BY 1)
SELECT CAST(day AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (ORDER BY day) AS returned_share
FROM d WHERE returned > 0"""

REVENUE_BRIDGE_SQL = f"""
WITH l AS (SELECT category, i.product_id, order_id, quantity, {NET} AS amount, year(order_date) = 2026 AS late
           FROM {ITEMS} i JOIN order_headers USING (order_id) LEFT JOIN products p ON p.product_id = i.product_id
           WHERE quantity > 0 AND status = 'COMPLETED' AND year(order_date) IN (2025, 2026) AND month(order_date) <= 8),
     p AS (SELECT category, product_id, sum(quantity) FILTER (NOT late) AS u0, sum(quantity) FILTER (late) AS u1,
                  sum(amount) FILTER (NOT late) AS r0, sum(amount) FILTER (late) AS r1 FROM l GROUP BY 1, 2),
     pe AS (SELECT category, coalesce(sum(r1 - u1 * r0::DOUBLE / u0), 0) AS price FROM p GROUP BY 1),
     c AS (SELECT category, count(DISTINCT order_id) FILTER (NOT late) AS o0, count(DISTINCT order_id) FILTER (late) AS o1,
                  sum(quantity) FILTER (NOT late) AS u0, sum(quantity) FILTER (late) AS u1,
                  coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS r0, coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS r1 FROM l GROUP BY 1),
     e AS (SELECT c.*, CASE WHEN o0 > 0 AND o1 > 0 THEN price END AS price, (o1 - o0) * r0 / o0 AS ord, (u1 - o1 * u0 / o0) * r0 / u0 AS basket
           FROM c JOIN pe ON c.category IS NOT DISTINCT FROM pe.category)
SELECT category, round(r0, 2) AS revenue_before, round(r1, 2) AS revenue_after, CASE WHEN o1 > 0 THEN round(ord, 2) END AS orders_effect,
       round(basket, 2) AS basket_effect, round(price, 2) AS price_effect, round(r1 - r0 - ord - basket - price, 2) AS mix_effect
FROM e"""

REFERENCE_SQL = {"replenishment_plan": REPLENISHMENT_PLAN_SQL, "second_purchase_curve": SECOND_PURCHASE_CURVE_SQL,
                 "revenue_bridge": REVENUE_BRIDGE_SQL}
