"""Growth over time, repeat behaviour, cohorts and outsized orders (completed orders).

Per-customer sequences are reduced before any window: orders become
(customer, day) or (customer, month) counts first, so the shared guest
account's thousands of orders collapse to at most one row per calendar day
or month before a window sorts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import money as M
from shopledger.functions.dates import date_lit, days_between, month_start, months_between_months
from shopledger.functions.ordering import top_n
from shopledger.functions.sqltext import money_mean, month, pct, ratio
from shopledger.operators.sales import completed_orders
from shopledger.plans.views import monthly_growth_columns
from shopledger.sources.schemas import DEFAULT_AS_OF
from shopledger.sources.tables import RetailTables


def monthly_growth(t: RetailTables) -> DataFrame:
    """Completed revenue per month: running total, previous month, growth, 3-month average."""
    m = (completed_orders(t).groupBy(month_start("order_date").alias("month"))
         .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
              F.sum("total_amount").cast(M.SUM_MONEY).alias("revenue")))
    m = monthly_growth_columns(m, "month", "revenue", "running_total", "mom_growth_pct")
    by_month = Window.orderBy("month")
    last3 = by_month.rowsBetween(-2, Window.currentRow)
    return m.select("month", "orders", "revenue", "running_total",
                    F.lag("revenue").over(by_month).alias("prev_month_revenue"), "mom_growth_pct",
                    M.mean_money(F.sum("revenue").over(last3), F.count("revenue").over(last3))
                    .alias("revenue_3m_moving_avg"))


def yoy_growth(t: RetailTables) -> DataFrame:
    """Completed revenue per (year, month) against the same month of the latest earlier year present."""
    m = (completed_orders(t)
         .groupBy(F.year("order_date").cast("int").alias("yr"), F.month("order_date").cast("int").alias("mth"))
         .agg(F.sum("total_amount").cast(M.SUM_MONEY).alias("revenue")))
    prev = F.lag("revenue").over(Window.partitionBy("mth").orderBy("yr"))
    m = m.withColumn("same_month_last_year", prev)
    return m.withColumn("yoy_growth_pct",
                        M.pct(F.col("revenue") - F.col("same_month_last_year"), F.col("same_month_last_year"), 1))


def repeat_purchase_gaps(t: RetailTables, as_of=DEFAULT_AS_OF, min_orders: int = 5, n: int = 20) -> DataFrame:
    """Frequent buyers with average, shortest and longest gaps between completed orders.

    Orders on the same day are 0 days apart, so only the gaps between
    distinct order days need a sort: each customer's days form a window of
    at most one row per calendar day.
    """
    days = (completed_orders(t).groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("_same_day")))
    prev_day = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    days = days.withColumn("_gap", days_between(prev_day, "order_date"))
    per = (days.groupBy("customer_id")
           .agg(F.sum("_same_day").cast("bigint").alias("orders"),
                F.min("order_date").alias("_first"),
                F.max("order_date").alias("last_order_date"),
                F.max("_same_day").alias("_max_same_day"),
                F.min("_gap").alias("_min_gap"),
                F.max("_gap").alias("_max_gap"))
           .where(F.col("orders") >= min_orders))
    per = per.join(t.customers.select("customer_id", "name"), "customer_id")
    span = days_between("_first", "last_order_date")
    fastest = F.when(F.col("_max_same_day") > 1, F.lit(0)).otherwise(F.col("_min_gap"))
    per = per.select(
        "customer_id", "name", "orders",
        M.rounded_ratio(span, F.col("orders") - 1, 1, type_="double").alias("avg_days_between_orders"),
        F.coalesce(fastest, F.lit(0)).cast("int").alias("fastest_repeat_days"),
        F.coalesce(F.col("_max_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
        "last_order_date",
        days_between("last_order_date", date_lit(as_of)).alias("days_since_last_order"),
        (span.cast("double") / (F.col("orders") - 1).cast("double")).alias("_mean"))
    top = top_n(per, [F.col("_mean").asc(), F.col("customer_id").asc()], n)
    return top.select("rank_no", "customer_id", "name", "orders", "avg_days_between_orders",
                      "fastest_repeat_days", "longest_gap_days", "last_order_date", "days_since_last_order")


def first_vs_repeat(t: RetailTables) -> DataFrame:
    """Completed orders split into each customer's first order and the rest.

    One aggregate per customer gives the first order (by date, then id) and
    the totals; the repeat figures are the differences, so no order is
    ever joined back to its customer.
    """
    per = (completed_orders(t).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("_n"),
                F.sum("total_amount").alias("_rev"),
                F.min_by("total_amount", F.struct("order_date", "order_id")).alias("_first")))
    g = per.agg(F.count(F.lit(1)).alias("_customers"),
                F.sum("_first").alias("_first_rev"),
                F.sum(F.col("_n") - 1).alias("_repeat_orders"),
                F.count_if(F.col("_n") > 1).alias("_repeat_customers"),
                F.sum("_rev").alias("_all_rev"))
    first = g.select(F.lit("FIRST ORDER").alias("order_type"), F.col("_customers").alias("orders"),
                     F.col("_customers").alias("customers"), F.col("_first_rev").alias("revenue"), "_all_rev")
    repeat = g.select(F.lit("REPEAT ORDER").alias("order_type"), F.col("_repeat_orders").alias("orders"),
                      F.col("_repeat_customers").alias("customers"),
                      (F.col("_all_rev") - F.col("_first_rev")).alias("revenue"), "_all_rev")
    both = first.unionByName(repeat).where(F.col("orders") > 0)
    return both.select("order_type", F.col("orders").cast("bigint"), F.col("customers").cast("bigint"),
                       F.col("revenue").cast(M.SUM_MONEY).alias("revenue"),
                       M.mean_money("revenue", "orders").alias("avg_order_value"),
                       M.pct("revenue", "_all_rev", 1).alias("revenue_share_pct"))


def customer_months(t: RetailTables) -> DataFrame:
    """(customer, month) pairs of completed orders with revenue and the customer's first month."""
    pairs = (completed_orders(t).groupBy("customer_id", month_start("order_date").alias("month"))
             .agg(F.sum("total_amount").alias("_rev")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return pairs.withColumn("first_month", first)


def new_vs_returning(t: RetailTables) -> DataFrame:
    """Per month: active completed buyers split into new (first month) and returning."""
    cm = customer_months(t)
    is_new = F.col("month") == F.col("first_month")
    return (cm.groupBy("month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("active_customers"),
                 F.count_if(is_new).cast("bigint").alias("new_customers"),
                 F.count_if(~is_new).cast("bigint").alias("returning_customers"),
                 F.sum("_rev").cast(M.SUM_MONEY).alias("revenue")))


def cohort_retention(t: RetailTables, max_offset: int = 6) -> DataFrame:
    """Monthly cohorts by first completed order with the share active in each later month."""
    cm = customer_months(t).withColumn("month_offset", months_between_months("month", "first_month"))
    cells = (cm.where(F.col("month_offset") <= max_offset)
             .groupBy(F.col("first_month").alias("cohort_month"), "month_offset")
             .agg(F.count(F.lit(1)).cast("bigint").alias("active_customers"),
                  F.sum("_rev").cast(M.SUM_MONEY).alias("revenue")))
    # Every cohort member is active at offset 0, so that cell is the cohort size.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    cells = cells.withColumn("cohort_size", size.cast("bigint"))
    return cells.select("cohort_month", "month_offset", "cohort_size", "active_customers",
                        M.pct("active_customers", "cohort_size", 1).alias("retention_pct"), "revenue")


def biggest_order_per_customer(t: RetailTables, n: int = 10) -> DataFrame:
    """Existing buyers ranked by their largest completed order."""
    per = (completed_orders(t).groupBy("customer_id")
           .agg(F.max("total_amount").alias("biggest_order"),
                F.count(F.lit(1)).cast("bigint").alias("completed_orders")))
    per = per.join(t.customers.select("customer_id", "name", "city"), "customer_id")
    top = top_n(per, [F.col("biggest_order").desc(), F.col("customer_id").asc()], n)
    return top.select("rank_no", "customer_id", "name", "city", "biggest_order", "completed_orders")


def outsized_orders(t: RetailTables, multiple=3, n: int = 15) -> DataFrame:
    """Largest completed orders above ``multiple`` times the mean completed order value."""
    from decimal import Decimal
    done = completed_orders(t)
    stats = done.agg(F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("c")).first()
    if not stats["c"]:
        return t.spark.createDataFrame([], "rank_no int, order_id bigint, customer_name string, order_date date, "
                                           "total_amount decimal(12,2), avg_order_value decimal(22,2), "
                                           "amount_above_average decimal(22,2)")
    total, count = F.lit(stats["s"]), F.lit(int(stats["c"]))
    mult = F.lit(Decimal(str(multiple)))
    # total_amount > multiple * (sum / count), compared without dividing.
    big = done.where(F.col("total_amount") * count > mult * total)
    big = big.join(t.customers.select("customer_id", F.col("name").alias("customer_name")), "customer_id")
    top = top_n(big, [F.col("total_amount").desc(), F.col("order_id").asc()], n)
    return top.select("rank_no", "order_id", "customer_name", "order_date", "total_amount",
                      M.mean_money(total, count).alias("avg_order_value"),
                      M.mean_money(F.col("total_amount") * count - total, count).alias("amount_above_average"))


# Reference SQL (DuckDB) at the default parameters, for tests.
_DONE = "(SELECT * FROM order_headers WHERE status = 'COMPLETED')"

MONTHLY_GROWTH_SQL = f"""
WITH m AS (SELECT {month("order_date")} AS month, count(*) AS orders,
                  CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue FROM {_DONE} GROUP BY 1)
SELECT month, orders, revenue, CAST(sum(revenue) OVER (ORDER BY month) AS DECIMAL(22,2)) AS running_total,
       lag(revenue) OVER (ORDER BY month) AS prev_month_revenue,
       {pct("revenue - lag(revenue) OVER (ORDER BY month)", "lag(revenue) OVER (ORDER BY month)")} AS mom_growth_pct,
       {money_mean("sum(revenue) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)",
                   "count(*) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)")} AS revenue_3m_moving_avg
FROM m"""

YOY_GROWTH_SQL = f"""
WITH m AS (SELECT CAST(year(order_date) AS INT) AS yr, CAST(month(order_date) AS INT) AS mth,
                  CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue FROM {_DONE} GROUP BY 1, 2)
SELECT yr, mth, revenue, lag(revenue) OVER (PARTITION BY mth ORDER BY yr) AS same_month_last_year,
       {pct("revenue - lag(revenue) OVER (PARTITION BY mth ORDER BY yr)", "lag(revenue) OVER (PARTITION BY mth ORDER BY yr)")}
         AS yoy_growth_pct
FROM m"""

REPEAT_PURCHASE_GAPS_SQL = f"""
WITH g AS (SELECT o.customer_id, c.name, o.order_date,
                  o.order_date - lag(o.order_date) OVER (PARTITION BY o.customer_id ORDER BY o.order_date, o.order_id)
                    AS gap
           FROM {_DONE} o JOIN customers c ON c.customer_id = o.customer_id),
     a AS (SELECT customer_id, name, count(*) AS orders, sum(gap) AS gaps, min(gap) AS fastest, max(gap) AS longest,
                  max(order_date) AS last_order_date FROM g GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT CAST(row_number() OVER (ORDER BY CAST(gaps AS DOUBLE) / (orders - 1), customer_id) AS INT) AS rank_no,
       customer_id, name, orders, {ratio("gaps", "orders - 1", 1)} AS avg_days_between_orders,
       CAST(fastest AS INT) AS fastest_repeat_days, CAST(longest AS INT) AS longest_gap_days, last_order_date,
       CAST(DATE '2026-09-04' - last_order_date AS INT) AS days_since_last_order
FROM a ORDER BY rank_no LIMIT 20"""

FIRST_VS_REPEAT_SQL = f"""
WITH r AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
                          THEN 'FIRST ORDER' ELSE 'REPEAT ORDER' END AS order_type FROM {_DONE})
SELECT order_type, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, {money_mean("sum(total_amount)", "count(*)")} AS avg_order_value,
       {pct("sum(total_amount)", "sum(sum(total_amount)) OVER ()")} AS revenue_share_pct
FROM r GROUP BY order_type"""

_CUSTOMER_MONTHS = f"""(SELECT customer_id, {month("order_date")} AS month, sum(total_amount) AS rev,
       min({month("order_date")}) OVER (PARTITION BY customer_id) AS first_month
  FROM {_DONE} GROUP BY customer_id, {month("order_date")})"""

NEW_VS_RETURNING_SQL = f"""
SELECT month, count(*) AS active_customers, count(*) FILTER (WHERE month = first_month) AS new_customers,
       count(*) FILTER (WHERE month > first_month) AS returning_customers,
       CAST(sum(rev) AS DECIMAL(22,2)) AS revenue
FROM {_CUSTOMER_MONTHS} GROUP BY month"""

COHORT_RETENTION_SQL = f"""
WITH cm AS (SELECT *, CAST((year(month) - year(first_month)) * 12 + month(month) - month(first_month) AS INT)
                       AS month_offset FROM {_CUSTOMER_MONTHS}),
     size AS (SELECT first_month, count(*) AS cohort_size FROM cm WHERE month_offset = 0 GROUP BY 1)
SELECT cm.first_month AS cohort_month, month_offset, any_value(cohort_size) AS cohort_size,
       count(*) AS active_customers, {pct("count(*)", "any_value(cohort_size)")} AS retention_pct,
       CAST(sum(rev) AS DECIMAL(22,2)) AS revenue
FROM cm JOIN size ON size.first_month = cm.first_month WHERE month_offset <= 6 GROUP BY 1, 2"""

BIGGEST_ORDER_PER_CUSTOMER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY biggest_order DESC, c.customer_id) AS INT) AS rank_no, c.customer_id, c.name,
       c.city, biggest_order, completed_orders
FROM (SELECT customer_id, max(total_amount) AS biggest_order, count(*) AS completed_orders FROM {_DONE} GROUP BY 1) x
JOIN customers c ON c.customer_id = x.customer_id ORDER BY rank_no LIMIT 10"""

OUTSIZED_ORDERS_SQL = f"""
WITH s AS (SELECT sum(total_amount) AS total, count(*) AS n FROM {_DONE})
SELECT CAST(row_number() OVER (ORDER BY o.total_amount DESC, o.order_id) AS INT) AS rank_no, o.order_id,
       c.name AS customer_name, o.order_date, o.total_amount, {money_mean("s.total", "s.n")} AS avg_order_value,
       {money_mean("o.total_amount * s.n - s.total", "s.n")} AS amount_above_average
FROM {_DONE} o JOIN customers c ON c.customer_id = o.customer_id CROSS JOIN s
WHERE o.total_amount * s.n > 3 * s.total ORDER BY rank_no LIMIT 15"""

REFERENCE_SQL = {
    "monthly_growth": MONTHLY_GROWTH_SQL, "yoy_growth": YOY_GROWTH_SQL,
    "repeat_purchase_gaps": REPEAT_PURCHASE_GAPS_SQL, "first_vs_repeat": FIRST_VS_REPEAT_SQL,
    "new_vs_returning": NEW_VS_RETURNING_SQL, "cohort_retention": COHORT_RETENTION_SQL,
    "biggest_order_per_customer": BIGGEST_ORDER_PER_CUSTOMER_SQL, "outsized_orders": OUTSIZED_ORDERS_SQL,
}
