"""The thirteen business reports, each a small query over the views.

Shares of a total are taken over an already aggregated result (months,
categories, channels, buyer types), which is small by construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import money as M
from shopledger.functions.dates import as_date, date_lit
from shopledger.functions.ordering import global_row_number, top_n
from shopledger.functions.sqltext import money_mean, pct, ratio
from shopledger.plans.views import (V_CUSTOMER_VALUE_SQL, V_MONTHLY_REVENUE_SQL, V_ORDER_LINES_SQL,
                                    V_ORDER_SUMMARY_SQL, V_PAYMENT_RECONCILIATION_SQL, V_PRODUCT_PERFORMANCE_SQL,
                                    Views)
from shopledger.sources.schemas import DEFAULT_AS_OF
from shopledger.sources.tables import tables_of

REPORT_NAMES = [
    "r01_executive_kpis", "r02_monthly_trend", "r03_category_scorecard", "r04_top_products",
    "r05_underperforming_stock", "r06_customer_segments", "r07_top_customers",
    "r08_city_performance", "r09_channel_performance", "r10_payment_reconciliation",
    "r11_loss_analysis", "r12_recent_90_days", "r13_reorder_alert",
]


def _share_of_total(df: DataFrame, value: str, out: str, places: int = 1) -> DataFrame:
    """Add 100 * value / sum(value) over all rows of a small aggregate."""
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(out, M.pct(F.col(value), total, places))


def r01_executive_kpis(v: Views) -> DataFrame:
    s = v.order_summary
    status = F.col("status")
    done = status == "COMPLETED"
    kpis = s.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("customer_id").alias("buying_customers"),
        F.count_if(done).alias("completed_orders"),
        F.sum(F.when(done, F.col("total_amount"))).alias("_revenue"),
        F.sum(F.when(done, F.col("gross_profit"))).alias("_profit"),
        F.count_if(status == "CANCELLED").alias("_cancelled"),
        F.count_if(status == "RETURNED").alias("_returned"),
        F.sum("net_collected").alias("_net"),
    )
    return kpis.select(
        F.col("total_orders").cast("bigint"),
        F.col("buying_customers").cast("bigint"),
        F.col("completed_orders").cast("bigint"),
        F.col("_revenue").cast(M.SUM_MONEY).alias("revenue"),
        F.col("_profit").cast(M.DIFF_MONEY).alias("gross_profit"),
        M.pct("_profit", "_revenue", 1).alias("gross_margin_pct"),
        M.mean_money("_revenue", "completed_orders").alias("avg_order_value"),
        M.pct("_cancelled", "total_orders", 2).alias("cancellation_rate_pct"),
        M.pct("_returned", "total_orders", 2).alias("return_rate_pct"),
        F.col("_net").cast(M.DIFF_MONEY).alias("net_cash_collected"),
    )


def r02_monthly_trend(v: Views) -> DataFrame:
    return v.monthly_revenue.orderBy("order_month")


def r03_category_scorecard(v: Views) -> DataFrame:
    per_cat = (v.product_performance.groupBy("category")
               .agg(F.count(F.lit(1)).cast("bigint").alias("products"),
                    F.count_if(F.col("units_sold") > 0).cast("bigint").alias("products_with_sales"),
                    F.sum("units_sold").cast("bigint").alias("units_sold"),
                    F.sum("revenue").cast(M.SUM_MONEY).alias("revenue"),
                    F.sum("gross_profit").cast(M.SUM_MONEY).alias("gross_profit")))
    per_cat = per_cat.withColumn("gross_margin_pct", M.pct("gross_profit", "revenue", 1))
    return _share_of_total(per_cat, "revenue", "revenue_share_pct")


def r04_top_products(v: Views, n: int = 15) -> DataFrame:
    sold = v.product_performance.where(F.col("units_sold") > 0)
    top = top_n(sold, [F.col("revenue").desc(), F.col("product_id").asc()], n)
    return top.select("rank_no", "product_id", "product_name", "category", "units_sold", "orders",
                      "distinct_buyers", "revenue", "gross_profit", "gross_margin_pct",
                      "avg_discount_pct", "last_sold_on")


def r05_underperforming_stock(v: Views, as_of=DEFAULT_AS_OF, max_units: int = 25,
                              stale_days: int = 180) -> DataFrame:
    stale_before = as_date(as_of) - dt.timedelta(days=stale_days)
    p = v.product_performance.where(F.col("units_sold") < max_units)
    flag = (F.when(F.col("units_sold") == 0, "NEVER SOLD")
            .when(F.col("last_sold_on") < F.lit(stale_before), "STALE - no sale in 6 months")
            .otherwise("LOW VELOCITY"))
    return p.select("product_id", "product_name", "category", "price", "stock", "is_active",
                    "units_sold", "revenue", "last_sold_on",
                    M.round_money(M.cost_amount("stock", "cost_price")).alias("capital_tied_up"),
                    flag.alias("flag"))


def r06_customer_segments(v: Views) -> DataFrame:
    seg = (v.customer_value.groupBy("buyer_type")
           .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                F.sum("completed_orders").cast("bigint").alias("orders"),
                F.sum("lifetime_revenue").cast(M.SUM_MONEY).alias("revenue"),
                F.sum("days_since_last_order").alias("_days"),
                F.count("days_since_last_order").alias("_with_days")))
    everyone = Window.partitionBy()
    seg = seg.withColumns({
        "pct_of_customers": M.pct(F.col("customers"), F.sum("customers").over(everyone), 1),
        "revenue_share_pct": M.pct(F.col("revenue"), F.sum("revenue").over(everyone), 1),
        "avg_lifetime_value": M.mean_money("revenue", "customers"),
        "avg_days_since_last_order": M.rounded_ratio("_days", "_with_days", 0, type_="double"),
    })
    return seg.select("buyer_type", "customers", "pct_of_customers", "orders", "revenue",
                      "revenue_share_pct", "avg_lifetime_value", "avg_days_since_last_order")


def r07_top_customers(v: Views, n: int = 20) -> DataFrame:
    buyers = v.customer_value.where(F.col("completed_orders") > 0)
    top = top_n(buyers, [F.col("lifetime_revenue").desc(), F.col("customer_id").asc()], n)
    return top.select("rank_no", "customer_id", "name", "city", "state", "signup_date",
                      "completed_orders", "lifetime_revenue", "avg_order_value", "first_order_date",
                      "last_order_date", "days_since_last_order", "buyer_type")


def r08_city_performance(v: Views) -> DataFrame:
    cities = (v.customer_value.groupBy("state", "city")
              .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                   F.sum("completed_orders").cast("bigint").alias("orders"),
                   F.sum("lifetime_revenue").cast(M.SUM_MONEY).alias("revenue"))
              .where(F.col("orders") > 0))
    return cities.withColumns({
        "avg_order_value": M.mean_money("revenue", "orders"),
        "revenue_per_customer": M.mean_money("revenue", "customers"),
    })


def r09_channel_performance(v: Views) -> DataFrame:
    ch = (v.order_summary.where(F.col("status") == "COMPLETED").groupBy("channel")
          .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
               F.countDistinct("customer_id").cast("bigint").alias("customers"),
               F.sum("total_amount").cast(M.SUM_MONEY).alias("revenue"),
               F.sum("gross_profit").cast(M.DIFF_MONEY).alias("gross_profit")))
    ch = ch.withColumns({
        "avg_order_value": M.mean_money("revenue", "orders"),
        "gross_margin_pct": M.pct("gross_profit", "revenue", 1),
    })
    ch = _share_of_total(ch, "revenue", "revenue_share_pct")
    return ch.select("channel", "orders", "customers", "revenue", "avg_order_value", "gross_profit",
                     "gross_margin_pct", "revenue_share_pct")


def r10_payment_reconciliation(v: Views) -> DataFrame:
    return v.payment_reconciliation.orderBy("order_month")


def r11_loss_analysis(v: Views) -> DataFrame:
    # An order has one status, so after summing lines per (category, order) the
    # distinct order counts are plain conditional counts (no expand of the rows).
    per_order = (v.lines_by_order.groupBy("category", "order_id", "order_status")
                 .agg(F.sum("line_revenue").alias("_rev")))
    st = F.col("order_status")
    cancelled, returned = st == "CANCELLED", st == "RETURNED"
    lost = st.isin("CANCELLED", "RETURNED")
    per_cat = (per_order.groupBy("category")
               .agg(F.count_if(cancelled).cast("bigint").alias("cancelled_orders"),
                    F.count_if(returned).cast("bigint").alias("returned_orders"),
                    F.sum(F.when(cancelled, F.col("_rev"))).cast(M.SUM_MONEY).alias("cancelled_value"),
                    F.sum(F.when(returned, F.col("_rev"))).cast(M.SUM_MONEY).alias("returned_value"),
                    F.sum(F.when(lost, F.col("_rev"))).cast(M.SUM_MONEY).alias("total_lost_value"),
                    F.sum("_rev").alias("_all")))
    return per_cat.withColumn("loss_rate_pct", M.pct("total_lost_value", "_all", 1)).drop("_all")


def r12_recent_90_days(v: Views, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    start = as_date(as_of) - dt.timedelta(days=days)
    live = v.t.orders.where((F.col("order_date") >= F.lit(start)) & F.col("status").isin("COMPLETED", "SHIPPED", "PLACED"))
    agg = Views(tables_of(v.t, live), as_of).order_summary.agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                   F.countDistinct("customer_id").cast("bigint").alias("active_customers"),
                   F.sum("total_amount").cast(M.SUM_MONEY).alias("revenue"),
                   F.sum("gross_profit").cast(M.DIFF_MONEY).alias("gross_profit"))
    return agg.select(F.lit(start).alias("window_start"), date_lit(as_of).alias("window_end"),
                      "orders", "active_customers", "revenue",
                      M.mean_money("revenue", "orders").alias("avg_order_value"), "gross_profit")


def reorder_cover(v: Views, as_of=DEFAULT_AS_OF, days: int = 90, weeks: int = 13) -> DataFrame:
    """Active products with completed units sold since ``as_of - days``."""
    start = as_date(as_of) - dt.timedelta(days=days)
    recent = (v.order_lines.where((F.col("order_status") == "COMPLETED") & (F.col("order_date") >= F.lit(start)))
              .groupBy("product_id").agg(F.sum("quantity").alias("_units")))
    active = v.t.products.where(F.col("is_active"))
    return (active.join(recent, "product_id", "left")
            .withColumn("units_last_90d", F.coalesce(F.col("_units"), F.lit(0)).cast("bigint"))
            .drop("_units"))


def r13_reorder_alert(v: Views, as_of=DEFAULT_AS_OF, days: int = 90, weeks: int = 13) -> DataFrame:
    p = reorder_cover(v, as_of, days, weeks)
    units = F.col("units_last_90d")
    stock_weeks = F.col("stock").cast("bigint") * weeks
    action = (F.when(units == 0, "NO RECENT DEMAND")
              .when(F.col("stock") == 0, "STOCKOUT - reorder now")
              .when(stock_weeks < units * 4, "REORDER")
              .when(stock_weeks < units * 12, "MONITOR")
              .otherwise("SUFFICIENT"))
    # Weeks of cover as a double only orders rows; thresholds compare integers.
    cover_key = F.when(units == 0, F.lit(9999.0)).otherwise(stock_weeks.cast("double") / units.cast("double"))
    p = p.withColumns({
        "units_per_week": M.rounded_ratio(units, F.lit(weeks), 2, type_="double"),
        "weeks_of_cover": M.rounded_ratio(stock_weeks, units, 1, type_="double"),
        "action": action,
        "_cover": cover_key,
    })
    numbered = global_row_number(p, [F.col("_cover").asc(), F.col("product_name").asc(),
                                     F.col("product_id").asc()], "sort_no")
    return numbered.select(F.col("sort_no").cast("bigint"), "product_id", "product_name", "category", "stock",
                           "units_last_90d", "units_per_week", "weeks_of_cover", "action")


def build_report(v: Views, name: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One report by name, with the as-of date where it uses one."""
    fn = globals()[name]
    if name in ("r05_underperforming_stock", "r12_recent_90_days", "r13_reorder_alert"):
        return fn(v, as_of=as_of)
    return fn(v)


# Reference SQL (DuckDB) for the reports at the default parameters, for tests.
R01_EXECUTIVE_KPIS_SQL = f"""
SELECT count(*) AS total_orders, count(DISTINCT customer_id) AS buying_customers,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed_orders,
       CAST(sum(total_amount) FILTER (WHERE status = 'COMPLETED') AS DECIMAL(22,2)) AS revenue,
       CAST(sum(gross_profit) FILTER (WHERE status = 'COMPLETED') AS DECIMAL(23,2)) AS gross_profit,
       {pct("sum(gross_profit) FILTER (WHERE status = 'COMPLETED')", "sum(total_amount) FILTER (WHERE status = 'COMPLETED')")}
         AS gross_margin_pct,
       {money_mean("sum(total_amount) FILTER (WHERE status = 'COMPLETED')", "count(*) FILTER (WHERE status = 'COMPLETED')")}
         AS avg_order_value,
       {pct("count(*) FILTER (WHERE status = 'CANCELLED')", "count(*)", 2)} AS cancellation_rate_pct,
       {pct("count(*) FILTER (WHERE status = 'RETURNED')", "count(*)", 2)} AS return_rate_pct,
       CAST(sum(net_collected) AS DECIMAL(23,2)) AS net_cash_collected
FROM ({V_ORDER_SUMMARY_SQL})"""

R02_MONTHLY_TREND_SQL = f"SELECT * FROM ({V_MONTHLY_REVENUE_SQL}) ORDER BY order_month"

R03_CATEGORY_SCORECARD_SQL = f"""
SELECT category, count(*) AS products, count(*) FILTER (WHERE units_sold > 0) AS products_with_sales,
       CAST(sum(units_sold) AS BIGINT) AS units_sold, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(gross_profit) AS DECIMAL(22,2)) AS gross_profit, {pct("sum(gross_profit)", "sum(revenue)")} AS gross_margin_pct,
       {pct("sum(revenue)", "sum(sum(revenue)) OVER ()")} AS revenue_share_pct
FROM ({V_PRODUCT_PERFORMANCE_SQL}) GROUP BY category"""

R04_TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INT) AS rank_no, product_id, product_name,
       category, units_sold, orders, distinct_buyers, revenue, gross_profit, gross_margin_pct, avg_discount_pct,
       last_sold_on
FROM ({V_PRODUCT_PERFORMANCE_SQL}) WHERE units_sold > 0 ORDER BY rank_no LIMIT 15"""

R05_UNDERPERFORMING_STOCK_SQL = f"""
SELECT product_id, product_name, category, price, stock, is_active, units_sold, revenue, last_sold_on,
       CAST(round(stock * cost_price, 2) AS DECIMAL(22,2)) AS capital_tied_up,
       CASE WHEN units_sold = 0 THEN 'NEVER SOLD'
            WHEN last_sold_on < DATE '2026-09-04' - INTERVAL 180 DAY THEN 'STALE - no sale in 6 months'
            ELSE 'LOW VELOCITY' END AS flag
FROM ({V_PRODUCT_PERFORMANCE_SQL}) WHERE units_sold < 25"""

R06_CUSTOMER_SEGMENTS_SQL = f"""
SELECT buyer_type, count(*) AS customers, {pct("count(*)", "sum(count(*)) OVER ()")} AS pct_of_customers,
       CAST(sum(completed_orders) AS BIGINT) AS orders, CAST(sum(lifetime_revenue) AS DECIMAL(22,2)) AS revenue,
       {pct("sum(lifetime_revenue)", "sum(sum(lifetime_revenue)) OVER ()")} AS revenue_share_pct,
       {money_mean("sum(lifetime_revenue)", "count(*)")} AS avg_lifetime_value,
       {ratio("sum(days_since_last_order)", "count(days_since_last_order)", 0)} AS avg_days_since_last_order
FROM ({V_CUSTOMER_VALUE_SQL}) GROUP BY buyer_type"""

R07_TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lifetime_revenue DESC, customer_id) AS INT) AS rank_no, customer_id, name,
       city, state, signup_date, completed_orders, lifetime_revenue, avg_order_value, first_order_date,
       last_order_date, days_since_last_order, buyer_type
FROM ({V_CUSTOMER_VALUE_SQL}) WHERE completed_orders > 0 ORDER BY rank_no LIMIT 20"""

R08_CITY_PERFORMANCE_SQL = f"""
SELECT state, city, count(*) AS customers, CAST(sum(completed_orders) AS BIGINT) AS orders,
       CAST(sum(lifetime_revenue) AS DECIMAL(22,2)) AS revenue,
       {money_mean("sum(lifetime_revenue)", "sum(completed_orders)")} AS avg_order_value,
       {money_mean("sum(lifetime_revenue)", "count(*)")} AS revenue_per_customer
FROM ({V_CUSTOMER_VALUE_SQL}) GROUP BY state, city HAVING sum(completed_orders) > 0"""

R09_CHANNEL_PERFORMANCE_SQL = f"""
SELECT channel, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, {money_mean("sum(total_amount)", "count(*)")} AS avg_order_value,
       CAST(sum(gross_profit) AS DECIMAL(23,2)) AS gross_profit, {pct("sum(gross_profit)", "sum(total_amount)")} AS gross_margin_pct,
       {pct("sum(total_amount)", "sum(sum(total_amount)) OVER ()")} AS revenue_share_pct
FROM ({V_ORDER_SUMMARY_SQL}) WHERE status = 'COMPLETED' GROUP BY channel"""

R10_PAYMENT_RECONCILIATION_SQL = f"SELECT * FROM ({V_PAYMENT_RECONCILIATION_SQL}) ORDER BY order_month"

R11_LOSS_ANALYSIS_SQL = f"""
SELECT category, count(DISTINCT order_id) FILTER (WHERE order_status = 'CANCELLED') AS cancelled_orders,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'RETURNED') AS returned_orders,
       CAST(sum(line_revenue) FILTER (WHERE order_status = 'CANCELLED') AS DECIMAL(22,2)) AS cancelled_value,
       CAST(sum(line_revenue) FILTER (WHERE order_status = 'RETURNED') AS DECIMAL(22,2)) AS returned_value,
       CAST(sum(line_revenue) FILTER (WHERE order_status IN ('CANCELLED', 'RETURNED')) AS DECIMAL(22,2)) AS total_lost_value,
       {pct("sum(line_revenue) FILTER (WHERE order_status IN ('CANCELLED', 'RETURNED'))", "sum(line_revenue)")}
         AS loss_rate_pct
FROM ({V_ORDER_LINES_SQL}) GROUP BY category"""

R12_RECENT_90_DAYS_SQL = f"""
SELECT DATE '2026-06-06' AS window_start, DATE '2026-09-04' AS window_end, count(*) AS orders,
       count(DISTINCT customer_id) AS active_customers, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       {money_mean("sum(total_amount)", "count(*)")} AS avg_order_value,
       CAST(sum(gross_profit) AS DECIMAL(23,2)) AS gross_profit
FROM ({V_ORDER_SUMMARY_SQL})
WHERE order_date >= DATE '2026-06-06' AND status IN ('COMPLETED', 'SHIPPED', 'PLACED')"""

R13_REORDER_ALERT_SQL = f"""
WITH u AS (SELECT product_id, sum(quantity) AS units FROM ({V_ORDER_LINES_SQL})
           WHERE order_status = 'COMPLETED' AND order_date >= DATE '2026-06-06' GROUP BY 1),
     a AS (SELECT p.product_id, p.product_name, p.category, p.stock, CAST(coalesce(u.units, 0) AS BIGINT) AS units
           FROM products p LEFT JOIN u ON u.product_id = p.product_id WHERE p.is_active)
SELECT row_number() OVER (ORDER BY CASE WHEN units = 0 THEN 9999.0 ELSE CAST(stock * 13 AS DOUBLE) / units END,
                                   product_name, product_id) AS sort_no,
       product_id, product_name, category, stock, units AS units_last_90d, {ratio("units", "13", 2)} AS units_per_week,
       {ratio("stock * 13", "units", 1)} AS weeks_of_cover,
       CASE WHEN units = 0 THEN 'NO RECENT DEMAND' WHEN stock = 0 THEN 'STOCKOUT - reorder now'
            WHEN stock * 13 < 4 * units THEN 'REORDER' WHEN stock * 13 < 12 * units THEN 'MONITOR'
            ELSE 'SUFFICIENT' END AS action
FROM a"""

REFERENCE_SQL = {
    "r01_executive_kpis": R01_EXECUTIVE_KPIS_SQL, "r02_monthly_trend": R02_MONTHLY_TREND_SQL,
    "r03_category_scorecard": R03_CATEGORY_SCORECARD_SQL, "r04_top_products": R04_TOP_PRODUCTS_SQL,
    "r05_underperforming_stock": R05_UNDERPERFORMING_STOCK_SQL, "r06_customer_segments": R06_CUSTOMER_SEGMENTS_SQL,
    "r07_top_customers": R07_TOP_CUSTOMERS_SQL, "r08_city_performance": R08_CITY_PERFORMANCE_SQL,
    "r09_channel_performance": R09_CHANNEL_PERFORMANCE_SQL,
    "r10_payment_reconciliation": R10_PAYMENT_RECONCILIATION_SQL, "r11_loss_analysis": R11_LOSS_ANALYSIS_SQL,
    "r12_recent_90_days": R12_RECENT_90_DAYS_SQL, "r13_reorder_alert": R13_REORDER_ALERT_SQL,
}
