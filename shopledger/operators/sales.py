"""Revenue, product, customer, channel, payment and basket aggregates.

Revenue here is of orders with status exactly COMPLETED. Two definitions
coexist on purpose: order revenue sums the stored ``total_amount``; line
revenue sums unrounded ``quantity * unit_price * (1 - discount_pct)`` and
rounds once at the end. Every grouping is a map-side-combined aggregate, so
a hot key (a popular product, the shared guest account) only adds partial
rows, never a giant task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.functions import money as M
from shopledger.functions.dates import days_between, month_start
from shopledger.functions.ordering import top_n
from shopledger.functions.sqltext import ITEMS, NET, PAYS, money_mean, pct, ratio, rnd
from shopledger.sources.tables import RetailTables, by_order, lines_of, with_products

COMPLETED = "COMPLETED"


def completed_orders(t: RetailTables) -> DataFrame:
    return t.orders.where(F.col("status") == COMPLETED)


def completed_lines(t: RetailTables, product_cols=("product_name", "category", "cost_price")) -> DataFrame:
    """Distinct lines of completed orders whose product exists, with order date and product columns."""
    orders = completed_orders(t).select("order_id", "order_date", "customer_id")
    return with_products(t, t.items.join(orders, "order_id", "inner"), *product_cols)


def headline_kpis(t: RetailTables) -> DataFrame:
    """One row: all-order counts and dates, completed revenue, sizes and average."""
    done = F.col("status") == COMPLETED
    amount = F.when(done, F.col("total_amount"))
    k = t.orders.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.count_if(done).cast("bigint").alias("completed_orders"),
        F.countDistinct("customer_id").cast("bigint").alias("buying_customers"),
        F.sum(amount).cast(M.SUM_MONEY).alias("revenue"),
        F.min(amount).alias("smallest_order"),
        F.max(amount).alias("largest_order"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return k.select("total_orders", "completed_orders", "buying_customers", "revenue",
                    M.mean_money("revenue", "completed_orders").alias("avg_order_value"),
                    "smallest_order", "largest_order", "first_order_date", "last_order_date")


def revenue_by_month(t: RetailTables) -> DataFrame:
    """Completed orders, buyers, revenue and average order per calendar year and month."""
    m = (completed_orders(t)
         .groupBy(F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month"))
         .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
              F.countDistinct("customer_id").cast("bigint").alias("customers"),
              F.sum("total_amount").cast(M.SUM_MONEY).alias("revenue")))
    return m.withColumn("avg_order_value", M.mean_money("revenue", "orders"))


def category_performance(t: RetailTables) -> DataFrame:
    """Completed lines per category: orders, units, revenue, cost, profit and margin."""
    net, cost = M.net_amount(), M.cost_amount()
    # An order's lines meet first, so that counting orders needs no set of ids.
    per_order = (by_order(t, completed_lines(t, ("category", "cost_price"))).groupBy("category", "order_id")
                 .agg(F.sum("quantity").alias("_units"), F.sum(net).alias("_rev"), F.sum(cost).alias("_cost")))
    c = (per_order.groupBy("category")
         .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
              F.sum("_units").cast("bigint").alias("units_sold"),
              F.sum("_rev").alias("_rev"), F.sum("_cost").alias("_cost")))
    profit = F.col("_rev") - F.col("_cost")
    return c.select("category", "orders", "units_sold",
                    M.round_money("_rev").alias("revenue"),
                    M.round_money("_cost").alias("cost_of_goods"),
                    M.round_money(profit).alias("gross_profit"),
                    M.pct(profit, F.col("_rev"), 1).alias("gross_margin_pct"))


def category_revenue(t: RetailTables) -> DataFrame:
    """Unrounded completed line revenue per category."""
    return (completed_lines(t, ("category",)).groupBy("category")
            .agg(F.sum(M.net_amount()).cast("decimal(38,6)").alias("revenue")))


def product_revenue(t: RetailTables, *columns: str) -> DataFrame:
    """Completed lines grouped by product ``columns``: units and unrounded revenue.

    Lines are summed by product before they meet the catalogue, so that only sums are shuffled.
    """
    sold = (t.items.join(completed_orders(t).select("order_id"), "order_id").groupBy("product_id")
            .agg(F.sum("quantity").alias("_units"), F.sum(M.net_amount()).alias("_net")))
    return (sold.join(t.products.select("product_id", *columns), "product_id").groupBy(*columns)
            .agg(F.sum("_units").cast("bigint").alias("units_sold"), F.sum("_net").alias("_rev")))


def product_name_sales(t: RetailTables) -> DataFrame:
    """Completed lines grouped by (product_name, category): units, orders, unrounded revenue and discounts."""
    # An order's lines meet first, so that counting orders needs no set of ids.
    per_order = (by_order(t, completed_lines(t, ("product_name", "category")))
                 .groupBy("product_name", "category", "order_id")
                 .agg(F.sum("quantity").alias("_units"), F.sum(M.net_amount()).alias("_rev"),
                      F.sum("discount_pct").alias("_disc"), F.count(F.lit(1)).alias("_lines")))
    return (per_order.groupBy("product_name", "category")
            .agg(F.sum("_units").cast("bigint").alias("units_sold"),
                 F.count(F.lit(1)).cast("bigint").alias("orders"),
                 *[F.sum(c).alias(c) for c in ("_rev", "_disc", "_lines")]))


def top_products(t: RetailTables, n: int = 10) -> DataFrame:
    """Top product names by completed line revenue."""
    g = product_name_sales(t)
    top = top_n(g, [F.col("_rev").desc(), F.col("product_name").asc(), F.col("category").asc()], n)
    return top.select("rank_no", "product_name", "category", "units_sold", "orders",
                      M.round_money("_rev").alias("revenue"),
                      M.pct("_disc", "_lines", 1).alias("avg_discount_pct"))


def slow_movers(t: RetailTables, max_units: int = 30) -> DataFrame:
    """Products (by name, category and stock) with completed sales below ``max_units``."""
    g = product_revenue(t, "product_name", "category", "stock")
    return g.where(F.col("units_sold") < max_units).select(
        "product_name", "category", "stock", "units_sold", M.round_money("_rev").alias("revenue"))


def customer_completed_totals(t: RetailTables) -> DataFrame:
    """Per customer id with a completed order: count, revenue, first and last order date."""
    return (completed_orders(t).groupBy("customer_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.sum("total_amount").cast(M.SUM_MONEY).alias("revenue"),
                 F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order")))


def top_customers(t: RetailTables, n: int = 15) -> DataFrame:
    """Existing customers with the highest completed lifetime revenue."""
    per = customer_completed_totals(t).join(t.customers.select("customer_id", "name", "city"), "customer_id")
    top = top_n(per, [F.col("revenue").desc(), F.col("customer_id").asc()], n)
    return top.select("rank_no", "customer_id", "name", "city", "orders",
                      F.col("revenue").alias("lifetime_revenue"),
                      M.mean_money("revenue", "orders").alias("avg_order_value"),
                      "first_order", "last_order",
                      days_between("first_order", "last_order").alias("active_span_days"))


def geography_revenue(t: RetailTables, min_orders: int = 10) -> DataFrame:
    """Completed revenue per (state, city) of buyers, for places with enough orders."""
    per = customer_completed_totals(t).join(t.customers.select("customer_id", "state", "city"), "customer_id")
    g = (per.groupBy("state", "city")
         .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
              F.sum("orders").cast("bigint").alias("orders"),
              F.sum("revenue").cast(M.SUM_MONEY).alias("revenue"))
         .where(F.col("orders") >= min_orders))
    return g.withColumns({"avg_order_value": M.mean_money("revenue", "orders"),
                          "revenue_per_customer": M.mean_money("revenue", "customers")})


def channel_mix(t: RetailTables) -> DataFrame:
    """Completed orders and revenue per channel with each channel's revenue share."""
    c = (completed_orders(t).groupBy("channel")
         .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
              F.sum("total_amount").cast(M.SUM_MONEY).alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy())
    return c.withColumns({"avg_order_value": M.mean_money("revenue", "orders"),
                          "revenue_share_pct": M.pct(F.col("revenue"), total, 1)})


def status_breakdown(t: RetailTables) -> DataFrame:
    """All orders per stored status: count, share, value and average value."""
    s = (t.orders.groupBy("status")
         .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
              F.sum("total_amount").cast(M.SUM_MONEY).alias("order_value")))
    total = F.sum("orders").over(Window.partitionBy())
    return s.select("status", "orders", M.pct(F.col("orders"), total, 2).alias("pct_of_orders"),
                    "order_value", M.mean_money("order_value", "orders").alias("avg_order_value"))


def payment_health(t: RetailTables) -> DataFrame:
    """Distinct payment rows per method: counts by outcome, failure rate and amounts."""
    st = F.col("payment_status")
    h = (t.payments.groupBy("method")
         .agg(F.count(F.lit(1)).cast("bigint").alias("attempts"),
              F.count_if(st == "PAID").cast("bigint").alias("paid"),
              F.count_if(st == "FAILED").cast("bigint").alias("failed"),
              F.count_if(st == "PENDING").cast("bigint").alias("pending"),
              F.count_if(st == "REFUNDED").cast("bigint").alias("refunded"),
              F.sum(F.when(st == "PAID", F.col("amount"))).cast(M.SUM_MONEY).alias("collected"),
              F.sum(F.when(st == "REFUNDED", F.col("amount"))).cast(M.SUM_MONEY).alias("refunded_value")))
    return h.select("method", "attempts", "paid", "failed", "pending", "refunded",
                    M.pct("failed", "attempts", 2).alias("failure_rate_pct"), "collected", "refunded_value")


def basket_size_distribution(t: RetailTables) -> DataFrame:
    """Completed orders grouped by their number of distinct lines."""
    per_order = (t.items.groupBy("order_id")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("lines_in_order"),
                      F.sum("quantity").alias("_units")))
    orders = completed_orders(t).select("order_id", "total_amount")
    b = (per_order.join(orders, "order_id").groupBy("lines_in_order")
         .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
              F.sum("_units").alias("_units"),
              F.sum("total_amount").cast(M.SUM_MONEY).alias("revenue")))
    return b.select("lines_in_order", "orders",
                    M.rounded_ratio("_units", "orders", 2, type_="double").alias("avg_units"),
                    M.mean_money("revenue", "orders").alias("avg_order_value"), "revenue")


def discount_band(c="discount_pct"):
    d = F.col(c)
    return (F.when(d == 0, "0% (full price)").when(d <= 0.05, "1-5%").when(d <= 0.10, "6-10%")
            .when(d <= 0.15, "11-15%").otherwise("16%+"))


def discount_bands(t: RetailTables) -> DataFrame:
    """Completed lines per discount band: lines, units, revenue, discount given and margin."""
    g = (completed_lines(t, ("cost_price",)).groupBy(discount_band().alias("discount_band"))
         .agg(F.count(F.lit(1)).cast("bigint").alias("order_lines"),
              F.sum("quantity").cast("bigint").alias("units_sold"),
              F.sum(M.net_amount()).alias("_rev"),
              F.sum(M.discount_amount()).alias("_disc"),
              F.sum(M.cost_amount()).alias("_cost")))
    return g.select("discount_band", "order_lines", "units_sold",
                    M.rounded_ratio("units_sold", "order_lines", 2, type_="double").alias("avg_units_per_line"),
                    M.round_money("_rev").alias("revenue"), M.round_money("_disc").alias("discount_given"),
                    M.pct(F.col("_rev") - F.col("_cost"), F.col("_rev"), 1).alias("gross_margin_pct"))


def revenue_rollup(spark: SparkSession, t: RetailTables) -> DataFrame:
    """Completed orders and line revenue by (year, category), per year and overall.

    The grand total row exists even when there is no completed line.
    """
    # An order's lines meet first and mark it once per year and once overall, so that counting orders needs no set of ids.
    per_order = (by_order(t, completed_lines(t, ("category",)))
                 .groupBy("order_id", F.year("order_date").cast("string").alias("year"), "category")
                 .agg(F.sum(M.net_amount()).alias("_net")))
    of_order = Window.partitionBy("order_id").orderBy("year", "category")
    of_year = Window.partitionBy("order_id", "year").orderBy("category")
    marked = per_order.select("year", "category", "_net", (F.row_number().over(of_order) == 1).alias("_first"),
                              (F.row_number().over(of_year) == 1).alias("_first_of_year"))
    rolled = (marked.rollup("year", "category")
              .agg(F.count(F.lit(1)).alias("_all"), F.count_if("_first_of_year").alias("_of_year"),
                   F.count_if("_first").alias("_overall"), F.sum("_net").alias("_rev"),
                   F.grouping_id().alias("_gid"))
              .withColumn("orders", F.when(F.col("_gid") == 3, F.col("_overall")).when(F.col("_gid") == 1, F.col("_of_year"))
                          .otherwise(F.col("_all"))))
    labelled = rolled.select(
        F.when(F.col("_gid") == 3, F.lit("ALL YEARS")).otherwise(F.col("year")).alias("year"),
        F.when(F.col("_gid") >= 1, F.lit("ALL CATEGORIES")).otherwise(F.col("category")).alias("category"),
        "orders", M.round_money("_rev").alias("revenue"), "_gid")
    details = labelled.where(F.col("_gid") < 3).drop("_gid")
    grand = (spark.range(1).join(labelled.where(F.col("_gid") == 3).drop("_gid"), how="left")
             .select(F.lit("ALL YEARS").alias("year"), F.lit("ALL CATEGORIES").alias("category"),
                     F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"), "revenue"))
    return details.unionByName(grand)


def approx_monthly_buyers(t: RetailTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct completed buyers per month (relative error ``rsd``)."""
    return (completed_orders(t).groupBy(month_start("order_date").alias("order_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_buyers")))


def approx_order_value_quantiles(t: RetailTables, accuracy: int = 10000) -> DataFrame:
    """Approximate 25/50/75/95/99th percentiles of completed order value per channel.

    Each value is an observed ``total_amount`` whose rank is within
    ``orders / accuracy`` of the exact rank.
    """
    qs = [0.25, 0.5, 0.75, 0.95, 0.99]
    g = (completed_orders(t).groupBy("channel")
         .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
              F.percentile_approx("total_amount", qs, accuracy).alias("_q")))
    names = ["p25", "p50", "p75", "p95", "p99"]
    return g.select("channel", "orders", *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(names)])


def restock_exposure(t: RetailTables, as_of=None, days: int = 90, weeks: int = 13) -> DataFrame:
    """Active products whose stock covers under four weeks of recent completed demand."""
    import datetime as dt

    from shopledger.functions.dates import as_date
    from shopledger.sources.schemas import DEFAULT_AS_OF
    start = as_date(as_of or DEFAULT_AS_OF) - dt.timedelta(days=days)
    orders = completed_orders(t).where(F.col("order_date") >= F.lit(start)).select("order_id")
    units = lines_of(t, orders).groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    p = t.products.where(F.col("is_active")).join(units, "product_id")
    kept = p.where((F.col("units") > 0) & (F.col("stock").cast("bigint") * weeks < F.col("units") * 4))
    value = F.col("units").cast("decimal(18,0)") * F.col("price")  # summed units outgrow those of a line
    weekly = M.rounded_ratio(value, F.lit(weeks), 2, type_=M.SUM_MONEY)
    return kept.select("product_id", "product_name", "stock", "units", weekly.alias("weekly_revenue_at_risk"))


# Reference SQL (DuckDB) restating each analysis over the raw tables, for tests.

_DONE_LINES = f"""{ITEMS} i JOIN order_headers o ON o.order_id = i.order_id AND o.status = 'COMPLETED'
    JOIN products p ON p.product_id = i.product_id"""

HEADLINE_KPIS_SQL = f"""
SELECT count(*) AS total_orders, count(*) FILTER (WHERE status = 'COMPLETED') AS completed_orders,
       count(DISTINCT customer_id) AS buying_customers,
       CAST(sum(total_amount) FILTER (WHERE status = 'COMPLETED') AS DECIMAL(22,2)) AS revenue,
       {money_mean("sum(total_amount) FILTER (WHERE status = 'COMPLETED')",
                   "count(*) FILTER (WHERE status = 'COMPLETED')")} AS avg_order_value,
       min(total_amount) FILTER (WHERE status = 'COMPLETED') AS smallest_order,
       max(total_amount) FILTER (WHERE status = 'COMPLETED') AS largest_order,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM order_headers"""

REVENUE_BY_MONTH_SQL = f"""
SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       {money_mean("sum(total_amount)", "count(*)")} AS avg_order_value
FROM order_headers WHERE status = 'COMPLETED' GROUP BY 1, 2"""

CATEGORY_PERFORMANCE_SQL = f"""
SELECT p.category, count(DISTINCT i.order_id) AS orders, CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       {rnd(f"sum({NET})")} AS revenue, {rnd("sum(i.quantity * p.cost_price)")} AS cost_of_goods,
       {rnd(f"sum({NET}) - sum(i.quantity * p.cost_price)")} AS gross_profit,
       {pct(f"sum({NET}) - sum(i.quantity * p.cost_price)", f"sum({NET})")} AS gross_margin_pct
FROM {_DONE_LINES} GROUP BY p.category"""

CATEGORY_REVENUE_SQL = f"""
SELECT p.category, CAST(sum({NET}) AS DECIMAL(38,6)) AS revenue FROM {_DONE_LINES} GROUP BY p.category"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rev DESC, product_name, category NULLS FIRST) AS INT) AS rank_no,
       product_name, category, units_sold, orders, {rnd("rev")} AS revenue,
       {pct("disc", "n")} AS avg_discount_pct
FROM (SELECT p.product_name, p.category, CAST(sum(i.quantity) AS BIGINT) AS units_sold,
             count(DISTINCT i.order_id) AS orders, sum({NET}) AS rev, sum(i.discount_pct) AS disc, count(*) AS n
      FROM {_DONE_LINES} GROUP BY 1, 2)
ORDER BY rank_no LIMIT 10"""

SLOW_MOVERS_SQL = f"""
SELECT p.product_name, p.category, p.stock, CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       {rnd(f"sum({NET})")} AS revenue
FROM {_DONE_LINES} GROUP BY 1, 2, 3 HAVING sum(i.quantity) < 30"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rev DESC, c.customer_id) AS INT) AS rank_no, c.customer_id, c.name, c.city,
       n AS orders, CAST(rev AS DECIMAL(22,2)) AS lifetime_revenue, {money_mean("rev", "n")} AS avg_order_value,
       first_order, last_order, CAST(last_order - first_order AS INT) AS active_span_days
FROM (SELECT customer_id, count(*) AS n, sum(total_amount) AS rev, min(order_date) AS first_order,
             max(order_date) AS last_order FROM order_headers WHERE status = 'COMPLETED' GROUP BY 1) x
JOIN customers c ON c.customer_id = x.customer_id
ORDER BY rank_no LIMIT 15"""

GEOGRAPHY_REVENUE_SQL = f"""
SELECT c.state, c.city, count(DISTINCT o.customer_id) AS customers, count(*) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS revenue,
       {money_mean("sum(o.total_amount)", "count(*)")} AS avg_order_value,
       {money_mean("sum(o.total_amount)", "count(DISTINCT o.customer_id)")} AS revenue_per_customer
FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.status = 'COMPLETED' GROUP BY 1, 2 HAVING count(*) >= 10"""

CHANNEL_MIX_SQL = f"""
SELECT channel, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       {money_mean("sum(total_amount)", "count(*)")} AS avg_order_value,
       {pct("sum(total_amount)", "sum(sum(total_amount)) OVER ()")} AS revenue_share_pct
FROM order_headers WHERE status = 'COMPLETED' GROUP BY channel"""

STATUS_BREAKDOWN_SQL = f"""
SELECT status, count(*) AS orders, {pct("count(*)", "sum(count(*)) OVER ()", 2)} AS pct_of_orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS order_value,
       {money_mean("sum(total_amount)", "count(*)")} AS avg_order_value
FROM order_headers GROUP BY status"""

PAYMENT_HEALTH_SQL = f"""
SELECT method, count(*) AS attempts, count(*) FILTER (WHERE payment_status = 'PAID') AS paid,
       count(*) FILTER (WHERE payment_status = 'FAILED') AS failed,
       count(*) FILTER (WHERE payment_status = 'PENDING') AS pending,
       count(*) FILTER (WHERE payment_status = 'REFUNDED') AS refunded,
       {pct("count(*) FILTER (WHERE payment_status = 'FAILED')", "count(*)", 2)} AS failure_rate_pct,
       CAST(sum(amount) FILTER (WHERE payment_status = 'PAID') AS DECIMAL(22,2)) AS collected,
       CAST(sum(amount) FILTER (WHERE payment_status = 'REFUNDED') AS DECIMAL(22,2)) AS refunded_value
FROM {PAYS} GROUP BY method"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT lines_in_order, count(*) AS orders, {ratio("sum(units)", "count(*)", 2)} AS avg_units,
       {money_mean("sum(o.total_amount)", "count(*)")} AS avg_order_value,
       CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT order_id, count(*) AS lines_in_order, sum(quantity) AS units FROM {ITEMS} GROUP BY 1) l
JOIN order_headers o ON o.order_id = l.order_id AND o.status = 'COMPLETED'
GROUP BY lines_in_order"""

DISCOUNT_BANDS_SQL = f"""
SELECT band AS discount_band, count(*) AS order_lines, CAST(sum(quantity) AS BIGINT) AS units_sold,
       {ratio("sum(quantity)", "count(*)", 2)} AS avg_units_per_line, {rnd("sum(net)")} AS revenue,
       {rnd("sum(disc)")} AS discount_given, {pct("sum(net) - sum(cost)", "sum(net)")} AS gross_margin_pct
FROM (SELECT i.quantity, {NET} AS net, i.quantity * i.unit_price * i.discount_pct AS disc,
             i.quantity * p.cost_price AS cost,
             CASE WHEN i.discount_pct = 0 THEN '0% (full price)' WHEN i.discount_pct <= 0.05 THEN '1-5%'
                  WHEN i.discount_pct <= 0.10 THEN '6-10%' WHEN i.discount_pct <= 0.15 THEN '11-15%'
                  ELSE '16%+' END AS band
      FROM {_DONE_LINES}) GROUP BY band"""

REVENUE_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(yr) = 1 THEN 'ALL YEARS' ELSE yr END AS year,
       CASE WHEN grouping(category) = 1 THEN 'ALL CATEGORIES' ELSE category END AS category,
       count(DISTINCT order_id) AS orders, {rnd("sum(net)")} AS revenue
FROM (SELECT CAST(year(o.order_date) AS VARCHAR) AS yr, p.category, i.order_id, {NET} AS net FROM {_DONE_LINES})
GROUP BY ROLLUP (yr, category)"""

RESTOCK_EXPOSURE_SQL = f"""
SELECT p.product_id, p.product_name, p.stock, u.units,
       {ratio("u.units * p.price", "13", 2, as_type="DECIMAL(22,2)")} AS weekly_revenue_at_risk
FROM products p JOIN (SELECT i.product_id, CAST(sum(i.quantity) AS BIGINT) AS units FROM {ITEMS} i
                      JOIN order_headers o ON o.order_id = i.order_id AND o.status = 'COMPLETED'
                      AND o.order_date >= DATE '2026-09-04' - INTERVAL 90 DAY GROUP BY 1) u
  ON u.product_id = p.product_id
WHERE p.is_active AND u.units > 0 AND p.stock * 13 < 4 * u.units"""

REFERENCE_SQL = {
    "headline_kpis": HEADLINE_KPIS_SQL, "revenue_by_month": REVENUE_BY_MONTH_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL, "category_revenue": CATEGORY_REVENUE_SQL,
    "top_products": TOP_PRODUCTS_SQL, "slow_movers": SLOW_MOVERS_SQL, "top_customers": TOP_CUSTOMERS_SQL,
    "geography_revenue": GEOGRAPHY_REVENUE_SQL, "channel_mix": CHANNEL_MIX_SQL,
    "status_breakdown": STATUS_BREAKDOWN_SQL, "payment_health": PAYMENT_HEALTH_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL, "discount_bands": DISCOUNT_BANDS_SQL,
    "revenue_rollup": REVENUE_ROLLUP_SQL, "restock_exposure": RESTOCK_EXPOSURE_SQL,
}
