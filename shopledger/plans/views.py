"""The six reporting views: metrics defined once, reused by every report.

- ``v_order_lines``: one enriched row per order line.
- ``v_order_summary``: one row per order with lines, with cost, profit and payments.
- ``v_monthly_revenue``: completed revenue per order month with running total and growth.
- ``v_product_performance``: every product with its completed sales.
- ``v_customer_value``: every customer with order counts, lifetime value and buyer type.
- ``v_payment_reconciliation``: booked against collected money per order month.

Line money is rounded per line; order money comes from the stored totals.
Lines and payments are aggregated per order before they meet the order
header, so a line never multiplies a payment and the other way round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.functions import money as M
from shopledger.functions.dates import date_lit, days_between, month_start
from shopledger.functions.sqltext import ITEMS, NET, PAYS, money_mean, month, pct, rnd
from shopledger.sources.schemas import DEFAULT_AS_OF
from shopledger.sources.tables import RetailTables, by_order, deal_out, look_up, with_products

VIEW_NAMES = ["v_order_lines", "v_order_summary", "v_monthly_revenue",
              "v_product_performance", "v_customer_value", "v_payment_reconciliation"]


def orders_with_customer(t: RetailTables) -> DataFrame:
    """Order headers whose customer exists, with the customer's name and place."""
    customers = t.customers.select("customer_id", F.col("name").alias("customer_name"), "city", "state")
    return look_up(t.orders, customers, "customer_id", t.few_customers)


def v_order_lines(t: RetailTables) -> DataFrame:
    """One row per distinct order line whose order, customer and product exist."""
    orders = orders_with_customer(t).select(
        "order_id", "order_date", month_start("order_date").alias("order_month"),
        F.col("status").alias("order_status"), "channel", "customer_id", "customer_name", "city", "state")
    lines = with_products(t, t.items.join(orders, "order_id", "inner"), "product_name", "category", "cost_price")
    net = M.net_amount()
    cost = M.cost_amount()
    return lines.select(
        "order_item_id", "order_id", "order_date", "order_month", "order_status", "channel",
        "customer_id", "customer_name", "city", "state", "product_id", "product_name", "category",
        "quantity", "unit_price", "discount_pct",
        M.round_money(net).alias("line_revenue"),
        M.round_money(cost).alias("line_cost"),
        M.round_money(net - cost).alias("line_profit"),
        M.round_money(M.discount_amount()).alias("line_discount"),
    )


def order_line_totals(t: RetailTables) -> DataFrame:
    """Per order: line count, units and cost of its distinct lines whose product exists."""
    return (by_order(t, with_products(t, t.items, "cost_price"))
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("quantity").alias("units"),
                 F.sum(M.cost_amount()).alias("_cost")))


def order_payment_totals(t: RetailTables) -> DataFrame:
    """Per order: paid and refunded amounts and whether a pending or failed row exists."""
    status = F.col("payment_status")
    return (t.payments.groupBy("order_id")
            .agg(F.sum(F.when(status == "PAID", F.col("amount"))).alias("_paid"),
                 F.sum(F.when(status == "REFUNDED", F.col("amount"))).alias("_refunded"),
                 F.max(status == "PENDING").alias("_pending"),
                 F.max(status == "FAILED").alias("_failed")))


def v_order_summary(t: RetailTables) -> DataFrame:
    """One row per order with a customer and at least one line whose product exists."""
    zero = F.lit(0).cast(M.SUM_MONEY)
    summary = (orders_with_customer(t)
               .join(order_line_totals(t), "order_id", "inner")
               .join(order_payment_totals(t), "order_id", "left"))
    paid = F.coalesce(F.col("_paid"), zero).cast(M.SUM_MONEY)
    refunded = F.coalesce(F.col("_refunded"), zero).cast(M.SUM_MONEY)
    cost = M.round_money("_cost")
    state = (F.when(refunded > 0, "REFUNDED")
             .when(paid > 0, "COLLECTED")
             .when(F.coalesce(F.col("_pending"), F.lit(False)), "AWAITING_PAYMENT")
             .when(F.coalesce(F.col("_failed"), F.lit(False)), "PAYMENT_FAILED")
             .otherwise("NO_PAYMENT_RECORD"))
    return summary.select(
        "order_id", "order_date", month_start("order_date").alias("order_month"), "status", "channel",
        "customer_id", "customer_name", "city", "state",
        F.col("line_count").cast("bigint").alias("line_count"),
        F.col("units").cast("bigint").alias("units"),
        "total_amount",
        cost.alias("cost"),
        (F.col("total_amount") - cost).cast(M.DIFF_MONEY).alias("gross_profit"),
        paid.alias("paid_amount"),
        refunded.alias("refunded_amount"),
        (paid - refunded).cast(M.DIFF_MONEY).alias("net_collected"),
        state.alias("payment_state"),
    )


def monthly_growth_columns(df: DataFrame, month: str, revenue: str, running: str, growth: str) -> DataFrame:
    """Add a running total and growth over the previous month present.

    ``df`` holds one row per month; a calendar has few months, so one
    ordered window over them is cheap.
    """
    by_month = Window.orderBy(month)
    prev = F.lag(revenue).over(by_month)
    return (df.withColumn(running, F.sum(revenue).over(
                by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(M.SUM_MONEY))
            .withColumn(growth, M.pct(F.col(revenue) - prev, prev, 1)))


def v_monthly_revenue(t: RetailTables, summary: DataFrame) -> DataFrame:
    """Completed orders per order month with running revenue and month-over-month growth."""
    completed = summary.where(F.col("status") == "COMPLETED").select(
        "order_month", "customer_id", "units", "total_amount", "gross_profit")
    # A buyer's orders of a month meet first, so that counting buyers needs no set of ids.
    per_buyer = (deal_out(completed, "order_month", "customer_id", rows=t.order_rows)
                 .groupBy("order_month", "customer_id")
                 .agg(F.count(F.lit(1)).alias("_orders"),
                      *[F.sum(c).alias(c) for c in ("units", "total_amount", "gross_profit")]))
    monthly = (per_buyer.groupBy("order_month")
               .agg(F.sum("_orders").alias("orders"),
                    F.count("customer_id").alias("customers"),
                    F.sum("units").cast("bigint").alias("units"),
                    F.sum("total_amount").cast(M.SUM_MONEY).alias("revenue"),
                    F.sum("gross_profit").cast(M.DIFF_MONEY).alias("gross_profit")))
    monthly = monthly.withColumn("avg_order_value", M.mean_money("revenue", "orders"))
    monthly = monthly_growth_columns(monthly, "order_month", "revenue",
                                     "running_revenue", "mom_growth_pct")
    return monthly.select("order_month", "orders", "customers", "units", "revenue", "gross_profit",
                          "avg_order_value", "running_revenue", "mom_growth_pct")


def v_product_performance(t: RetailTables, lines: DataFrame) -> DataFrame:
    """Every catalogue product with its completed units, orders, buyers, revenue and margin."""
    completed = lines.where(F.col("order_status") == "COMPLETED").select(
        "product_id", "customer_id", "order_id", "quantity", "line_revenue", "line_profit", "discount_pct", "order_date")
    # Each buyer's lines meet first, so that a popular product is spread over many tasks; an order has one buyer.
    by_buyer = (deal_out(completed, "product_id", "customer_id", rows=t.order_rows)
                .groupBy("product_id", "customer_id")
                .agg(F.sum("quantity").alias("_units"),
                     F.countDistinct("order_id").alias("_orders"),
                     F.sum("line_revenue").alias("_revenue"),
                     F.sum("line_profit").alias("_profit"),
                     F.sum("discount_pct").alias("_disc"),
                     F.count(F.lit(1)).alias("_lines"),
                     F.max("order_date").alias("last_sold_on")))
    sold = (by_buyer.groupBy("product_id")
            .agg(F.count("customer_id").alias("_buyers"), F.max("last_sold_on").alias("last_sold_on"),
                 *[F.sum(c).alias(c) for c in ("_units", "_orders", "_revenue", "_profit", "_disc", "_lines")]))
    zero = F.lit(0).cast(M.SUM_MONEY)
    out = t.products.join(sold, "product_id", "left")
    return out.select(
        "product_id", "product_name", "category", "price", "cost_price", "stock", "is_active",
        F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("_buyers"), F.lit(0)).cast("bigint").alias("distinct_buyers"),
        F.coalesce(F.col("_revenue"), zero).cast(M.SUM_MONEY).alias("revenue"),
        F.coalesce(F.col("_profit"), zero).cast(M.SUM_MONEY).alias("gross_profit"),
        M.pct("_profit", "_revenue", 1).alias("gross_margin_pct"),
        F.coalesce(M.pct("_disc", "_lines", 1), F.lit(0.0)).alias("avg_discount_pct"),
        "last_sold_on",
    )


def v_customer_value(t: RetailTables, summary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every customer with order counts by status, completed lifetime value and buyer type."""
    status = F.col("status")
    completed = status == "COMPLETED"
    per_customer = (summary.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("_total"),
                         F.count_if(completed).alias("_completed"),
                         F.count_if(status == "CANCELLED").alias("_cancelled"),
                         F.count_if(status == "RETURNED").alias("_returned"),
                         F.sum(F.when(completed, F.col("total_amount"))).alias("_revenue"),
                         F.min(F.when(completed, F.col("order_date"))).alias("first_order_date"),
                         F.max(F.when(completed, F.col("order_date"))).alias("last_order_date")))
    zero = F.lit(0).cast(M.SUM_MONEY)
    n_completed = F.coalesce(F.col("_completed"), F.lit(0)).cast("bigint")
    buyer_type = (F.when(n_completed == 0, "NEVER_PURCHASED").when(n_completed == 1, "ONE_TIME")
                  .when(n_completed <= 4, "OCCASIONAL").otherwise("REPEAT"))
    out = t.customers.join(per_customer, "customer_id", "left")
    return out.select(
        "customer_id", "name", "email", "city", "state", "signup_date",
        F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("total_orders"),
        n_completed.alias("completed_orders"),
        F.coalesce(F.col("_cancelled"), F.lit(0)).cast("bigint").alias("cancelled_orders"),
        F.coalesce(F.col("_returned"), F.lit(0)).cast("bigint").alias("returned_orders"),
        F.coalesce(F.col("_revenue"), zero).cast(M.SUM_MONEY).alias("lifetime_revenue"),
        F.coalesce(M.mean_money("_revenue", "_completed"), zero).alias("avg_order_value"),
        "first_order_date", "last_order_date",
        days_between("last_order_date", date_lit(as_of)).alias("days_since_last_order"),
        buyer_type.alias("buyer_type"),
    )


def v_payment_reconciliation(summary: DataFrame) -> DataFrame:
    """Booked, collected, refunded and uncollected money per order month, all statuses."""
    open_state = F.col("payment_state").isin("AWAITING_PAYMENT", "PAYMENT_FAILED", "NO_PAYMENT_RECORD")
    monthly = (summary.groupBy("order_month")
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.sum("total_amount").cast(M.SUM_MONEY).alias("booked_value"),
                    F.sum("paid_amount").cast(M.SUM_MONEY).alias("gross_collected"),
                    F.sum("refunded_amount").cast(M.SUM_MONEY).alias("refunded"),
                    F.sum("net_collected").cast(M.DIFF_MONEY).alias("net_collected"),
                    F.sum(F.when(open_state, F.col("total_amount"))).cast(M.SUM_MONEY).alias("uncollected_value")))
    return monthly.withColumn("collection_rate_pct", M.pct("net_collected", "booked_value", 1))


class Views:
    """The six views over one set of tables, each built once per instance."""

    def __init__(self, t: RetailTables, as_of=DEFAULT_AS_OF):
        self.t = t
        self.as_of = as_of
        self._cache: dict[str, DataFrame] = {}
        self._stored: set[str] = set()

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def order_lines(self) -> DataFrame:
        return self._get("v_order_lines", lambda: v_order_lines(self.t))

    @property
    def lines_by_order(self) -> DataFrame:
        """``order_lines`` with the lines of an order in one task."""
        if "v_order_lines" in self._stored:
            return deal_out(self.order_lines, "order_id", rows=self.t.order_rows)
        return by_order(self.t, self.order_lines)

    @property
    def order_summary(self) -> DataFrame:
        return self._get("v_order_summary", lambda: v_order_summary(self.t))

    @property
    def monthly_revenue(self) -> DataFrame:
        return self._get("v_monthly_revenue", lambda: v_monthly_revenue(self.t, self.order_summary))

    @property
    def product_performance(self) -> DataFrame:
        return self._get("v_product_performance", lambda: v_product_performance(self.t, self.order_lines))

    @property
    def customer_value(self) -> DataFrame:
        return self._get("v_customer_value",
                         lambda: v_customer_value(self.t, self.order_summary, self.as_of))

    @property
    def payment_reconciliation(self) -> DataFrame:
        return self._get("v_payment_reconciliation", lambda: v_payment_reconciliation(self.order_summary))

    def store(self, name: str, path: str) -> None:
        """Write a view to ``path``; it and whatever builds on it are read from there from now on."""
        self.by_name(name).write.mode("overwrite").parquet(path)
        self._cache[name] = self.t.spark.read.parquet(path)
        self._stored.add(name)

    def by_name(self, name: str) -> DataFrame:
        return getattr(self, name[2:])


def register_views(spark: SparkSession, views: Views) -> DataFrame:
    """Publish the six views as temporary views, replacing earlier ones.

    Returns one row per view name with its row count, counted through the
    published name.
    """
    for name in VIEW_NAMES:
        views.by_name(name).createOrReplaceTempView(name)
    counts = [spark.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
              .select(F.lit(name).alias("view_name"), "rows")
              for name in VIEW_NAMES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def drop_views(spark: SparkSession) -> list[str]:
    """Remove the six published views; returns the names that existed."""
    return [name for name in VIEW_NAMES if spark.catalog.dropTempView(name)]


# Reference SQL (DuckDB) for each view, for tests; the views nest as in Spark.
V_ORDER_LINES_SQL = f"""
SELECT i.order_item_id, i.order_id, o.order_date, {month("o.order_date")} AS order_month, o.status AS order_status,
       o.channel, o.customer_id, c.name AS customer_name, c.city, c.state, i.product_id, p.product_name,
       p.category, i.quantity, i.unit_price, i.discount_pct, {rnd(NET)} AS line_revenue,
       {rnd("i.quantity * p.cost_price")} AS line_cost, {rnd(f"{NET} - i.quantity * p.cost_price")} AS line_profit,
       {rnd("i.quantity * i.unit_price * i.discount_pct")} AS line_discount
FROM {ITEMS} i JOIN order_headers o ON o.order_id = i.order_id JOIN customers c ON c.customer_id = o.customer_id
JOIN products p ON p.product_id = i.product_id"""

V_ORDER_SUMMARY_SQL = f"""
WITH l AS (SELECT i.order_id, count(*) AS line_count, sum(i.quantity) AS units, sum(i.quantity * p.cost_price) AS cost
           FROM {ITEMS} i JOIN products p ON p.product_id = i.product_id GROUP BY 1),
     y AS (SELECT order_id, sum(amount) FILTER (WHERE payment_status = 'PAID') AS paid,
                  sum(amount) FILTER (WHERE payment_status = 'REFUNDED') AS refunded,
                  bool_or(payment_status = 'PENDING') AS pending, bool_or(payment_status = 'FAILED') AS failed
           FROM {PAYS} GROUP BY 1),
     s AS (SELECT o.*, c.name AS customer_name, c.city, c.state, l.line_count, l.units, {rnd("l.cost")} AS cost_r,
                  CAST(coalesce(y.paid, 0) AS DECIMAL(22,2)) AS paid_amount,
                  CAST(coalesce(y.refunded, 0) AS DECIMAL(22,2)) AS refunded_amount, y.pending, y.failed
           FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id JOIN l ON l.order_id = o.order_id
           LEFT JOIN y ON y.order_id = o.order_id)
SELECT order_id, order_date, {month("order_date")} AS order_month, status, channel, customer_id, customer_name, city,
       state, CAST(line_count AS BIGINT) AS line_count, CAST(units AS BIGINT) AS units, total_amount, cost_r AS cost,
       CAST(total_amount - cost_r AS DECIMAL(23,2)) AS gross_profit, paid_amount, refunded_amount,
       CAST(paid_amount - refunded_amount AS DECIMAL(23,2)) AS net_collected,
       CASE WHEN refunded_amount > 0 THEN 'REFUNDED' WHEN paid_amount > 0 THEN 'COLLECTED'
            WHEN coalesce(pending, false) THEN 'AWAITING_PAYMENT' WHEN coalesce(failed, false) THEN 'PAYMENT_FAILED'
            ELSE 'NO_PAYMENT_RECORD' END AS payment_state
FROM s"""

V_MONTHLY_REVENUE_SQL = f"""
WITH m AS (SELECT order_month, count(*) AS orders, count(DISTINCT customer_id) AS customers,
                  CAST(sum(units) AS BIGINT) AS units, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
                  CAST(sum(gross_profit) AS DECIMAL(23,2)) AS gross_profit
           FROM ({V_ORDER_SUMMARY_SQL}) WHERE status = 'COMPLETED' GROUP BY 1)
SELECT order_month, orders, customers, units, revenue, gross_profit, {money_mean("revenue", "orders")} AS avg_order_value,
       CAST(sum(revenue) OVER (ORDER BY order_month) AS DECIMAL(22,2)) AS running_revenue,
       {pct("revenue - lag(revenue) OVER (ORDER BY order_month)", "lag(revenue) OVER (ORDER BY order_month)")}
         AS mom_growth_pct
FROM m"""

V_PRODUCT_PERFORMANCE_SQL = f"""
WITH s AS (SELECT product_id, sum(quantity) AS units, count(DISTINCT order_id) AS orders,
                  count(DISTINCT customer_id) AS buyers, sum(line_revenue) AS rev, sum(line_profit) AS profit,
                  sum(discount_pct) AS disc, count(*) AS n, max(order_date) AS last_sold_on
           FROM ({V_ORDER_LINES_SQL}) WHERE order_status = 'COMPLETED' GROUP BY 1)
SELECT p.product_id, p.product_name, p.category, p.price, p.cost_price, p.stock, p.is_active,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold, coalesce(s.orders, 0) AS orders,
       coalesce(s.buyers, 0) AS distinct_buyers, CAST(coalesce(s.rev, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(s.profit, 0) AS DECIMAL(22,2)) AS gross_profit, {pct("s.profit", "s.rev")} AS gross_margin_pct,
       coalesce({pct("s.disc", "s.n")}, 0.0) AS avg_discount_pct, s.last_sold_on
FROM products p LEFT JOIN s ON s.product_id = p.product_id"""

V_CUSTOMER_VALUE_SQL = f"""
WITH a AS (SELECT customer_id, count(*) AS total, count(*) FILTER (WHERE status = 'COMPLETED') AS done,
                  count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
                  count(*) FILTER (WHERE status = 'RETURNED') AS returned,
                  sum(total_amount) FILTER (WHERE status = 'COMPLETED') AS rev,
                  min(order_date) FILTER (WHERE status = 'COMPLETED') AS first_order_date,
                  max(order_date) FILTER (WHERE status = 'COMPLETED') AS last_order_date
           FROM ({V_ORDER_SUMMARY_SQL}) GROUP BY 1)
SELECT c.customer_id, c.name, c.email, c.city, c.state, c.signup_date, coalesce(a.total, 0) AS total_orders,
       coalesce(a.done, 0) AS completed_orders, coalesce(a.cancelled, 0) AS cancelled_orders,
       coalesce(a.returned, 0) AS returned_orders, CAST(coalesce(a.rev, 0) AS DECIMAL(22,2)) AS lifetime_revenue,
       coalesce({money_mean("a.rev", "a.done")}, CAST(0 AS DECIMAL(22,2))) AS avg_order_value,
       a.first_order_date, a.last_order_date, CAST(DATE '2026-09-04' - a.last_order_date AS INT) AS days_since_last_order,
       CASE WHEN coalesce(a.done, 0) = 0 THEN 'NEVER_PURCHASED' WHEN a.done = 1 THEN 'ONE_TIME'
            WHEN a.done <= 4 THEN 'OCCASIONAL' ELSE 'REPEAT' END AS buyer_type
FROM customers c LEFT JOIN a ON a.customer_id = c.customer_id"""

V_PAYMENT_RECONCILIATION_SQL = f"""
SELECT order_month, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS booked_value,
       CAST(sum(paid_amount) AS DECIMAL(22,2)) AS gross_collected, CAST(sum(refunded_amount) AS DECIMAL(22,2)) AS refunded,
       CAST(sum(net_collected) AS DECIMAL(23,2)) AS net_collected,
       CAST(sum(total_amount) FILTER (WHERE payment_state IN ('AWAITING_PAYMENT', 'PAYMENT_FAILED', 'NO_PAYMENT_RECORD'))
            AS DECIMAL(22,2)) AS uncollected_value,
       {pct("sum(net_collected)", "sum(total_amount)")} AS collection_rate_pct
FROM ({V_ORDER_SUMMARY_SQL}) GROUP BY order_month"""

REGISTER_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS rows FROM ({sql})"
    for name, sql in [("v_order_lines", V_ORDER_LINES_SQL), ("v_order_summary", V_ORDER_SUMMARY_SQL),
                      ("v_monthly_revenue", V_MONTHLY_REVENUE_SQL), ("v_product_performance", V_PRODUCT_PERFORMANCE_SQL),
                      ("v_customer_value", V_CUSTOMER_VALUE_SQL),
                      ("v_payment_reconciliation", V_PAYMENT_RECONCILIATION_SQL)])

REFERENCE_SQL = {
    "register_views": REGISTER_VIEWS_SQL,
    "v_order_lines": V_ORDER_LINES_SQL, "v_order_summary": V_ORDER_SUMMARY_SQL,
    "v_monthly_revenue": V_MONTHLY_REVENUE_SQL, "v_product_performance": V_PRODUCT_PERFORMANCE_SQL,
    "v_customer_value": V_CUSTOMER_VALUE_SQL, "v_payment_reconciliation": V_PAYMENT_RECONCILIATION_SQL,
}
