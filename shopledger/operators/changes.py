"""Set-based change jobs: each takes the current tables and a change set and
returns the new version of the table it changes.

Parquet files are never updated in place. A change is a join of the old
table with the change set, and the caller writes the result to a new
location. New keys are the old maximum plus a distributed row number.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions import money as M
from shopledger.functions.ordering import global_row_number
from shopledger.functions.sqltext import HIST, ITEMS, NET
from shopledger.sources.schemas import DEFAULT_AS_OF, ORDER_HEADERS, PRODUCTS
from shopledger.sources.tables import RetailTables, lines_of

PRODUCT_COLUMNS = PRODUCTS.fieldNames()
ORDER_COLUMNS = ORDER_HEADERS.fieldNames()


def line_totals(items: DataFrame) -> DataFrame:
    """Per order: the sum of its lines' net amounts, each rounded to cents first."""
    return (items.groupBy("order_id")
            .agg(F.sum(F.round(M.net_amount(), 2)).cast(M.SUM_MONEY).alias("_lines_total")))


def allocate_ids(rows: DataFrame, existing: DataFrame, key: str, order: list) -> DataFrame:
    """Give ``rows`` new values of ``key``: the existing maximum plus 1, 2, ... in ``order``."""
    top = existing.agg(F.max(key).alias("m")).first()["m"] or 0
    numbered = global_row_number(rows, order, "_new_n")
    return numbered.withColumn(key, (F.col("_new_n") + F.lit(int(top))).cast("bigint")).drop("_new_n")


def refresh_order_totals(t: RetailTables, changed_ids: DataFrame | None = None) -> DataFrame:
    """Recompute the stored total of the changed orders from their distinct lines (0.00 without lines)."""
    totals = line_totals(t.items if changed_ids is None else lines_of(t, changed_ids))
    if changed_ids is None:
        changed = totals.select("order_id", F.lit(True).alias("_changed"))
    else:
        changed = changed_ids.select("order_id").distinct().withColumn("_changed", F.lit(True))
    out = t.orders.join(totals, "order_id", "left").join(changed, "order_id", "left")
    new_total = F.when(F.col("_changed"), F.coalesce(F.col("_lines_total"), F.lit(0).cast(M.SUM_MONEY))) \
        .otherwise(F.col("total_amount"))
    return out.select("order_id", "customer_id", "order_date", "status", "channel",
                      new_total.cast(M.SUM_MONEY).alias("total_amount"))


def record_payments(t: RetailTables, order_ids: DataFrame | None = None, payment_date=DEFAULT_AS_OF,
                    method: str = "UPI", status: str = "PAID") -> DataFrame:
    """The payments table plus one payment per listed existing order, for its stored total."""
    if order_ids is None:
        order_ids = (t.orders.where(F.col("status") == "COMPLETED")
                     .join(t.payments_raw.select("order_id"), "order_id", "left_anti").select("order_id"))
    listed = t.orders.join(order_ids.select("order_id").distinct(), "order_id", "left_semi")
    new = listed.select("order_id", F.lit(payment_date).cast("date").alias("payment_date"),
                        F.col("total_amount").alias("amount"), F.lit(method).alias("method"),
                        F.lit(status).alias("payment_status"))
    new = allocate_ids(new, t.payments_raw, "payment_id", [F.col("order_id").asc()])
    return t.payments_raw.unionByName(new.select(*t.payments_raw.columns))


def latest_status_changes(t: RetailTables) -> DataFrame:
    """Per order in the audit log: the new status of its latest row (by time, then highest id)."""
    return (t.history.groupBy("order_id")
            .agg(F.max_by("new_status", F.struct("changed_at", "history_id")).alias("_new_status")))


def set_order_status(t: RetailTables, changes: DataFrame | None = None) -> DataFrame:
    """Overwrite order statuses by key; changes for unknown orders are ignored."""
    changes = latest_status_changes(t) if changes is None else changes.select(
        "order_id", F.col("status").alias("_new_status"))
    out = t.orders.join(changes, "order_id", "left")
    return out.select("order_id", "customer_id", "order_date",
                      F.coalesce(F.col("_new_status"), F.col("status")).alias("status"), "channel", "total_amount")


def _with_stock(products: DataFrame, delta: DataFrame, apply) -> DataFrame:
    out = products.join(delta, "product_id", "left")
    return out.select(*[apply(F.col("stock"), F.col("_d")).cast("int").alias("stock") if c == "stock" else c
                        for c in PRODUCT_COLUMNS])


def consume_stock(t: RetailTables, order_ids: DataFrame | None = None) -> DataFrame:
    """Take each product's demand from stock only where stock covers all of it."""
    if order_ids is None:
        order_ids = t.orders.where(F.col("status") == "PLACED").select("order_id")
    demand = (t.items.join(order_ids.select("order_id").distinct(), "order_id", "left_semi")
              .groupBy("product_id").agg(F.sum("quantity").alias("_d")))
    return _with_stock(t.products, demand,
                       lambda s, d: F.when(d.isNotNull() & (d <= s), s - d).otherwise(s))


def restock(t: RetailTables, movements: DataFrame | None = None) -> DataFrame:
    """Add each product's summed stock movements where the result stays non-negative."""
    movements = t.stock_movements if movements is None else movements
    delta = movements.groupBy("product_id").agg(F.sum("delta").alias("_d"))
    return _with_stock(t.products, delta,
                       lambda s, d: F.when(d.isNotNull() & (s + d >= 0), s + d).otherwise(s))


def reprice_unsold(t: RetailTables, factor="1.10", min_stock: int = 100) -> DataFrame:
    """What-if: raise the price of well-stocked products that are on no order line."""
    sold = t.items_raw.select("product_id").distinct().withColumn("_sold", F.lit(True))
    out = t.products.join(sold, "product_id", "left")
    hit = (F.col("stock") > min_stock) & F.col("_sold").isNull()
    raised = F.round(F.col("price") * F.lit(Decimal(str(factor))), 2).cast("decimal(12,2)")
    return out.select(*[F.when(hit, raised).otherwise(F.col("price")).alias("price") if c == "price" else c
                        for c in PRODUCT_COLUMNS])


def delete_orders(t: RetailTables, order_ids: DataFrame | None = None,
                  customer_ids: DataFrame | None = None) -> dict[str, DataFrame]:
    """Remove listed orders with their payments and lines, then listed customers with no order left.

    Returns the four tables after removal.
    """
    if order_ids is None:
        old = t.orders.where((F.col("status") == "CANCELLED") & (F.col("order_date") < F.lit(dt.date(2024, 1, 1))))
        order_ids = old.select("order_id")
        customer_ids = old.select("customer_id")
    order_ids = order_ids.select("order_id").distinct()
    customer_ids = (customer_ids if customer_ids is not None else order_ids.limit(0).select(
        F.col("order_id").alias("customer_id"))).select("customer_id").distinct()
    orders = t.orders.join(order_ids, "order_id", "left_anti")
    still_buying = orders.select("customer_id")
    removable = customer_ids.join(still_buying, "customer_id", "left_anti")
    return {
        "payments": t.payments_raw.join(order_ids, "order_id", "left_anti"),
        "order_items": t.items_raw.join(order_ids, "order_id", "left_anti"),
        "order_headers": orders,
        "customers": t.customers.join(removable, "customer_id", "left_anti"),
    }


def stock_movement_summary(t: RetailTables) -> DataFrame:
    """Per catalogue product with movements: units in and out by kind, net change and last movement.

    Exact repeated movements count once; movements of unknown products are
    left out. Losses (damage, shrinkage) are reported as positive units.
    """
    d, reason = F.col("delta"), F.col("reason")
    g = (t.stock_movements.join(t.products.select("product_id"), "product_id", "left_semi")
         .groupBy("product_id")
         .agg(F.count(F.lit(1)).cast("bigint").alias("movements"),
              F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast("bigint").alias("units_in"),
              F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0)).cast("bigint").alias("units_out"),
              F.sum(d).cast("bigint").alias("net_delta"),
              F.coalesce(F.sum(F.when(reason == "RESTOCK", d)), F.lit(0)).cast("bigint").alias("restocked"),
              F.coalesce(F.sum(F.when(reason == "CUSTOMER_RETURN", d)), F.lit(0)).cast("bigint").alias("returned"),
              F.coalesce(F.sum(F.when(reason.isin("DAMAGE", "SHRINKAGE"), -d)), F.lit(0)).cast("bigint").alias("lost"),
              F.coalesce(F.sum(F.when(reason == "RECOUNT", d)), F.lit(0)).cast("bigint").alias("recount_delta"),
              F.max("moved_at").alias("last_moved_at")))
    return g


# Reference SQL (DuckDB) at the default parameters, for tests.
REFRESH_ORDER_TOTALS_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.channel,
       CAST(CASE WHEN l.order_id IS NOT NULL THEN l.total ELSE o.total_amount END AS DECIMAL(22,2)) AS total_amount
FROM order_headers o LEFT JOIN (SELECT order_id, sum(round({NET}, 2)) AS total FROM {ITEMS} i GROUP BY 1) l
  ON l.order_id = o.order_id"""

RECORD_PAYMENTS_SQL = """
WITH todo AS (SELECT o.order_id, o.total_amount FROM order_headers o WHERE o.status = 'COMPLETED'
              AND NOT EXISTS (SELECT 1 FROM payments y WHERE y.order_id = o.order_id))
SELECT * FROM payments
UNION ALL
SELECT (SELECT max(payment_id) FROM payments) + row_number() OVER (ORDER BY order_id), order_id, DATE '2026-09-04',
       total_amount, 'UPI', 'PAID' FROM todo"""

_LATEST = f"""(SELECT order_id, arg_max(new_status, (changed_at, history_id)) AS new_status FROM {HIST} GROUP BY 1)"""

SET_ORDER_STATUS_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_date, coalesce(h.new_status, o.status) AS status, o.channel, o.total_amount
FROM order_headers o LEFT JOIN {_LATEST} h ON h.order_id = o.order_id"""

CONSUME_STOCK_SQL = f"""
SELECT p.product_id, p.product_name, p.category, p.price, p.cost_price,
       CAST(CASE WHEN d.demand IS NOT NULL AND d.demand <= p.stock THEN p.stock - d.demand ELSE p.stock END AS INT) AS stock,
       p.is_active
FROM products p LEFT JOIN (SELECT product_id, sum(quantity) AS demand FROM {ITEMS} i
                           WHERE order_id IN (SELECT order_id FROM order_headers WHERE status = 'PLACED') GROUP BY 1) d
  ON d.product_id = p.product_id"""

REPRICE_UNSOLD_SQL = """
SELECT product_id, product_name, category,
       CASE WHEN stock > 100 AND product_id NOT IN (SELECT product_id FROM order_items)
            THEN CAST(round(price * 1.10, 2) AS DECIMAL(12,2)) ELSE price END AS price,
       cost_price, stock, is_active
FROM products"""

RESTOCK_SQL = """
SELECT p.product_id, p.product_name, p.category, p.price, p.cost_price,
       CAST(CASE WHEN m.d IS NOT NULL AND p.stock + m.d >= 0 THEN p.stock + m.d ELSE p.stock END AS INT) AS stock,
       p.is_active
FROM products p LEFT JOIN (SELECT product_id, sum(delta) AS d FROM (SELECT DISTINCT * FROM stock_movements) GROUP BY 1) m
  ON m.product_id = p.product_id"""

DELETE_ORDERS_SQL = """
WITH gone AS (SELECT order_id, customer_id FROM order_headers WHERE status = 'CANCELLED' AND order_date < DATE '2024-01-01'),
     kept AS (SELECT * FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM gone)),
     lost AS (SELECT DISTINCT customer_id FROM gone WHERE customer_id NOT IN (SELECT customer_id FROM kept))
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_before,
       (SELECT count(*) FROM customers WHERE customer_id IN (SELECT customer_id FROM lost)) AS rows_removed,
       (SELECT count(*) FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM lost)) AS rows_after
UNION ALL SELECT 'order_headers', (SELECT count(*) FROM order_headers), (SELECT count(*) FROM gone), (SELECT count(*) FROM kept)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items),
       (SELECT count(*) FROM order_items WHERE order_id IN (SELECT order_id FROM gone)),
       (SELECT count(*) FROM order_items WHERE order_id NOT IN (SELECT order_id FROM gone))
UNION ALL SELECT 'payments', (SELECT count(*) FROM payments),
       (SELECT count(*) FROM payments WHERE order_id IN (SELECT order_id FROM gone)),
       (SELECT count(*) FROM payments WHERE order_id NOT IN (SELECT order_id FROM gone))"""

STOCK_MOVEMENT_SUMMARY_SQL = """
SELECT product_id, count(*) AS movements, CAST(coalesce(sum(delta) FILTER (WHERE delta > 0), 0) AS BIGINT) AS units_in,
       CAST(coalesce(sum(-delta) FILTER (WHERE delta < 0), 0) AS BIGINT) AS units_out,
       CAST(sum(delta) AS BIGINT) AS net_delta,
       CAST(coalesce(sum(delta) FILTER (WHERE reason = 'RESTOCK'), 0) AS BIGINT) AS restocked,
       CAST(coalesce(sum(delta) FILTER (WHERE reason = 'CUSTOMER_RETURN'), 0) AS BIGINT) AS returned,
       CAST(coalesce(sum(-delta) FILTER (WHERE reason IN ('DAMAGE', 'SHRINKAGE')), 0) AS BIGINT) AS lost,
       CAST(coalesce(sum(delta) FILTER (WHERE reason = 'RECOUNT'), 0) AS BIGINT) AS recount_delta,
       max(moved_at) AS last_moved_at
FROM (SELECT DISTINCT * FROM stock_movements) m
WHERE product_id IN (SELECT product_id FROM products) GROUP BY product_id"""

REFERENCE_SQL = {
    "stock_movement_summary": STOCK_MOVEMENT_SUMMARY_SQL,
    "refresh_order_totals": REFRESH_ORDER_TOTALS_SQL, "record_payments": RECORD_PAYMENTS_SQL,
    "set_order_status": SET_ORDER_STATUS_SQL, "consume_stock": CONSUME_STOCK_SQL,
    "reprice_unsold": REPRICE_UNSOLD_SQL, "restock": RESTOCK_SQL, "delete_orders": DELETE_ORDERS_SQL,
}
