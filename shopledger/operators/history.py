"""Order status audit, status timelines and the type 2 price history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import money as M
from shopledger.functions.dates import utc_date
from shopledger.functions.ordering import global_row_number
from shopledger.functions.sqltext import HIST, ratio
from shopledger.operators.changes import allocate_ids, latest_status_changes
from shopledger.sources.schemas import OPEN_END, ORDER_STATUSES
from shopledger.sources.tables import RetailTables

DEFAULT_CHANGED_AT = dt.datetime(2026, 9, 4, tzinfo=dt.timezone.utc)


def order_status_audit(t: RetailTables, changed_at=DEFAULT_CHANGED_AT, changed_by: str = "system",
                       changes: DataFrame | None = None) -> dict[str, DataFrame]:
    """Apply each order's latest logged status and log every real change.

    Returns ``audit`` (one row per order whose status really changes),
    ``order_headers`` (the updated table) and ``order_status_history`` (the
    log with the audit rows appended under new ids).
    """
    changes = latest_status_changes(t) if changes is None else changes
    joined = t.orders.join(changes, "order_id", "left")
    real = joined.where(F.col("_new_status").isNotNull() & ~F.col("_new_status").eqNullSafe(F.col("status")))
    audit = real.select("order_id", F.col("status").alias("old_status"), F.col("_new_status").alias("new_status"),
                        F.lit(changed_at).cast("timestamp").alias("changed_at"),
                        F.lit(changed_by).alias("changed_by"))
    orders = joined.select("order_id", "customer_id", "order_date",
                           F.coalesce(F.col("_new_status"), F.col("status")).alias("status"),
                           "channel", "total_amount")
    logged = allocate_ids(audit, t.history_raw, "history_id", [F.col("order_id").asc()])
    history = t.history_raw.unionByName(logged.select(*t.history_raw.columns))
    return {"audit": audit, "order_headers": orders, "order_status_history": history}


def order_status_timeline(t: RetailTables) -> DataFrame:
    """Per order with history: first time logged as shipped, completed, cancelled, returned."""
    st = F.col("new_status")

    def first(status):
        return F.min(F.when(st == status, F.col("changed_at")))

    per = (t.history.groupBy("order_id")
           .agg(first("SHIPPED").alias("shipped_at"), first("COMPLETED").alias("completed_at"),
                first("CANCELLED").alias("cancelled_at"), first("RETURNED").alias("returned_at"),
                F.count(F.lit(1)).cast("bigint").alias("changes")))
    out = t.orders.select("order_id", "order_date").join(per, "order_id")
    days = F.datediff(utc_date("completed_at"), F.col("order_date")).cast("int")
    return out.select("order_id", "shipped_at", "completed_at", "cancelled_at", "returned_at", "changes",
                      days.alias("days_to_complete"))


def fulfilment_lead_times(t: RetailTables) -> DataFrame:
    """Per channel: how long logged orders took from order date to completion, and from shipping to completion.

    Uses the first logged COMPLETED and SHIPPED times per order (exact
    repeats once). ``orders_completed`` counts orders with a logged
    completion; the shipping lead covers those also logged as shipped.
    Means are whole days (UTC dates) to one place, half away from zero.
    """
    timeline = order_status_timeline(t).where(F.col("completed_at").isNotNull())
    channel = t.orders.select("order_id", "channel")
    ship_days = F.datediff(utc_date("completed_at"), utc_date("shipped_at"))
    g = (timeline.join(channel, "order_id").groupBy("channel")
         .agg(F.count(F.lit(1)).cast("bigint").alias("orders_completed"),
              F.sum("days_to_complete").alias("_order_days"),
              F.max("days_to_complete").alias("longest_days_to_complete"),
              F.count("shipped_at").cast("bigint").alias("orders_shipped_first"),
              F.sum(ship_days).alias("_ship_days")))
    return g.select("channel", "orders_completed",
                    M.rounded_ratio("_order_days", "orders_completed", 1, type_="double").alias("avg_days_to_complete"),
                    "longest_days_to_complete", "orders_shipped_first",
                    M.rounded_ratio("_ship_days", "orders_shipped_first", 1, type_="double")
                    .alias("avg_days_ship_to_complete"))


def accepted_price_changes(t: RetailTables, start=dt.date(2023, 1, 1)) -> DataFrame:
    """Price changes that apply: known product, price > 0 and not below cost, dated after
    ``start``; of several on one product and day the highest change id."""
    p = t.products.select("product_id", "cost_price")
    ok = (t.price_changes.join(p, "product_id")
          .where((F.col("new_price") > 0) & (F.col("new_price") >= F.col("cost_price"))
                 & (F.col("effective_date") > F.lit(start))))
    return (ok.groupBy("product_id", "effective_date")
            .agg(F.max_by("new_price", "change_id").alias("new_price")))


def scd2_seed(products: DataFrame, valid_from=dt.date(2023, 1, 1)) -> DataFrame:
    """One open, current version per product from ``valid_from`` (keys allocated in product order)."""
    seeded = products.select("product_id", F.lit(valid_from).cast("date").alias("valid_from"),
                             F.lit(OPEN_END).alias("valid_to"), "price", "cost_price", "product_name", "category",
                             F.lit(True).alias("is_current"))
    return global_row_number(seeded, [F.col("product_id").asc()], "product_sk")


def price_versions(t: RetailTables, start=dt.date(2023, 1, 1)) -> DataFrame:
    """Every product's prices with the days on which they hold, from ``start`` on; both dates are inclusive."""
    opening = t.products.select("product_id", F.lit(start).cast("date").alias("valid_from"), "price")
    changes = accepted_price_changes(t, start).select(
        "product_id", F.col("effective_date").alias("valid_from"), F.col("new_price").alias("price"))
    # One product has few versions, so a per-product window stays small.
    by_product = Window.partitionBy("product_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(by_product)
    return (opening.unionByName(changes)
            .withColumn("valid_to", F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END)))
            .withColumn("is_current", nxt.isNull()))


def price_history_scd2(t: RetailTables, start=dt.date(2023, 1, 1)) -> dict[str, DataFrame]:
    """Type 2 price history of every product, and the catalogue at its current prices.

    Each product opens a version at ``start``; every accepted change closes
    the current version the day before it and opens a new one. Returns
    ``versions`` and ``products``.
    """
    attrs = t.products.select("product_id", "product_name", "category", "cost_price")
    versions = price_versions(t, start).join(attrs, "product_id")
    versions = global_row_number(versions, [F.col("product_id").asc(), F.col("valid_from").asc()], "product_sk")
    versions = versions.select("product_id", "valid_from", "valid_to", "price", "cost_price", "product_name",
                               "category", "is_current", F.col("product_sk").cast("bigint"))
    current = versions.where(F.col("is_current")).select("product_id", F.col("price").alias("_current"))
    products = t.products.join(current, "product_id", "left").select(
        *[F.coalesce(F.col("_current"), F.col("price")).alias("price") if c == "price" else c
          for c in t.products.columns])
    return {"versions": versions, "products": products}


def check_status_log(t: RetailTables) -> DataFrame:
    """Orders whose status log cannot be right: their faulty rows, and the first one.

    Each row of an order, by time and id, must start from the status that the
    row before it set. Returns order_id, faulty_rows, first_history_id,
    first_changed_at and first_fault.
    """
    along = Window.partitionBy("order_id").orderBy("changed_at", "history_id")
    before = F.lag("new_status").over(along)
    fault = (F.when(~F.coalesce(F.col("new_status").isin(ORDER_STATUSES), F.lit(False)), "unknown_status")
             .when(F.col("old_status") == F.col("new_status"), "no_change")
             .when(F.col("old_status").isin("CANCELLED", "RETURNED"), "reopened")
             .when(F.col("old_status").isNull() | (before != F.col("old_status")), "broken_chain"))
    faulty = t.history.withColumn("fault", fault).where("fault IS NOT NULL")
    first = F.min(F.struct("changed_at", "history_id", "fault"))
    return faulty.groupBy("order_id").agg(F.count(F.lit(1)).alias("faulty_rows"), first.alias("_first")).select(
        "order_id", "faulty_rows", F.col("_first.history_id").alias("first_history_id"),
        F.col("_first.changed_at").alias("first_changed_at"), F.col("_first.fault").alias("first_fault"))


# Reference SQL (DuckDB) at the default parameters, for tests.
ORDER_STATUS_AUDIT_SQL = f"""
SELECT o.order_id, o.status AS old_status, h.new_status, TIMESTAMP '2026-09-04 00:00:00' AS changed_at,
       'system' AS changed_by
FROM order_headers o
JOIN (SELECT order_id, arg_max(new_status, (changed_at, history_id)) AS new_status FROM {HIST} GROUP BY 1) h
  ON h.order_id = o.order_id
WHERE o.status IS DISTINCT FROM h.new_status"""

ORDER_STATUS_TIMELINE_SQL = f"""
SELECT o.order_id, h.shipped_at, h.completed_at, h.cancelled_at, h.returned_at, h.changes,
       CAST(CAST(h.completed_at AS DATE) - o.order_date AS INT) AS days_to_complete
FROM order_headers o JOIN (
  SELECT order_id, min(changed_at) FILTER (WHERE new_status = 'SHIPPED') AS shipped_at,
         min(changed_at) FILTER (WHERE new_status = 'COMPLETED') AS completed_at,
         min(changed_at) FILTER (WHERE new_status = 'CANCELLED') AS cancelled_at,
         min(changed_at) FILTER (WHERE new_status = 'RETURNED') AS returned_at, count(*) AS changes
  FROM {HIST} GROUP BY 1) h ON h.order_id = o.order_id"""

PRICE_HISTORY_SCD2_SQL = """
WITH ok AS (SELECT c.product_id, c.effective_date AS valid_from, arg_max(c.new_price, c.change_id) AS price
            FROM price_changes c JOIN products p ON p.product_id = c.product_id
            WHERE c.new_price > 0 AND c.new_price >= p.cost_price AND c.effective_date > DATE '2023-01-01'
            GROUP BY 1, 2),
     v AS (SELECT product_id, DATE '2023-01-01' AS valid_from, price FROM products UNION ALL SELECT * FROM ok),
     w AS (SELECT v.*, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS nxt FROM v)
SELECT w.product_id, w.valid_from, coalesce(CAST(w.nxt - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to,
       w.price, p.cost_price, p.product_name, p.category, w.nxt IS NULL AS is_current,
       row_number() OVER (ORDER BY w.product_id, w.valid_from) AS product_sk
FROM w JOIN products p ON p.product_id = w.product_id"""

FULFILMENT_LEAD_TIMES_SQL = f"""
WITH tl AS ({ORDER_STATUS_TIMELINE_SQL}),
     w AS (SELECT o.channel, tl.days_to_complete, tl.shipped_at,
                  CAST(CAST(tl.completed_at AS DATE) - CAST(tl.shipped_at AS DATE) AS INT) AS ship_days
           FROM tl JOIN order_headers o ON o.order_id = tl.order_id WHERE tl.completed_at IS NOT NULL)
SELECT channel, count(*) AS orders_completed, {ratio("sum(days_to_complete)", "count(*)", 1)} AS avg_days_to_complete,
       max(days_to_complete) AS longest_days_to_complete, count(shipped_at) AS orders_shipped_first,
       {ratio("sum(ship_days)", "count(shipped_at)", 1)} AS avg_days_ship_to_complete
FROM w GROUP BY channel"""

CHECK_STATUS_LOG_SQL = f"""
WITH h AS (SELECT *, lag(new_status) OVER (PARTITION BY order_id ORDER BY changed_at, history_id) AS before FROM {HIST}),
     f AS (SELECT *, CASE WHEN new_status NOT IN ('PLACED', 'SHIPPED', 'COMPLETED', 'CANCELLED', 'RETURNED') THEN 'unknown_status'
                          WHEN old_status = new_status THEN 'no_change' WHEN old_status IN ('CANCELLED', 'RETURNED') THEN 'reopened'
                          WHEN old_status IS NULL OR old_status <> before THEN 'broken_chain' END AS fault FROM h)
SELECT order_id, count(*) AS faulty_rows, arg_min(history_id, (changed_at, history_id)) AS first_history_id, min(changed_at) AS first_changed_at,
       arg_min(fault, (changed_at, history_id)) AS first_fault
FROM f WHERE fault IS NOT NULL GROUP BY order_id"""

REFERENCE_SQL = {
    "check_status_log": CHECK_STATUS_LOG_SQL,
    "fulfilment_lead_times": FULFILMENT_LEAD_TIMES_SQL,
    "order_status_audit": ORDER_STATUS_AUDIT_SQL, "order_status_timeline": ORDER_STATUS_TIMELINE_SQL,
    "price_history_scd2": PRICE_HISTORY_SCD2_SQL,
}
