"""Price history checks, list prices against what sales earned, and cross-selling offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import money as M
from shopledger.functions.dates import days_between, month_start
from shopledger.functions.sqltext import ITEMS, NET, month, pct, ratio, rnd
from shopledger.operators.history import PRICE_HISTORY_SCD2_SQL, price_versions
from shopledger.sources.tables import RetailTables, deal_out, lines_of


def check_price_history(versions: DataFrame) -> DataFrame:
    """Products whose price versions have no or several current rows, overlaps, gaps or reversed dates.

    Both dates of a version are inclusive. A version that ends before it
    starts covers no day and is only counted as reversed.
    """
    sound = F.col("valid_to") >= F.col("valid_from")
    v = versions.select("product_id", "version_id", "is_current", (~sound).alias("reversed"),
                        F.when(sound, F.col("valid_from")).alias("start"), F.when(sound, F.col("valid_to")).alias("end"))
    # One product has few versions, so a per-product window stays small.
    by_start = Window.partitionBy("product_id").orderBy(F.col("start").asc_nulls_last(), "end", "version_id")
    covered = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    v = v.withColumns({"covered": covered, "following": F.lead("start").over(by_start)})
    overlaps = (F.col("covered") >= F.col("start")) | (F.col("following") <= F.col("end"))
    gap = F.greatest(days_between("covered", "start") - 1, F.lit(0))
    found = v.groupBy("product_id").agg(
        F.count_if("is_current").alias("current_versions"), F.count_if("reversed").alias("reversed_versions"),
        F.count_if(overlaps).alias("overlapping_versions"),
        F.coalesce(F.sum(F.when(F.col("covered").isNotNull() & F.col("start").isNotNull(), gap)), F.lit(0)).cast("bigint")
        .alias("missing_days"))
    return found.where("current_versions != 1 OR reversed_versions > 0 OR overlapping_versions > 0 OR missing_days > 0")


def list_price_realisation(t: RetailTables) -> DataFrame:
    """Per month and category: completed sales at list price, as charged and after discount.

    The list price is the one valid on the order date, so a later price
    change leaves earlier months as they are.
    """
    orders = t.orders.where("status = 'COMPLETED'").select("order_id", "order_date")
    prices = price_versions(t).select("product_id", "valid_from", "valid_to", F.col("price").alias("list_price"))
    lines = (lines_of(t, orders).join(orders, "order_id")
             .join(t.products.select("product_id", "category"), "product_id").join(prices, "product_id")
             .where("order_date BETWEEN valid_from AND valid_to"))
    sums = lines.groupBy(month_start("order_date").alias("month"), "category").agg(
        F.sum("quantity").alias("units"), F.sum(M.gross_amount("quantity", "list_price")).alias("_list"),
        F.sum(M.gross_amount()).alias("_charged"), F.sum(M.net_amount()).alias("_net"))
    return sums.select("month", "category", "units", M.round_money("_list").alias("list_value"),
                       M.round_money("_charged").alias("charged_value"), M.round_money("_net").alias("net_value"),
                       M.pct("_net", "_list").alias("realisation_pct"))


def cross_sell_offers(t: RetailTables, category: str = "Electronics", min_together: int = 4, k: int = 3) -> DataFrame:
    """For each product of ``category`` the ``k`` companions from elsewhere that promise most profit.

    The expected profit of a companion is its margin times the share of the
    product's orders that also hold it. Companions must be active, in stock
    and in at least ``min_together`` common orders.
    """
    inside = F.coalesce(F.col("category") == category, F.lit(False))
    margin = F.col("price") - F.col("cost_price")
    offered = F.expr("is_active AND stock > 0") & (margin > 0)
    goods = t.products.select("product_id", inside.alias("inside"), margin.alias("margin")).where(inside | offered)
    held = (t.items_raw.select("order_id", "product_id").join(goods, "product_id")
            .transform(deal_out, "order_id", rows=t.order_rows).dropDuplicates(["order_id", "product_id"]))
    anchors = held.where("inside").select("order_id", "product_id")
    companions = held.where("NOT inside").select("order_id", F.col("product_id").alias("companion_id"), "margin")
    together = (anchors.join(companions, "order_id").groupBy("product_id", "companion_id", "margin")
                .agg(F.count(F.lit(1)).alias("orders_together")).where(F.col("orders_together") >= min_together))
    # All companions of a product share its number of orders, so profit ranks as margin times common orders.
    profit = F.col("margin") * F.col("orders_together").cast("decimal(18,0)")
    best = Window.partitionBy("product_id").orderBy(profit.desc(), "companion_id")
    ranked = together.withColumn("rank_no", F.row_number().over(best)).where(F.col("rank_no") <= k)
    orders = anchors.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return ranked.join(orders, "product_id").select(
        "product_id", "rank_no", "companion_id", "orders_together", M.pct("orders_together", "orders").alias("confidence_pct"),
        M.rounded_ratio(profit, "orders", 2, type_=M.SUM_MONEY).alias("expected_profit"))


# Reference SQL (DuckDB) at the default parameters, for tests.
LIST_PRICE_REALISATION_SQL = f"""
WITH v AS ({PRICE_HISTORY_SCD2_SQL}),
     l AS (SELECT {month("o.order_date")} AS month, p.category, i.quantity AS units, i.quantity * v.price AS list,
                  i.quantity * i.unit_price AS charged, {NET} AS net
           FROM {ITEMS} i JOIN order_headers o ON o.order_id = i.order_id AND o.status = 'COMPLETED'
           JOIN products p ON p.product_id = i.product_id
           JOIN v ON v.product_id = i.product_id AND o.order_date BETWEEN v.valid_from AND v.valid_to)
SELECT month, category, CAST(sum(units) AS BIGINT) AS units, {rnd("sum(list)")} AS list_value,
       {rnd("sum(charged)")} AS charged_value, {rnd("sum(net)")} AS net_value, {pct("sum(net)", "sum(list)")} AS realisation_pct
FROM l GROUP BY 1, 2"""

CROSS_SELL_OFFERS_SQL = f"""
WITH h AS (SELECT DISTINCT i.order_id, p.* FROM order_items i JOIN products p ON p.product_id = i.product_id),
     a AS (SELECT * FROM h WHERE category = 'Electronics'),
     n AS (SELECT product_id, count(*) AS orders FROM a GROUP BY 1),
     c AS (SELECT a.product_id, h.product_id AS companion_id, count(*) AS orders_together, max(h.price - h.cost_price) AS margin
           FROM a JOIN h ON h.order_id = a.order_id
           WHERE h.category IS DISTINCT FROM 'Electronics' AND h.is_active AND h.stock > 0 AND h.price > h.cost_price
           GROUP BY 1, 2 HAVING count(*) >= 4),
     r AS (SELECT c.*, n.orders, row_number() OVER (PARTITION BY product_id ORDER BY margin * orders_together DESC, companion_id) AS rank_no
           FROM c JOIN n USING (product_id))
SELECT product_id, rank_no, companion_id, orders_together, {pct("orders_together", "orders")} AS confidence_pct,
       {ratio("margin * orders_together", "orders", 2, as_type="DECIMAL(22,2)")} AS expected_profit
FROM r WHERE rank_no <= 3"""

REFERENCE_SQL = {"list_price_realisation": LIST_PRICE_REALISATION_SQL, "cross_sell_offers": CROSS_SELL_OFFERS_SQL}
