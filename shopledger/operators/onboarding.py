"""Taking on new accounts together with their first orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions import money as M
from shopledger.functions.ordering import freeze
from shopledger.operators.placement import append_orders, check_orders
from shopledger.sources import schemas as S
from shopledger.sources.tables import RetailTables


def onboard_customers(t: RetailTables, new_customers: DataFrame, new_orders: DataFrame, new_items: DataFrame) -> dict[str, DataFrame]:
    """Admit each new customer with all their orders and lines, or nothing of it.

    One faulty line refuses its order, and one faulty order its customer with
    everything they bring. An email address belongs to an existing account or
    to the new one with the lowest id, but a customer with a faulty account or
    order leaves it to the next.

    Returns ``outcome`` (customer_id, admitted, reason, orders, order_lines,
    total_amount), the ``customers``, ``order_headers``, ``order_items`` and
    ``payments`` tables after the append, and ``refused`` (refused customers
    with their reason).
    """
    orders = new_orders.join(new_customers.select("customer_id"), "customer_id", "left_semi")
    lines = new_items.join(orders.select("order_id"), "order_id", "left_semi").dropDuplicates(["order_item_id"])
    checked = freeze(check_orders(t.products, new_customers, orders, lines))
    brought = checked.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("line_count").alias("order_lines"), F.sum("lines_total").alias("_total"),
        F.count("reason").alias("_bad_orders"))

    limits = S.LENGTH_LIMITS["customers"]
    too_long = [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits.items()]
    bad_account = F.col("city").isNull() | ~F.coalesce(F.col("email").like("%@%.%"), F.lit(False))
    for check in too_long:
        bad_account |= check
    fault = F.when(bad_account, "bad_account").when(F.col("_bad_orders") > 0, "bad_order")
    judged = freeze(new_customers.join(brought, "customer_id", "left").withColumn("reason", fault))

    # One row per address: the account that holds it, or the first faultless one that asks for it.
    holders = t.customers.select("email", F.lit(None).cast("bigint").alias("asks")).unionByName(
        judged.where("reason IS NULL").select("email", F.col("customer_id").alias("asks")))
    holders = holders.groupBy("email").agg(F.min("asks").alias("_first"), F.max(F.col("asks").isNull()).alias("_held"))
    taken = F.col("_held") | (F.col("_first") < F.col("customer_id"))
    settled = freeze(judged.join(holders, "email", "left").withColumn("reason", F.coalesce("reason", F.when(taken, "email_taken"))))

    admitted = settled.where("reason IS NULL")
    columns = S.CUSTOMERS.fieldNames()
    total = F.when(F.col("reason").isNull(), F.coalesce("_total", F.lit(0))).cast(M.SUM_MONEY)
    return {
        "outcome": settled.select("customer_id", F.col("reason").isNull().alias("admitted"), "reason", F.coalesce("orders", F.lit(0)).alias("orders"),
                                  F.coalesce("order_lines", F.lit(0)).alias("order_lines"), total.alias("total_amount")),
        "customers": t.customers.unionByName(admitted.select(*columns)),
        **append_orders(t, checked.join(admitted.select("customer_id"), "customer_id", "left_semi"), lines),
        "refused": settled.where("reason IS NOT NULL").select(*columns, "reason"),
    }
