"""Money still to collect or pay back, credits set against debts, and payments that arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import money as M
from shopledger.functions.dates import days_between, month_start, utc_date
from shopledger.functions.ordering import freeze
from shopledger.functions.sqltext import PAYS
from shopledger.operators.changes import allocate_ids
from shopledger.sources.schemas import DEFAULT_AS_OF, PAYMENTS
from shopledger.sources.tables import RetailTables, drop_repeats

#: Delivered or shipped orders owe their total; cancelled and returned ones owe nothing.
OWED = ["COMPLETED", "SHIPPED"]
NOT_OWED = ["CANCELLED", "RETURNED"]


def order_balances(t: RetailTables) -> DataFrame:
    """Orders whose net collected money differs from what is due.

    A positive balance is still to collect, a negative one to pay back. Open
    orders are left out: nothing is due for them yet.
    """
    due = F.when(F.col("status").isin(OWED), F.col("total_amount")).otherwise(F.lit(0)).cast("decimal(12,2)")
    orders = t.orders.where(F.col("status").isin(OWED + NOT_OWED)).select(
        "order_id", "customer_id", "status", due.alias("amount_due"))
    money_moved = drop_repeats(t.payments_raw.where(F.col("payment_status").isin("PAID", "REFUNDED")), "payment_id", "order_id", t.order_rows)
    signed = F.when(F.col("payment_status") == "PAID", F.col("amount")).otherwise(-F.col("amount"))
    collected = money_moved.groupBy("order_id").agg(F.sum(signed).cast(M.DIFF_MONEY).alias("net_collected"))
    return (orders.join(collected, "order_id", "left")
            .withColumn("net_collected", F.coalesce("net_collected", F.lit(0).cast(M.DIFF_MONEY)))
            .withColumn("balance", (F.col("amount_due") - F.col("net_collected")).cast("decimal(24,2)"))
            .where("balance != 0"))


#: Credits and debts of a customer that are matched in one task, on average.
MATCHED_TOGETHER = 1000


def allocate_credits(t: RetailTables, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Settle each customer's oldest debts with their oldest credits.

    Laid end to end in order of date and id, a customer's credits cover the
    cents from 0 to their total, and so do the debts. Where a credit and a debt
    cover the same cents, that money moves. The range is cut into sections
    that are matched apart, so an account with very many orders is spread over
    many tasks.

    Returns ``transfers`` (customer_id, from_order_id, to_order_id, amount)
    and the ``payments`` table with a refund of the credit order and a payment
    of the debt order for each, dated ``as_of``.
    """
    open_orders = order_balances(t).join(t.orders.select("order_id", "order_date"), "order_id")
    spans = open_orders.select("customer_id", "order_id", "order_date", (F.col("balance") > 0).alias("debt"),
                               (F.abs("balance") * 100).cast("bigint").alias("cents"))
    within = Window.partitionBy("customer_id", "debt", "order_date").orderBy("order_id")
    earlier = Window.partitionBy("customer_id", "debt").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = spans.groupBy("customer_id", "debt", "order_date").agg(F.sum("cents").alias("_day")).select(
        "customer_id", "debt", "order_date", F.coalesce(F.sum("_day").over(earlier), F.lit(0)).alias("_shift"))
    spans = freeze(spans.withColumn("_within", F.sum("cents").over(within)).join(days, ["customer_id", "debt", "order_date"])
                   .withColumn("end", F.col("_within") + F.col("_shift")).withColumn("start", F.col("end") - F.col("cents")))

    debts = F.coalesce(F.sum(F.when(F.col("debt"), F.col("cents"))), F.lit(0))
    credits = F.coalesce(F.sum(F.when(~F.col("debt"), F.col("cents"))), F.lit(0))
    limits = spans.groupBy("customer_id").agg(F.least(debts, credits).alias("moved"), F.count(F.lit(1)).alias("_n")).where("moved > 0")
    limits = limits.withColumn("width", F.ceil(F.col("moved") / F.ceil(F.col("_n") / MATCHED_TOGETHER)))
    cut = (spans.join(limits, "customer_id").where("start < moved").withColumn("end", F.least("end", "moved"))
           .withColumn("section", F.explode(F.sequence(F.floor(F.col("start") / F.col("width")), F.floor((F.col("end") - 1) / F.col("width")))))
           .withColumn("end", F.least("end", (F.col("section") + 1) * F.col("width"))))
    # From the last cent backwards, each end opens a piece that reaches down to the next end.
    down = Window.partitionBy("customer_id", "section").orderBy(F.col("end").desc(), "debt")
    so_far = down.rowsBetween(Window.unboundedPreceding, 0)
    pieces = cut.select(
        "customer_id", F.last(F.when(~F.col("debt"), F.col("order_id")), ignorenulls=True).over(so_far).alias("from_order_id"),
        F.last(F.when(F.col("debt"), F.col("order_id")), ignorenulls=True).over(so_far).alias("to_order_id"),
        (F.col("end") - F.coalesce(F.lead("end").over(down), F.col("section") * F.col("width"))).alias("cents")).where("cents > 0")
    transfers = freeze(pieces.groupBy("customer_id", "from_order_id", "to_order_id").agg(
        (F.sum("cents").cast("decimal(22,0)") / 100).cast("decimal(24,2)").alias("amount")))

    sides = F.explode(F.array(F.struct(F.col("from_order_id").alias("order_id"), F.lit("REFUNDED").alias("payment_status")),
                              F.struct(F.col("to_order_id").alias("order_id"), F.lit("PAID").alias("payment_status"))))
    booked = transfers.withColumn("_side", sides).select(
        "from_order_id", "to_order_id", "_side.*", F.lit(as_of).cast("date").alias("payment_date"),
        F.col("amount").cast("decimal(12,2)").alias("amount"), F.lit("WALLET").alias("method"))
    booked = allocate_ids(booked, t.payments_raw, "payment_id", [F.col("from_order_id"), F.col("to_order_id"), F.col("payment_status")])
    return {"transfers": transfers, "payments": t.payments_raw.unionByName(booked.select(*PAYMENTS.fieldNames()))}


def payment_lateness(t: RetailTables) -> DataFrame:
    """Per month of payment date: payments, how many came after a later-dated one, and the longest delay.

    A payment counts from its first arrival. It is late if any payment with a
    later date arrived before it.
    """
    first = t.load("payment_arrivals").groupBy("payment_id").agg(F.min("received_at").alias("arrived"))
    arrived = drop_repeats(t.payments_raw.select("payment_id", "payment_date"), "payment_id").join(first, "payment_id")
    # One row per calendar day, so the running minimum over later days stays tiny.
    later_days = Window.orderBy(F.col("payment_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = (arrived.groupBy("payment_date").agg(F.min("arrived").alias("first_of_day"))
            .select("payment_date", F.min("first_of_day").over(later_days).alias("overtaken_at")))
    late = F.col("overtaken_at") < F.col("arrived")
    return (arrived.join(days, "payment_date").groupBy(month_start("payment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("payments"), F.count_if(late).alias("late_payments"),
                 F.max(F.when(late, days_between("payment_date", utc_date(F.col("arrived"))))).alias("max_days_late")))


# Reference SQL (DuckDB), for tests.
ORDER_BALANCES_SQL = f"""
WITH paid AS (SELECT order_id, sum(CASE payment_status WHEN 'PAID' THEN amount WHEN 'REFUNDED' THEN -amount ELSE 0 END) AS net
              FROM {PAYS} GROUP BY 1),
     due AS (SELECT order_id, customer_id, status,
                    CASE WHEN status IN ('COMPLETED', 'SHIPPED') THEN total_amount ELSE 0 END AS amount_due
             FROM order_headers WHERE status IN ('COMPLETED', 'SHIPPED', 'CANCELLED', 'RETURNED'))
SELECT due.*, coalesce(net, 0) AS net_collected, amount_due - coalesce(net, 0) AS balance
FROM due LEFT JOIN paid USING (order_id) WHERE amount_due <> coalesce(net, 0)"""

REFERENCE_SQL = {"order_balances": ORDER_BALANCES_SQL}
