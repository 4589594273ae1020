"""Streaming jobs over the payments feed, the status audit log, order lines
and order requests.

Each job is a Structured Streaming query with a checkpoint folder, so a
stopped job resumes from its saved progress. Exact repeats are dropped by
key in the stream's state; aggregates run in update mode and are upserted
into a ``KeyedStore`` by ``foreachBatch``; every write of a micro-batch
either overwrites that batch's own folder or upserts whole values, so a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions import money as M
from shopledger.functions.sqltext import HIST, ITEMS, NET, PAYS
from shopledger.operators.placement import place_orders
from shopledger.sources import schemas as S
from shopledger.sources.tables import RetailTables
from shopledger.streaming.store import KeyedStore


def _start(stream: DataFrame, checkpoint: str, batch_fn, mode: str = "append", trigger_once: bool = True):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).foreachBatch(batch_fn)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Payments feed -> deduplicated payments table with a quarantine.
def payments_ingest_stream(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str):
    """Start the ingest query: distinct rows; refused rows (bad status, negative amount) to a quarantine."""
    distinct = feed.dropDuplicates(["payment_id"])
    ok = F.col("payment_status").isin(*S.PAYMENT_STATUSES) & (F.col("amount") >= 0)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.withColumn("_ok", F.coalesce(ok, F.lit(False)))
        batch.where("_ok").drop("_ok").write.mode("overwrite").parquet(f"{out}/table/epoch={epoch}")
        batch.where(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch}")

    return _start(distinct, checkpoint, write_batch)


def read_ingested_payments(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(S.PAYMENTS).parquet(f"{out}/table").select(*S.PAYMENTS.fieldNames())


# Payments feed -> net cash per payment day.
DAILY_CASH = T.StructType([
    T.StructField("payment_date", T.DateType()), T.StructField("paid", T.DecimalType(22, 2)),
    T.StructField("refunded", T.DecimalType(22, 2)), T.StructField("payments", T.LongType())])


def daily_cash_stream(spark: SparkSession, feed: DataFrame, store: KeyedStore, checkpoint: str):
    """Start the daily cash query; late payments update their own day."""
    st = F.col("payment_status")
    money = feed.dropDuplicates(["payment_id"]).where(st.isin("PAID", "REFUNDED"))
    days = (money.groupBy("payment_date")
            .agg(F.sum(F.when(st == "PAID", F.col("amount")).otherwise(F.lit(0))).cast("decimal(22,2)").alias("paid"),
                 F.sum(F.when(st == "REFUNDED", F.col("amount")).otherwise(F.lit(0))).cast("decimal(22,2)")
                 .alias("refunded"),
                 F.count(F.lit(1)).alias("payments")))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        store.upsert(batch, epoch)

    return _start(days, checkpoint, write_batch, mode="update")


def read_daily_cash(store: KeyedStore) -> DataFrame:
    d = store.read()
    return d.select("payment_date", "paid", "refunded",
                    (F.col("paid") - F.col("refunded")).cast(M.DIFF_MONEY).alias("net_cash"),
                    F.col("payments").cast("bigint"))


# Status audit log -> current status per order.
CURRENT_STATUS = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("current_status", T.StringType()),
    T.StructField("last_changed_at", T.TimestampType()), T.StructField("changes", T.LongType())])


def status_current_stream(spark: SparkSession, feed: DataFrame, store: KeyedStore, checkpoint: str):
    """Start the current-status query: the latest row by time (then id) wins, whatever the arrival order."""
    rows = feed.dropDuplicates(["history_id"])
    latest = (rows.groupBy("order_id")
              .agg(F.max(F.struct("changed_at", "history_id", "new_status")).alias("_top"),
                   F.count(F.lit(1)).alias("changes")))
    out = latest.select("order_id", F.col("_top.new_status").alias("current_status"),
                        F.col("_top.changed_at").alias("last_changed_at"), "changes")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        store.upsert(batch, epoch)

    return _start(out, checkpoint, write_batch, mode="update")


# Order lines stream -> stored order totals.
ORDER_TOTALS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("total_amount", T.DecimalType(22, 2))])


def order_totals_stream(feed: DataFrame, store: KeyedStore, checkpoint: str):
    """Start the totals query: each order touched by new lines gets the sum of its rounded lines.

    Only totals are stored, so a micro-batch never reads the order table.
    """
    lines = feed.dropDuplicates(["order_item_id"])
    totals = lines.groupBy("order_id").agg(F.sum(F.round(M.net_amount(), 2)).cast(M.SUM_MONEY).alias("total_amount"))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        store.upsert(batch, epoch)

    return _start(totals, checkpoint, write_batch, mode="update")


def read_order_totals(orders: DataFrame, store: KeyedStore) -> DataFrame:
    """``orders`` with their totals in step with the lines; orders without a line keep theirs, unknown orders are left out."""
    fresh = store.read().select("order_id", F.col("total_amount").alias("_fresh"))
    total = F.coalesce("_fresh", F.col("total_amount").cast(M.SUM_MONEY))
    return orders.join(fresh, "order_id", "left").withColumn("total_amount", total).select(*S.ORDER_HEADERS.fieldNames())


# Order requests stream -> settled one by one in request order, batch by batch.
def place_orders_stream(spark: SparkSession, t: RetailTables, feed: DataFrame, work: str, checkpoint: str):
    """Start the settlement query; stock and new ids carry over from batch to batch.

    Batch ``n`` starts from the stock and the largest ids written by batch
    ``n - 1`` (the catalogue's and the tables' for the first) and writes its
    outcome, new rows, stock and ids into its own folder, so a replayed
    batch rewrites identical files. Requests must arrive in request order: a
    batch that holds an earlier request than one already settled ends the
    query with an error, as the request can no longer have its turn.
    """
    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        first, last = batch.agg(F.min("request_id"), F.max("request_id")).first()
        if epoch == 0:
            stock = t.products.select("product_id", "stock")
            floor = None
        else:
            stock = spark.read.parquet(f"{work}/epoch={epoch - 1}/stock")
            floor = spark.read.parquet(f"{work}/epoch={epoch - 1}/ids").first().asDict()
            settled = floor["request_id"]
            if None not in (first, settled) and first <= settled:
                raise ValueError(f"request {first} arrived after request {settled} was settled; requests must arrive in order")
            last = settled if last is None else last
        res = place_orders(t, requests=batch, stock=stock, id_floor=floor)
        res["ids"] = res["ids"].withColumn("request_id", F.lit(last).cast("bigint"))
        for name in ("outcome", "order_headers", "order_items", "payments", "stock", "rejects", "ids"):
            res[name].write.mode("overwrite").parquet(f"{work}/epoch={epoch}/{name}")
        batch.unpersist()

    return _start(feed, checkpoint, write_batch)


def read_stream_outcomes(spark: SparkSession, work: str) -> DataFrame:
    """Outcome rows of every settled batch."""
    schema = "request_id bigint, accepted boolean, reason string, total_amount decimal(22,2)"
    return spark.read.schema(schema).option("basePath", work).parquet(f"{work}/epoch=*/outcome") \
        .select("request_id", "accepted", "reason", "total_amount")


# Reference SQL (DuckDB): the final tables equal these batch queries over the whole feeds.
PAYMENTS_STREAM_INGEST_SQL = f"""
SELECT * FROM {PAYS} WHERE payment_status IN ('PAID', 'PENDING', 'FAILED', 'REFUNDED') AND amount >= 0"""

PAYMENTS_STREAM_DAILY_CASH_SQL = f"""
SELECT payment_date, CAST(coalesce(sum(amount) FILTER (WHERE payment_status = 'PAID'), 0) AS DECIMAL(22,2)) AS paid,
       CAST(coalesce(sum(amount) FILTER (WHERE payment_status = 'REFUNDED'), 0) AS DECIMAL(22,2)) AS refunded,
       CAST(coalesce(sum(amount) FILTER (WHERE payment_status = 'PAID'), 0)
            - coalesce(sum(amount) FILTER (WHERE payment_status = 'REFUNDED'), 0) AS DECIMAL(23,2)) AS net_cash,
       count(*) AS payments
FROM {PAYS} WHERE payment_status IN ('PAID', 'REFUNDED') GROUP BY payment_date"""

STATUS_STREAM_CURRENT_SQL = f"""
SELECT order_id, arg_max(new_status, (changed_at, history_id)) AS current_status, max(changed_at) AS last_changed_at,
       count(*) AS changes
FROM {HIST} GROUP BY order_id"""

ORDER_TOTALS_STREAM_REFRESH_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.channel,
       CAST(coalesce(l.total, o.total_amount) AS DECIMAL(22,2)) AS total_amount
FROM order_headers o LEFT JOIN (SELECT order_id, sum(round({NET}, 2)) AS total FROM {ITEMS} i GROUP BY 1) l
  ON l.order_id = o.order_id"""

REFERENCE_SQL = {
    "payments_stream_ingest": PAYMENTS_STREAM_INGEST_SQL, "payments_stream_daily_cash": PAYMENTS_STREAM_DAILY_CASH_SQL,
    "status_stream_current": STATUS_STREAM_CURRENT_SQL, "order_totals_stream_refresh": ORDER_TOTALS_STREAM_REFRESH_SQL,
}
