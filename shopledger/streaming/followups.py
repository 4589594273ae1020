"""Streaming jobs that watch for orders and payments someone has to follow up.

Rows may arrive in any order and more than once. Both jobs keep what they know
of an order in the stream's state and store whole results per order, so late
rows correct earlier results and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.streaming.store import KeyedStore

_DAY = 86_400_000_000  # microseconds

OVERDUE_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()), T.StructField("order_date", T.DateType()),
    T.StructField("deadline", T.TimestampType()), T.StructField("left_at", T.TimestampType()), T.StructField("overdue", T.BooleanType())])


def overdue_orders_stream(spark: SparkSession, orders: DataFrame, feed: DataFrame, store: KeyedStore, work: str, checkpoint: str,
                          days: int = 6):
    """Start the watch over the status log for orders that stay PLACED for more than ``days`` days.

    The latest time in the log is the present. As it moves on, each batch
    raises an alert for the orders whose deadline it has passed and that have
    not left PLACED so far. When an order leaves, also by a late row, its alert
    gets the time, or is withdrawn if the order left in time.
    """
    leaves = F.coalesce(F.col("new_status") != "PLACED", F.lit(True))
    seen = feed.groupBy("order_id").agg(F.min(F.when(leaves, F.col("changed_at"))).alias("left_at"), F.max("changed_at").alias("last_at"))
    deadline = F.timestamp_micros((F.unix_date("order_date") + days).cast("bigint") * _DAY)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        before = spark.read.parquet(f"{work}/present/batch={epoch - 1}").first()["present"] if epoch else None
        latest = batch.agg(F.max(F.unix_micros("last_at"))).first()[0]
        present = max((at for at in (before, latest) if at is not None), default=None)

        left = batch.where("left_at IS NOT NULL").select("order_id", "left_at")
        moved = orders.join(left, "order_id").withColumn("deadline", deadline).withColumn("overdue", F.col("left_at") > F.col("deadline"))
        changed = moved.select(*OVERDUE_ORDERS.fieldNames())
        if present is not None:
            # A deadline is a midnight, so the orders that have just become due are those of certain dates.
            passed = F.col("order_date") <= F.date_from_unix_date(F.lit((present - 1) // _DAY - days))
            if before is not None:
                passed &= F.col("order_date") > F.date_from_unix_date(F.lit((before - 1) // _DAY - days))
            waiting = orders.where(passed & (F.col("status") == "PLACED")).join(left, "order_id", "left_anti").join(
                store.rows_before(epoch).where("left_at IS NOT NULL"), "order_id", "left_anti")
            changed = changed.unionByName(waiting.withColumn("deadline", deadline).withColumn("left_at", F.lit(None).cast("timestamp"))
                                          .withColumn("overdue", F.lit(True)).select(*OVERDUE_ORDERS.fieldNames()))
        store.upsert(changed, epoch)
        spark.createDataFrame([(present,)], "present bigint").write.mode("overwrite").parquet(f"{work}/present/batch={epoch}")
        batch.unpersist()

    return (seen.writeStream.option("checkpointLocation", checkpoint).outputMode("update").foreachBatch(write_batch)
            .trigger(availableNow=True).start())


def read_overdue_orders(store: KeyedStore) -> DataFrame:
    """The alerts that stand: ``left_at`` is NULL while the order is still waiting."""
    return store.read().where("overdue").drop("overdue")


RETRY_SESSIONS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("sessions", T.ArrayType(T.StructType([
        T.StructField("started_at", T.TimestampType()), T.StructField("last_attempt_at", T.TimestampType()),
        T.StructField("attempts", T.LongType()), T.StructField("failed_attempts", T.LongType()), T.StructField("paid", T.BooleanType())])))])


def payment_retry_stream(payments: DataFrame, feed: DataFrame, store: KeyedStore, checkpoint: str, gap_hours: int = 48):
    """Start grouping payment attempts into sessions as they arrive.

    A payment counts from its first arrival. Attempts of an order belong to one
    session while each arrives at most ``gap_hours`` after the one before, so a
    late arrival can extend a session or join two. The sessions of every order
    that a batch touches are worked out anew from its few attempts.
    """
    attempts = payments.where(F.col("payment_status").isin("PAID", "PENDING", "FAILED")).select("payment_id", "order_id", "payment_status")
    arrivals = feed.join(attempts, "payment_id").groupBy("order_id").agg(
        F.collect_set(F.struct("payment_id", "payment_status", "received_at")).alias("arrivals"))
    along = Window.partitionBy("order_id").orderBy("at", "payment_id")
    pause = F.unix_micros("at") - F.unix_micros(F.lag("at").over(along))
    failed = F.col("payment_status") == "FAILED"

    def write_batch(batch: DataFrame, epoch: int) -> None:
        first = batch.select("order_id", F.inline("arrivals")).groupBy("order_id", "payment_id", "payment_status").agg(F.min("received_at").alias("at"))
        numbered = first.withColumn("_new", F.when(pause > gap_hours * 3_600_000_000, 1).otherwise(0)).withColumn("_session", F.sum("_new").over(along))
        sessions = numbered.groupBy("order_id", "_session").agg(
            F.min("at").alias("started_at"), F.max("at").alias("last_attempt_at"), F.count(F.lit(1)).alias("attempts"),
            F.count_if(failed).alias("failed_attempts"), F.bool_or(F.col("payment_status") == "PAID").alias("paid")).where("failed_attempts > 0")
        fields = F.struct("started_at", "last_attempt_at", "attempts", "failed_attempts", "paid")
        store.upsert(sessions.groupBy("order_id").agg(F.collect_list(fields).alias("sessions")), epoch)

    return (arrivals.writeStream.option("checkpointLocation", checkpoint).outputMode("update").foreachBatch(write_batch)
            .trigger(availableNow=True).start())


def read_retry_sessions(store: KeyedStore) -> DataFrame:
    """One row per session with a failed attempt."""
    return store.read().select("order_id", F.inline("sessions"))


# Reference SQL (DuckDB): the final tables equal these batch queries over the whole feeds.
OVERDUE_ORDERS_STREAM_SQL = """
WITH l AS (SELECT order_id, min(changed_at) AS left_at FROM order_status_history WHERE new_status <> 'PLACED' GROUP BY 1),
     d AS (SELECT o.*, CAST(order_date + 6 AS TIMESTAMP) AS deadline, left_at FROM order_headers o LEFT JOIN l USING (order_id))
SELECT order_id, customer_id, order_date, deadline, left_at FROM d
WHERE CAST(left_at AS TIMESTAMP) > deadline OR (left_at IS NULL AND status = 'PLACED'
      AND deadline < (SELECT CAST(max(changed_at) AS TIMESTAMP) FROM order_status_history))"""

PAYMENT_RETRY_STREAM_SQL = """
WITH a AS (SELECT payment_id, min(received_at) AS came FROM payment_arrivals GROUP BY 1),
     p AS (SELECT DISTINCT order_id, payment_id, payment_status, came FROM payments JOIN a USING (payment_id)
           WHERE payment_status IN ('PAID', 'PENDING', 'FAILED')),
     n AS (SELECT *, coalesce(came - lag(came) OVER w > INTERVAL 48 HOUR, false) AS new FROM p WINDOW w AS (PARTITION BY order_id ORDER BY came, payment_id)),
     s AS (SELECT *, sum(new::INT) OVER (PARTITION BY order_id ORDER BY came, payment_id) AS session FROM n)
SELECT order_id, min(came) AS started_at, max(came) AS last_attempt_at, count(*) AS attempts,
       count(*) FILTER (WHERE payment_status = 'FAILED') AS failed_attempts, bool_or(payment_status = 'PAID') AS paid
FROM s GROUP BY order_id, session HAVING count(*) FILTER (WHERE payment_status = 'FAILED') > 0"""

REFERENCE_SQL = {"overdue_orders_stream": OVERDUE_ORDERS_STREAM_SQL, "payment_retry_stream": PAYMENT_RETRY_STREAM_SQL}
