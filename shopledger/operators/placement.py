"""Admitting new orders: batch ingestion and sequential order placement.

``ingest_orders`` admits each new order with all its lines or not at all.

``place_orders`` settles order requests as if one after another in
``request_id`` order against catalogue stock. Checks that do not depend on
stock run on all requests at once. The stock check runs in rounds: a
request is accepted when every line still fits after all earlier undecided
requests, and rejected when a line does not fit in what is left. Both decisions are final, and the
earliest undecided request is always decided, so the rounds end with the
sequential answer. Only products whose total demand exceeds their stock
can reject anything, so only their lines take part in the rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.functions import money as M
from shopledger.functions.dates import utc_date
from shopledger.functions.ordering import freeze, global_row_number
from shopledger.operators.changes import allocate_ids
from shopledger.sources import schemas as S
from shopledger.sources.tables import RetailTables

def check_orders(products: DataFrame, customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``orders`` with ``line_count``, ``lines_total`` (lines rounded each) and ``reason``, the first rule an order breaks."""
    known = products.select("product_id", F.lit(True).alias("_known"))
    checked = lines.join(known, "product_id", "left")
    bad_line = ~(F.col("_known").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") >= 0)
                 & (F.col("discount_pct") >= 0) & (F.col("discount_pct") < 1))
    per_order = (checked.groupBy("order_id")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"),
                      F.max(F.coalesce(bad_line, F.lit(True))).alias("_bad_line"),
                      (F.count(F.lit(1)) > F.countDistinct("product_id")).alias("_repeated"),
                      F.sum(F.round(M.net_amount(), 2)).alias("lines_total")))
    known_customers = customers.select("customer_id", F.lit(True).alias("_customer"))
    h = orders.join(known_customers, "customer_id", "left").join(per_order, "order_id", "left")
    bad_header = ~(F.col("status").isin(*S.ORDER_STATUSES) & F.col("channel").isin(*S.CHANNELS))
    reason = (F.when(F.col("_customer").isNull(), "unknown_customer")
              .when(F.coalesce(bad_header, F.lit(True)), "bad_header")
              .when(F.coalesce(F.col("_bad_line"), F.lit(False)), "bad_line")
              .when(F.coalesce(F.col("_repeated"), F.lit(False)), "repeated_product"))
    return (h.withColumn("reason", reason).drop("_customer", "_bad_line", "_repeated")
            .withColumn("line_count", F.coalesce("line_count", F.lit(0))).withColumn("lines_total", F.coalesce("lines_total", F.lit(0))))


def append_orders(t: RetailTables, admitted: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """The order, line and payment tables with ``admitted`` orders of ``check_orders``, each paid in full."""
    admitted = admitted.withColumn("total_amount", F.col("lines_total").cast("decimal(12,2)")).select(*S.ORDER_HEADERS.fieldNames())
    admitted_lines = lines.join(admitted.select("order_id"), "order_id", "left_semi")
    payments = admitted.select("order_id", F.col("order_date").alias("payment_date"),
                               F.col("total_amount").alias("amount"), F.lit("UPI").alias("method"),
                               F.lit("PAID").alias("payment_status"))
    payments = allocate_ids(payments, t.payments_raw, "payment_id", [F.col("order_id").asc()])
    return {
        "order_headers": t.orders.unionByName(admitted),
        "order_items": t.items_raw.unionByName(admitted_lines.select(*S.ORDER_ITEMS.fieldNames())),
        "payments": t.payments_raw.unionByName(payments.select(*S.PAYMENTS.fieldNames())),
    }


def ingest_orders(t: RetailTables, new_orders: DataFrame, new_items: DataFrame) -> dict[str, DataFrame]:
    """Validate a batch of new orders with their lines and admit the valid ones whole.

    Returns ``outcome`` (order_id, admitted, reason, total_amount,
    line_count), ``order_headers``, ``order_items`` and ``payments`` after
    the append, and ``rejects`` (rejected headers with their reason).
    """
    # Stored once: all five results read the batch, and finding its lines may take a pass over every line there is.
    lines = freeze(new_items.join(new_orders.select("order_id"), "order_id", "left_semi").dropDuplicates(["order_item_id"]))
    h = freeze(check_orders(t.products, t.customers, new_orders, lines).withColumn("admitted", F.col("reason").isNull()))
    total = F.when(F.col("admitted"), F.col("lines_total")).cast(M.SUM_MONEY)
    return {
        "outcome": h.select("order_id", "admitted", "reason", total.alias("total_amount"), "line_count"),
        **append_orders(t, h.where("admitted"), lines),
        "rejects": h.where("NOT admitted").select(*S.ORDER_HEADERS.fieldNames(), "reason"),
    }


def request_lines(requests: DataFrame) -> DataFrame:
    """One row per (request, position): product_id and quantity, matched by position."""
    z = requests.select("request_id", F.posexplode(F.arrays_zip("product_ids", "quantities")).alias("pos", "z"))
    return z.select("request_id", "pos", F.col("z.product_ids").alias("product_id"),
                    F.col("z.quantities").alias("quantity"))


def static_checks(requests: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per request: the first failing reason that does not depend on stock (NULL if none)."""
    lines = request_lines(requests)
    cat = products.select("product_id", "is_active")
    checked = lines.join(cat, "product_id", "left")
    per = (checked.groupBy("request_id")
           .agg(F.max(~F.coalesce(F.col("is_active"), F.lit(False))).alias("_unavailable"),
                F.max(F.coalesce(F.col("quantity"), F.lit(0)) <= 0).alias("_bad_qty"),
                (F.count(F.lit(1)) > F.countDistinct("product_id")).alias("_twice")))
    known = customers.select("customer_id", F.lit(True).alias("_customer"))
    r = requests.join(known, "customer_id", "left").join(per, "request_id", "left")
    reason = (F.when(F.size("product_ids") != F.size("quantities"), "unequal_arrays")
              .when(F.col("_customer").isNull(), "unknown_customer")
              .when(F.coalesce(F.col("_unavailable"), F.lit(False)), "product_unavailable")
              .when(F.coalesce(F.col("_bad_qty"), F.lit(False)) | F.coalesce(F.col("_twice"), F.lit(False)),
                    "bad_quantity"))
    return r.select("request_id", reason.alias("reason"))


#: Request ids per chunk of a running sum.
CHUNK_IDS = 50_000


def _running_before(lines: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` over earlier requests' lines of the same product.

    Lines are summed within chunks of request ids and shifted by the totals of
    the chunks before, so a popular product is spread over many tasks.
    """
    chunked = lines.withColumn("_chunk", F.floor(F.col("request_id") / CHUNK_IDS))
    within = Window.partitionBy("product_id", "_chunk").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("product_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = (chunked.groupBy("product_id", "_chunk").agg(F.sum(value).alias("_total"))
              .select("product_id", "_chunk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_shift")))
    return (chunked.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0))).join(totals, ["product_id", "_chunk"])
            .withColumn(name, F.col("_shift") + F.col("_within")).drop("_chunk", "_within", "_shift"))


def settle_stock(spark: SparkSession, lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Decide requests whose lines compete for stock; returns (request_id, accepted).

    ``lines`` holds (request_id, product_id, quantity) of requests that
    passed every other check; ``stock`` holds (product_id, stock). Each round
    takes its decided requests out of the lines and the accepted ones' units
    off the stock. That never harms an earlier open request: a request is
    accepted only if it fits after all earlier ones, open ones included.
    """
    open_lines = lines.join(stock, "product_id")
    decided = spark.createDataFrame([], "request_id bigint, accepted boolean")
    while True:
        asked = _running_before(open_lines, "quantity", "_before")
        fits = F.min(F.col("quantity") + F.col("_before") <= F.col("stock"))
        fails = F.max(F.col("quantity") > F.col("stock"))
        verdict = asked.groupBy("request_id").agg(F.when(fits, True).when(fails, False).alias("accepted"))
        left = Observation()  # counted while the round is stored, so that no job of its own looks for open requests
        judged = freeze(open_lines.join(verdict, "request_id").observe(left, F.count_if(F.col("accepted").isNull()).alias("open")))
        decided = decided.unionByName(judged.where("accepted IS NOT NULL").select("request_id", "accepted").distinct())
        if not left.get["open"]:
            return decided
        used = judged.where("accepted").groupBy("product_id").agg(F.sum("quantity").alias("_used"))
        open_lines = judged.where("accepted IS NULL").join(used, "product_id", "left").select(
            "request_id", "product_id", "quantity", (F.col("stock") - F.coalesce("_used", F.lit(0))).alias("stock"))


def _largest_ids(t: RetailTables) -> dict[str, int]:
    """The largest id of each table that placed orders add to (0 for an empty table), read in one job."""
    tables = {"order_id": t.orders, "order_item_id": t.items_raw, "payment_id": t.payments_raw}
    largest = [df.agg(F.lit(key).alias("key"), F.max(key).alias("id")) for key, df in tables.items()]
    return {row["key"]: int(row["id"] or 0) for row in reduce(DataFrame.unionByName, largest).collect()}


def place_orders(t: RetailTables, requests: DataFrame | None = None, stock: DataFrame | None = None,
                 id_floor: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Settle order requests in request order against stock.

    ``stock`` (product_id, stock) defaults to the catalogue's. Returns
    ``outcome`` (request_id, accepted, reason, total_amount), the new
    ``order_headers``, ``order_items``, ``payments`` rows, the updated
    ``stock`` and ``rejects``. New ids continue from the largest existing
    ``order_id``, ``order_item_id`` and ``payment_id``, or from ``id_floor``
    when given (as a streaming run does between batches).
    """
    spark = t.spark
    requests = t.order_requests if requests is None else requests
    stock = t.products.select("product_id", "stock") if stock is None else stock
    checks = freeze(static_checks(requests, t.customers, t.products))
    valid = checks.where(F.col("reason").isNull()).select("request_id")
    prices = t.products.select("product_id", "price")
    lines = freeze(request_lines(requests).join(valid, "request_id", "left_semi").join(prices, "product_id")
                   .select("request_id", "product_id", "quantity", "price"))
    demand = lines.groupBy("product_id").agg(F.sum("quantity").alias("_demand"))
    tight = demand.join(stock, "product_id").where(F.col("_demand") > F.col("stock")).select("product_id")
    contested = lines.drop("price").join(tight, "product_id", "left_semi")
    decisions = settle_stock(spark, contested, stock)
    totals = lines.groupBy("request_id").agg(F.round(F.sum(M.gross_amount("quantity", "price")), 2).alias("_total"))
    is_ok = F.col("reason").isNull() & F.coalesce(F.col("accepted"), F.lit(True))
    outcome = freeze(checks.join(decisions, "request_id", "left").join(totals, "request_id", "left").select(
        "request_id", is_ok.alias("accepted"), F.coalesce("reason", F.when(~is_ok, F.lit("insufficient_stock"))).alias("reason"),
        F.when(is_ok, F.coalesce("_total", F.lit(0))).cast(M.SUM_MONEY).alias("total_amount")))
    priced = lines.join(outcome.where("accepted"), "request_id", "left_semi")

    used = priced.groupBy("product_id").agg(F.sum("quantity").alias("_used"))
    new_stock = stock.join(used, "product_id", "left").select(
        "product_id", (F.col("stock") - F.coalesce(F.col("_used"), F.lit(0))).cast("int").alias("stock"))

    # One numbering of the accepted requests gives both the order and the payment ids.
    ok = requests.join(outcome.where(F.col("accepted")).select("request_id", "total_amount"), "request_id")
    ok = global_row_number(ok, [F.col("request_id").asc()], "_n")
    if id_floor is None:
        id_floor = _largest_ids(t)
    top_order, top_item, top_payment = (F.lit(id_floor[k]) for k in ("order_id", "order_item_id", "payment_id"))
    headers = ok.select("request_id", (F.col("_n") + top_order).cast("bigint").alias("order_id"),
                        (F.col("_n") + top_payment).cast("bigint").alias("_payment_id"),
                        "customer_id", utc_date("requested_at").alias("order_date"),
                        F.lit("PLACED").alias("status"), F.coalesce(F.col("channel"), F.lit("WEB")).alias("channel"),
                        F.col("total_amount").cast("decimal(12,2)").alias("total_amount"),
                        F.coalesce(F.col("method"), F.lit("UPI")).alias("_method"))
    new_lines = priced.join(headers.select("request_id", "order_id"), "request_id").select(
        "request_id", "product_id", "quantity", F.col("price").alias("unit_price"),
        F.lit(0).cast("decimal(5,4)").alias("discount_pct"), "order_id")
    new_lines = global_row_number(new_lines, [F.col("request_id").asc(), F.col("product_id").asc()], "_n")
    new_lines = new_lines.withColumn("order_item_id", (F.col("_n") + top_item).cast("bigint"))
    pays = headers.select(F.col("_payment_id").alias("payment_id"), "order_id", F.col("order_date").alias("payment_date"),
                          F.col("total_amount").alias("amount"), F.col("_method").alias("method"),
                          F.lit("PENDING").alias("payment_status"))
    rejects = requests.join(outcome.where(~F.col("accepted")).select("request_id", "reason"), "request_id")
    return {
        "outcome": outcome,
        "order_headers": headers.select(*S.ORDER_HEADERS.fieldNames()),
        "order_items": new_lines.select(*S.ORDER_ITEMS.fieldNames()),
        "payments": pays.select(*S.PAYMENTS.fieldNames()),
        "stock": new_stock,
        "rejects": rejects,
        "ids": _next_floor(id_floor, headers, new_lines),
    }


def _next_floor(floor: dict[str, int], headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: the largest ids after this settlement, where the next one continues."""
    added = headers.select("order_id", F.col("_payment_id").alias("payment_id")).unionByName(lines.select("order_item_id"), allowMissingColumns=True)
    return added.agg(*[F.coalesce(F.max(key), F.lit(floor[key])).cast("bigint").alias(key) for key in ("order_id", "order_item_id", "payment_id")])
