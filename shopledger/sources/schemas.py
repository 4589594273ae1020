"""Declared schemas, value lists and column rules of the retail tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
FRACTION = T.DecimalType(5, 4)

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("cost_price", MONEY),
    T.StructField("stock", T.IntegerType()),
    T.StructField("is_active", T.BooleanType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

ORDER_HEADERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("total_amount", MONEY),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount_pct", FRACTION),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("payment_date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("method", T.StringType()),
    T.StructField("payment_status", T.StringType()),
])

ORDER_STATUS_HISTORY = T.StructType([
    T.StructField("history_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("old_status", T.StringType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("changed_by", T.StringType()),
])

PRICE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("new_price", MONEY),
    T.StructField("effective_date", T.DateType()),
])

ORDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_ids", T.ArrayType(T.LongType())),
    T.StructField("quantities", T.ArrayType(T.IntegerType())),
    T.StructField("channel", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

STOCK_MOVEMENTS = T.StructType([
    T.StructField("movement_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("delta", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("moved_at", T.TimestampType()),
])

PAYMENT_ARRIVALS = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("payment_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

PRODUCT_VERSIONS = T.StructType([
    T.StructField("version_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("price", MONEY),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
])

DIM_PRODUCT_SCD2 = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("price", MONEY),
    T.StructField("cost_price", MONEY),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("is_current", T.BooleanType()),
    T.StructField("product_sk", T.LongType()),
])

#: File name of each table and its declared schema.
SCHEMAS = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "payments": PAYMENTS,
    "order_status_history": ORDER_STATUS_HISTORY,
    "price_changes": PRICE_CHANGES,
    "order_requests": ORDER_REQUESTS,
    "stock_movements": STOCK_MOVEMENTS,
    "payment_arrivals": PAYMENT_ARRIVALS,
    "product_versions": PRODUCT_VERSIONS,
}

#: The five core tables, in load order (parents before children).
CORE_TABLES = ["products", "customers", "order_headers", "order_items", "payments"]

#: First column of each table: its key, also used to break ties between rows.
KEYS = {
    "products": "product_id",
    "customers": "customer_id",
    "order_headers": "order_id",
    "order_items": "order_item_id",
    "payments": "payment_id",
    "order_status_history": "history_id",
    "price_changes": "change_id",
    "order_requests": "request_id",
    "stock_movements": "movement_id",
    "payment_arrivals": "arrival_id",
    "product_versions": "version_id",
}

#: Columns that take a default when a file lacks them.
DEFAULTS = {
    "products": {"stock": 0, "is_active": True},
    "order_items": {"discount_pct": 0},
}

#: Columns that may be NULL; every other column of the core tables is required.
NULLABLE = {"customers": {"phone"}}

# Allowed values, compared as exact text.
ORDER_STATUSES = ["PLACED", "SHIPPED", "COMPLETED", "CANCELLED", "RETURNED"]
CHANNELS = ["WEB", "MOBILE_APP", "STORE", "MARKETPLACE"]
PAYMENT_STATUSES = ["PAID", "PENDING", "FAILED", "REFUNDED"]
PAYMENT_METHODS = ["UPI", "CREDIT_CARD", "DEBIT_CARD", "NET_BANKING", "WALLET", "COD"]

#: Declared maximum length in characters of each text column.
LENGTH_LIMITS = {
    "customers": {"name": 100, "email": 150, "phone": 20, "city": 80, "state": 80},
    "products": {"product_name": 150, "category": 60},
    "order_headers": {"status": 20, "channel": 20},
    "payments": {"method": 30, "payment_status": 20},
}

#: Earliest accepted signup date.
EARLIEST_SIGNUP = dt.date(2020, 1, 1)

#: The as-of date the published reports use.
DEFAULT_AS_OF = dt.date(2026, 9, 4)

#: The open end of a current SCD2 version.
OPEN_END = dt.date(9999, 12, 31)
