"""Reading the retail tables with their declared schemas.

``RetailTables`` opens each Parquet file once with an explicit schema (no
inference) and offers de-duplicated views of the tables whose rows can arrive
twice. A repeated row always repeats its key, and each repeated table is
clustered by ``order_id`` before de-duplication so the
same shuffle also serves the join that usually follows. Stock movements are
de-duplicated on their own key: grouping them by product would put a popular
product's movements into one task.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.sources import schemas as S


#: So many order lines and payments can be joined, sorted and summed in one task within a few hundred MB.
ROWS_PER_TASK = 750_000
#: A catalogue or customer list of up to so many rows, a few MB, is sent whole to the tasks that look up its rows.
SMALL_TABLE = 50_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table file into its declared schema.

    Columns the file lacks take their declared default (stock 0, is_active
    true, discount_pct 0) or NULL.
    """
    schema = S.SCHEMAS[name]
    present = set(spark.read.parquet(path).schema.fieldNames())
    df = spark.read.schema(schema).parquet(path)
    defaults = S.DEFAULTS.get(name, {})
    missing = [f for f in schema.fields if f.name not in present and f.name in defaults]
    if missing:
        df = df.withColumns({f.name: F.lit(defaults[f.name]).cast(f.dataType) for f in missing})
    return df


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``."""
    return read_table(spark, table_path(root, name), name)


def deal_out(df: DataFrame, *columns: str, rows: int) -> DataFrame:
    """Hash-partition ``df`` by ``columns``, so that tasks stay small however large the tables grow.

    There are at least ``spark.sql.shuffle.partitions`` partitions, and more
    where ``rows``, the size of the tables that meet, would give each over
    ``ROWS_PER_TASK``. With the number given, Spark does not merge partitions
    by their compressed size: order lines compress so well that a task would
    get millions of them.
    """
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(configured, math.ceil(rows / ROWS_PER_TASK)), *columns)


def drop_repeats(df: DataFrame, key: str, cluster: str | None = None, rows: int = 0) -> DataFrame:
    """Keep one row per key value (repeated rows are exact copies).

    With ``cluster`` the rows are first dealt out by that column, as
    ``deal_out`` does for tables of ``rows`` rows. This is also the
    de-duplication's distribution, so a later join or grouping on ``cluster``
    needs no second shuffle.
    """
    if cluster is None:
        return df.dropDuplicates([key])
    return deal_out(df, cluster, rows=rows).dropDuplicates([cluster, key])


class RetailTables:
    """Lazy handles on the retail tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def load(self, name: str) -> DataFrame:
        return load_table(self.spark, self.root, name)

    @cached_property
    def products(self) -> DataFrame:
        return self.load("products")

    @cached_property
    def customers(self) -> DataFrame:
        return self.load("customers")

    @cached_property
    def orders(self) -> DataFrame:
        return self.load("order_headers")

    @cached_property
    def items_raw(self) -> DataFrame:
        return self.load("order_items")

    @cached_property
    def payments_raw(self) -> DataFrame:
        return self.load("payments")

    @cached_property
    def history_raw(self) -> DataFrame:
        return self.load("order_status_history")

    @cached_property
    def price_changes(self) -> DataFrame:
        return self.load("price_changes")

    @cached_property
    def order_requests(self) -> DataFrame:
        return self.load("order_requests")

    @cached_property
    def stock_movements_raw(self) -> DataFrame:
        return self.load("stock_movements")

    @cached_property
    def order_rows(self) -> int:
        """Order lines and payments together, repeats included.

        Parquet files state their row counts, so no column is read. Both tables
        are dealt out by this one figure and meet without another shuffle.
        """
        return self.items_raw.select("order_id").unionAll(self.payments_raw.select("order_id")).count()

    @cached_property
    def few_products(self) -> bool:
        return self.products.count() <= SMALL_TABLE

    @cached_property
    def few_customers(self) -> bool:
        return self.customers.count() <= SMALL_TABLE

    @cached_property
    def items(self) -> DataFrame:
        """Order lines with exact repeats removed."""
        return drop_repeats(self.items_raw, "order_item_id", cluster="order_id", rows=self.order_rows)

    @cached_property
    def payments(self) -> DataFrame:
        """Payments with exact repeats removed."""
        return drop_repeats(self.payments_raw, "payment_id", cluster="order_id", rows=self.order_rows)

    @cached_property
    def history(self) -> DataFrame:
        """Status audit log with exact repeats removed."""
        return drop_repeats(self.history_raw, "history_id", cluster="order_id", rows=self.history_raw.count())

    @cached_property
    def stock_movements(self) -> DataFrame:
        """Stock movements with exact repeats removed."""
        return drop_repeats(self.stock_movements_raw, "movement_id")


class FrameTables(RetailTables):
    """RetailTables over DataFrames already in hand (e.g. cleaned or changed tables).

    Frames cut from the tables ``whole`` take their size from there, which saves counting them.
    """

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame], whole: RetailTables | None = None):
        super().__init__(spark, "")
        self.frames = frames
        self.whole = whole

    @cached_property
    def order_rows(self) -> int:
        return self.whole.order_rows if self.whole else super().order_rows

    @cached_property
    def few_products(self) -> bool:
        return self.whole.few_products if self.whole else super().few_products

    @cached_property
    def few_customers(self) -> bool:
        return self.whole.few_customers if self.whole else super().few_customers

    def load(self, name: str) -> DataFrame:
        return self.frames[name]


def look_up(df: DataFrame, table: DataFrame, key: str, few: bool, how: str = "inner") -> DataFrame:
    """Join ``df`` with the much smaller ``table`` without sorting or collecting the rows of ``df``.

    With ``few`` rows the table is sent to every task, and no row of ``df``
    moves. Otherwise both are shuffled and each task hashes its share of the
    table, while the rows of ``df`` pass by; Spark can split those of a popular key.
    """
    return df.join(table.hint("broadcast" if few else "shuffle_hash"), key, how)


def with_products(t: RetailTables, lines: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
    """Order lines with columns of their products."""
    return look_up(lines, t.products.select("product_id", *columns), "product_id", t.few_products, how)


def by_order(t: RetailTables, lines: DataFrame) -> DataFrame:
    """Lines from ``with_products``, dealt out by order again if the look-up has moved them."""
    return lines if t.few_products else deal_out(lines, "order_id", rows=t.order_rows)


def rows_of(df: DataFrame, orders: DataFrame, rows: int) -> DataFrame:
    """The rows of ``df`` that belong to ``orders``.

    The order ids are dealt out, so that tasks stay small where both tables are
    shuffled for the join. Few orders are broadcast, and no row of ``df`` moves.
    """
    return df.join(deal_out(orders.select("order_id"), "order_id", rows=rows), "order_id", "left_semi")


def lines_of(t: RetailTables, orders: DataFrame) -> DataFrame:
    """The distinct lines of ``orders``: other orders' lines leave before repeats are removed."""
    return drop_repeats(rows_of(t.items_raw, orders, t.order_rows), "order_item_id", "order_id", t.order_rows)


def payments_of(t: RetailTables, orders: DataFrame) -> DataFrame:
    """The distinct payments of ``orders``."""
    return drop_repeats(rows_of(t.payments_raw, orders, t.order_rows), "payment_id", "order_id", t.order_rows)


def tables_of(t: RetailTables, orders: DataFrame) -> FrameTables:
    """The tables cut down to ``orders``: only their lines and payments are shuffled and freed of repeats."""
    return FrameTables(t.spark, {
        "products": t.products, "customers": t.customers, "order_headers": orders,
        "order_items": rows_of(t.items_raw, orders, t.order_rows),
        "payments": rows_of(t.payments_raw, orders, t.order_rows)}, whole=t)
