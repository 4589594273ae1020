"""Writing tables: stored monthly revenue, year-partitioned orders, clustered
layouts and CSV report folders.

Every writer takes its output path as an argument and writes only there;
none reads and overwrites the same path in one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopledger.functions import money as M
from shopledger.functions.dates import as_date, month_start
from shopledger.functions.sqltext import money_mean, month
from shopledger.sources.schemas import DEFAULTS, ORDER_HEADERS


def monthly_revenue_table(orders: DataFrame) -> DataFrame:
    """Completed orders per calendar month: orders, buyers, revenue and average order."""
    m = (orders.where(F.col("status") == "COMPLETED")
         .groupBy(month_start("order_date").alias("order_month"))
         .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
              F.countDistinct("customer_id").cast("bigint").alias("customers"),
              F.sum("total_amount").cast(M.SUM_MONEY).alias("revenue")))
    return m.withColumn("avg_order_value", M.mean_money("revenue", "orders"))


def materialize_monthly_revenue(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    """Store (replacing in full) the monthly completed revenue at ``path`` and read it back."""
    monthly_revenue_table(orders).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def partition_orders_by_year(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    """Rewrite orders into one folder per ``order_year``; returns the rewritten table."""
    # Each task writes its own rows per year; sorting bounds the files a task keeps open.
    (orders.withColumn("order_year", F.year("order_date").cast("int"))
     .sortWithinPartitions("order_year", "order_date")
     .write.mode("overwrite").partitionBy("order_year").parquet(path))
    return spark.read.parquet(path).select(*ORDER_HEADERS.fieldNames(), F.col("order_year").cast("int"))


def read_orders_between(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Orders dated in [start, end] from a year-partitioned folder.

    The year bounds are added to the date predicate so that only the
    folders of those years are listed and read.
    """
    start, end = as_date(start), as_date(end)
    df = spark.read.parquet(path)
    return df.where(F.col("order_year").between(start.year, end.year)
                    & F.col("order_date").between(F.lit(start), F.lit(end)))


#: Access keys of each table: rows are range partitioned and sorted on them so
#: that Parquet min/max statistics let filtered reads skip most files.
CLUSTER_KEYS = {
    "order_headers": ["status", "order_date"],
    "order_items": ["order_id"],
    "payments": ["order_id"],
    "customers": ["city", "customer_id"],
    "products": ["category", "product_id"],
}


def write_clustered(df: DataFrame, keys: list[str], path: str) -> None:
    """Write ``df`` range partitioned and sorted by ``keys``; every row is kept as it is."""
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: whether ``a`` and ``b`` hold the same multiset of rows (one shuffle)."""
    tagged = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    cols = [c for c in a.columns]
    diff = tagged.groupBy(*cols).agg(F.sum("_side").alias("_d")).where(F.col("_d") != 0)
    return diff.agg((F.count(F.lit(1)) == 0).alias("content_equal"))


def cluster_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Rewrite each table clustered by its access keys under ``root``; report row counts and equality."""
    rows = []
    for name, keys in CLUSTER_KEYS.items():
        src = tables[name]
        path = f"{root}/{name}"
        write_clustered(src, keys, path)
        out = spark.read.parquet(path)
        counts = src.agg(F.count(F.lit(1)).alias("rows_in")).first()["rows_in"]
        written = out.agg(F.count(F.lit(1)).alias("rows_out")).first()["rows_out"]
        equal = same_rows(src, out.select(*src.columns)).first()["content_equal"]
        rows.append((name, int(counts), int(written), bool(equal)))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint, content_equal boolean")


def write_csv_report(df: DataFrame, path: str) -> int:
    """Write one report as a CSV folder with a header line and return its number of rows.

    The report is computed once: its rows are counted as they are written. The
    files are read back; a count that differs is an error.

    Part files follow the DataFrame's partition order, so a sorted report
    stays sorted across them.
    """
    counted = Observation()
    df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("header", True).csv(path)
    rows = counted.get["rows"]
    written = df.sparkSession.read.option("header", True).option("multiLine", True).csv(path).count()
    if written != rows:
        raise ValueError(f"{path} holds {written} rows instead of {rows}")
    return rows



# Reference SQL (DuckDB) for the rewritten content, for tests.
MATERIALIZE_MONTHLY_REVENUE_SQL = f"""
SELECT {month("order_date")} AS order_month, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, {money_mean("sum(total_amount)", "count(*)")} AS avg_order_value
FROM order_headers WHERE status = 'COMPLETED' GROUP BY 1"""

PARTITION_ORDERS_BY_YEAR_SQL = "SELECT *, CAST(year(order_date) AS INT) AS order_year FROM order_headers"

CLUSTER_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_in, count(*) AS rows_out, true AS content_equal FROM {name}"
    for name in CLUSTER_KEYS)

REFERENCE_SQL = {
    "cluster_tables": CLUSTER_TABLES_SQL,
    "materialize_monthly_revenue": MATERIALIZE_MONTHLY_REVENUE_SQL,
    "partition_orders_by_year": PARTITION_ORDERS_BY_YEAR_SQL,
}


def append_rows(table: DataFrame, rows: DataFrame, path: str | None = None) -> DataFrame:
    """Append ``rows`` to ``table`` by column name, cast to the table's types.

    Columns missing from ``rows`` take the default declared for the column's
    name in the catalogue schema, else NULL. With ``path`` the cast rows are
    also appended to the table's files there.
    """
    aligned = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(DEFAULTS["products"].get(f.name))).cast(f.dataType).alias(f.name)
                            for f in table.schema.fields])
    if path is not None:
        aligned.write.mode("append").parquet(path)
    return table.unionByName(aligned)
