"""Loading raw files into clean tables with a quarantine.

Each of the five core files is read with its declared schema. Exact repeats
are kept once. A row is quarantined, with the first rule it breaks, when a
required column is NULL, a text is too long, a value rule fails, its key is
already held by a row with a lower first column, or its parent row is
missing or quarantined. Parents are cleaned before children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.functions.ordering import freeze
from shopledger.operators.quality import value_rules
from shopledger.sources import schemas as S
from shopledger.sources.tables import read_table, table_path

#: Extra unique keys per table besides the first column.
ALT_KEYS = {"customers": [["email"]], "order_items": [["order_id", "product_id"]]}

#: Parent references per table: child column and parent table.
PARENTS = {
    "order_headers": [("customer_id", "customers")],
    "order_items": [("order_id", "order_headers"), ("product_id", "products")],
    "payments": [("order_id", "order_headers")],
}


def row_rule_failure(table: str, earliest_signup=S.EARLIEST_SIGNUP) -> Column:
    """The first broken row-level rule of ``table`` (NULL if none), in a fixed order."""
    checks: list[tuple[str, Column]] = []
    optional = S.NULLABLE.get(table, set())
    for f in S.SCHEMAS[table].fields:
        if f.name not in optional:
            checks.append((f"not_null:{f.name}", F.col(f.name).isNull()))
    for col, limit in S.LENGTH_LIMITS.get(table, {}).items():
        checks.append((f"length:{col}", F.length(col) > limit))
    for name, rule in value_rules(earliest_signup).get(table, {}).items():
        checks.append((f"rule:{name}", ~rule))
    expr = None
    for name, cond in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _first_holder_failure(df: DataFrame, table: str) -> DataFrame:
    """Mark rows whose declared key is already held by a row with a lower first column."""
    key = S.KEYS[table]
    for cols in [[key]] + ALT_KEYS.get(table, []):
        if cols == [key]:
            continue  # repeated first columns are exact copies, removed earlier
        holder = F.min(key).over(Window.partitionBy(*cols))
        flag = F.when(F.col("_why").isNull() & (F.col(key) > holder), F.lit(f"duplicate_key:{','.join(cols)}"))
        df = df.withColumn("_why", F.coalesce(F.col("_why"), flag))
    return df


def clean_table(spark: SparkSession, raw: DataFrame, table: str, clean_parents: dict[str, DataFrame],
                earliest_signup=S.EARLIEST_SIGNUP) -> tuple[DataFrame, DataFrame]:
    """Split one raw table into clean rows and quarantined rows (with ``broken_rule``)."""
    key = S.KEYS[table]
    unique = raw.dropDuplicates([key]) if table in ("order_items", "payments") else raw.dropDuplicates()
    marked = unique.withColumn("_why", row_rule_failure(table, earliest_signup))
    passing = marked.where(F.col("_why").isNull())
    failing = marked.where(F.col("_why").isNotNull())
    # Key holders are decided among rows that pass the row rules.
    passing = _first_holder_failure(passing, table)
    marked = passing.unionByName(failing)
    for col, parent in PARENTS.get(table, []):
        keys = clean_parents[parent].select(F.col(S.KEYS[parent]).alias(col)).withColumn(f"_has_{col}", F.lit(True))
        marked = marked.join(keys, col, "left")
        missing = F.col("_why").isNull() & F.col(f"_has_{col}").isNull()
        marked = marked.withColumn("_why", F.when(missing, F.lit(f"missing_parent:{col}")).otherwise(F.col("_why")))
        marked = marked.drop(f"_has_{col}")
    marked = freeze(marked)  # both outputs below read it once
    cols = S.SCHEMAS[table].fieldNames()
    clean = marked.where(F.col("_why").isNull()).select(*cols)
    quarantine = marked.where(F.col("_why").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("_why").alias("broken_rule"),
        F.to_json(F.struct(*cols)).alias("row_json"))
    return clean, quarantine


def load_raw_tables(spark: SparkSession, root: str, out_dir: str,
                    earliest_signup=S.EARLIEST_SIGNUP) -> DataFrame:
    """Read, de-duplicate, validate and write the five core tables under ``out_dir``.

    Writes ``out_dir/<table>`` (clean rows) and ``out_dir/quarantine``
    (rejected rows with their table and first broken rule). Returns one row
    per table: rows_read, repeats_dropped, rows_loaded, rows_quarantined.
    """
    clean: dict[str, DataFrame] = {}
    stats = []
    for i, table in enumerate(S.CORE_TABLES):
        raw = read_table(spark, table_path(root, table), table)
        good, bad = clean_table(spark, raw, table, clean, earliest_signup)
        good.write.mode("overwrite").parquet(f"{out_dir}/{table}")
        bad.write.mode("overwrite" if i == 0 else "append").parquet(f"{out_dir}/quarantine")
        clean[table] = spark.read.parquet(f"{out_dir}/{table}")
        # Rows read and distinct rows in one pass over the file.
        copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
        counts = copies.agg(F.sum("_n").alias("read"), F.count(F.lit(1)).alias("unique")).first()
        read_n, unique_n = int(counts["read"] or 0), int(counts["unique"] or 0)
        loaded = clean[table].count()
        stats.append((table, read_n, read_n - unique_n, loaded, unique_n - loaded))
    return spark.createDataFrame(stats, "table_name string, rows_read bigint, repeats_dropped bigint, "
                                        "rows_loaded bigint, rows_quarantined bigint")


def clean_frames(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The clean tables written by ``load_raw_tables``."""
    return {t: spark.read.parquet(f"{out_dir}/{t}") for t in S.CORE_TABLES}
