"""Data-quality checks: nulls, keys, references, value rules, lengths and totals.

Parquet enforces none of the declared constraints, so each is a counting
job. Every check returns ``check_name, bad_rows``, one row per rule even
when nothing breaks it. All rules of one table are counted in one scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions import money as M
from shopledger.functions.sqltext import NET
from shopledger.sources import schemas as S
from shopledger.sources.tables import RetailTables

_CORE = {"products": "products", "customers": "customers", "order_headers": "orders",
         "order_items": "items_raw", "payments": "payments_raw"}


def _raw(t: RetailTables, table: str) -> DataFrame:
    return getattr(t, _CORE[table])


def _counts_to_rows(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """One aggregate over ``df`` with the named counts, turned into (check_name, bad_rows) rows."""
    names = list(counts)
    agg = df.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(f"c{i}") for i, c in enumerate(counts.values())])
    stack = ", ".join(f"'{n}', c{i}" for i, n in enumerate(names))
    return agg.selectExpr(f"stack({len(names)}, {stack}) as (check_name, bad_rows)")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(t: RetailTables) -> DataFrame:
    """NULL count of every required column of the five core tables."""
    frames = []
    for table in S.CORE_TABLES:
        optional = S.NULLABLE.get(table, set())
        cols = [f.name for f in S.SCHEMAS[table].fields if f.name not in optional]
        frames.append(_counts_to_rows(_raw(t, table), {f"{table}.{c}": F.count_if(F.col(c).isNull()) for c in cols}))
    return _union(frames)


#: Declared keys: table and column list.
UNIQUE_KEYS = [
    ("products", ["product_id"]), ("customers", ["customer_id"]), ("customers", ["email"]),
    ("order_headers", ["order_id"]), ("order_items", ["order_item_id"]),
    ("order_items", ["order_id", "product_id"]), ("payments", ["payment_id"]),
]


def check_unique(t: RetailTables) -> DataFrame:
    """Rows whose key value is held by more than one row, per declared key (NULL keys skipped)."""
    frames = []
    for table, cols in UNIQUE_KEYS:
        df = _raw(t, table).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        dup = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        frames.append(dup.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("bad_rows"))
                      .select(F.lit(f"{table}.{','.join(cols)}").alias("check_name"), "bad_rows"))
    return _union(frames)


#: Child column and parent table of each declared reference.
FOREIGN_KEYS = [
    ("order_headers", "customer_id", "customers"), ("order_items", "order_id", "order_headers"),
    ("order_items", "product_id", "products"), ("payments", "order_id", "order_headers"),
    ("order_status_history", "order_id", "order_headers"),
]


def _table(t: RetailTables, name: str) -> DataFrame:
    return t.history_raw if name == "order_status_history" else _raw(t, name)


def check_foreign_keys(t: RetailTables) -> DataFrame:
    """Child rows with a non-NULL reference to no parent row; repeats each count."""
    frames = []
    for child, col, parent in FOREIGN_KEYS:
        parents = _table(t, parent).select(F.col(S.KEYS[parent]).alias(col))
        orphans = _table(t, child).where(F.col(col).isNotNull()).join(parents, col, "left_anti")
        frames.append(orphans.agg(F.count(F.lit(1)).cast("bigint").alias("bad_rows"))
                      .select(F.lit(f"{child}.{col}").alias("check_name"), "bad_rows"))
    return _union(frames)


def value_rules(earliest_signup=S.EARLIEST_SIGNUP) -> dict[str, dict[str, Column]]:
    """The fifteen value rules per table: name to a condition that must not be false."""
    c = F.col
    return {
        "customers": {
            "email_format": c("email").like("%@%.%"),
            "signup_min": c("signup_date") >= F.lit(earliest_signup),
        },
        "products": {
            "price_positive": c("price") > 0,
            "cost_non_negative": c("cost_price") >= 0,
            "cost_le_price": c("cost_price") <= c("price"),
            "stock_non_negative": c("stock") >= 0,
        },
        "order_headers": {
            "status_valid": c("status").isin(*S.ORDER_STATUSES),
            "channel_valid": c("channel").isin(*S.CHANNELS),
            "total_non_negative": c("total_amount") >= 0,
        },
        "order_items": {
            "quantity_positive": c("quantity") > 0,
            "unit_price_non_negative": c("unit_price") >= 0,
            "discount_range": (c("discount_pct") >= 0) & (c("discount_pct") < 1),
        },
        "payments": {
            "status_valid": c("payment_status").isin(*S.PAYMENT_STATUSES),
            "method_valid": c("method").isin(*S.PAYMENT_METHODS),
            "amount_non_negative": c("amount") >= 0,
        },
    }


def check_rules(t: RetailTables, earliest_signup=S.EARLIEST_SIGNUP) -> DataFrame:
    """Rows breaking each value rule; a rule that is NULL (unknown) passes."""
    frames = []
    for table, rules in value_rules(earliest_signup).items():
        frames.append(_counts_to_rows(_raw(t, table), {f"{table}.{name}": F.count_if(~rule)
                                                       for name, rule in rules.items()}))
    return _union(frames)


def check_lengths(t: RetailTables) -> DataFrame:
    """Strings longer (in characters) than their declared limit; NULL passes."""
    frames = []
    for table, limits in S.LENGTH_LIMITS.items():
        frames.append(_counts_to_rows(_raw(t, table), {f"{table}.{col}": F.count_if(F.length(col) > n)
                                                       for col, n in limits.items()}))
    return _union(frames)


def _single(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("bad_rows")).select(
        F.lit(name).alias("check_name"), "bad_rows")


def orphan_order_items(t: RetailTables) -> DataFrame:
    """Order lines whose order is missing (repeats each count)."""
    return _single("orphan_order_items", t.items_raw.join(t.orders.select("order_id"), "order_id", "left_anti"))


def orphan_payments(t: RetailTables) -> DataFrame:
    """Payments whose order is missing (repeats each count)."""
    return _single("orphan_payments", t.payments_raw.join(t.orders.select("order_id"), "order_id", "left_anti"))


def orders_without_lines(t: RetailTables) -> DataFrame:
    """Order headers with no order line."""
    return _single("orders_without_lines",
                   t.orders.join(t.items_raw.select("order_id"), "order_id", "left_anti"))


def header_vs_lines(t: RetailTables, tolerance="0.01") -> DataFrame:
    """Orders whose stored total differs from the sum of rounded lines by more than ``tolerance``.

    Every stored line counts, repeated rows included, as the stored total
    was charged for them.
    """
    from decimal import Decimal
    lines = (t.items_raw.groupBy("order_id")
             .agg(F.sum(F.round(M.net_amount(), 2)).cast(M.SUM_MONEY).alias("lines_total")))
    joined = t.orders.select("order_id", "total_amount").join(lines, "order_id")
    diff = (F.col("total_amount") - F.col("lines_total")).cast(M.DIFF_MONEY)
    return (joined.withColumn("difference", diff)
            .where(F.abs(F.col("difference")) > F.lit(Decimal(str(tolerance))))
            .select("order_id", "total_amount", "lines_total", "difference"))


def normalised_email(c="email") -> Column:
    """Email with outer white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def email_collisions(t: RetailTables) -> DataFrame:
    """Addresses held by two or more accounts once case and outer blanks are ignored."""
    c = t.customers.where(F.col("email").isNotNull())
    g = (c.groupBy(normalised_email().alias("email_normalised"))
         .agg(F.countDistinct("customer_id").cast("bigint").alias("accounts"),
              F.min("customer_id").alias("first_customer_id")))
    return g.where(F.col("accounts") >= 2)


def revenue_consistency_checks(t: RetailTables) -> DataFrame:
    """Completed revenue and customer partitions agree across separately computed analyses."""
    from shopledger.operators import growth, lookups, sales
    money = "decimal(38,2)"
    headline = sales.headline_kpis(t).select(F.col("revenue").cast(money).alias("r"))
    by_month = sales.revenue_by_month(t).agg(F.sum("revenue").cast(money).alias("l"))
    by_channel = sales.channel_mix(t).agg(F.sum("revenue").cast(money).alias("l"))
    last_running = growth.monthly_growth(t).agg(
        F.max_by("running_total", "month").cast(money).alias("l"))
    no_orders = lookups.customers_without_orders(t).agg(F.count(F.lit(1)).alias("a"))
    with_orders = t.customers.join(t.orders.select("customer_id"), "customer_id", "left_semi").agg(
        F.count(F.lit(1)).alias("b"))
    everyone = t.customers.agg(F.count(F.lit(1)).cast(money).alias("r"))

    # Each side is a one-row aggregate; tag them and pair them up by check name.
    def side(df, name, which, value):
        return df.select(F.lit(name).alias("check_name"), F.lit(which).alias("side"),
                         F.col(value).cast(money).alias("value"))

    sides = _union([
        side(by_month, "revenue_month_vs_total", "l", "l"), side(headline, "revenue_month_vs_total", "r", "r"),
        side(by_channel, "revenue_channel_vs_total", "l", "l"), side(headline, "revenue_channel_vs_total", "r", "r"),
        side(last_running, "revenue_growth_vs_total", "l", "l"), side(headline, "revenue_growth_vs_total", "r", "r"),
        side(no_orders, "customers_partition", "a", "a"), side(with_orders, "customers_partition", "b", "b"),
        side(everyone, "customers_partition", "r", "r"),
    ])
    paired = sides.groupBy("check_name").agg(
        F.sum(F.when(F.col("side").isin("l", "a", "b"), F.col("value"))).cast(money).alias("left_value"),
        F.max(F.when(F.col("side") == "r", F.col("value"))).alias("right_value"))
    return paired.withColumn("passed", F.col("left_value").eqNullSafe(F.col("right_value")))


# Reference SQL (DuckDB) for the checks, for tests.
def _unpivot_sql(table: str, counts: dict[str, str]) -> str:
    cols = ", ".join(f"CAST({expr} AS BIGINT) AS \"{name}\"" for name, expr in counts.items())
    return f"SELECT check_name, bad_rows FROM (SELECT {cols} FROM {table}) UNPIVOT (bad_rows FOR check_name IN (*))"


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    _unpivot_sql(t, {f"{t}.{f.name}": f"count(*) FILTER (WHERE {f.name} IS NULL)"
                     for f in S.SCHEMAS[t].fields if f.name not in S.NULLABLE.get(t, set())})
    for t in S.CORE_TABLES)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{','.join(cols)}' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS bad_rows FROM "
    f"(SELECT count(*) AS n FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)} "
    f"GROUP BY {', '.join(cols)} HAVING count(*) > 1)"
    for t, cols in UNIQUE_KEYS)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{child}.{col}' AS check_name, count(*) AS bad_rows FROM {child} c WHERE c.{col} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{S.KEYS[parent]} = c.{col})"
    for child, col, parent in FOREIGN_KEYS)

_RULES_SQL = {
    "customers": {"email_format": "email LIKE '%@%.%'", "signup_min": "signup_date >= DATE '2020-01-01'"},
    "products": {"price_positive": "price > 0", "cost_non_negative": "cost_price >= 0",
                 "cost_le_price": "cost_price <= price", "stock_non_negative": "stock >= 0"},
    "order_headers": {"status_valid": f"status IN ({_sql_list(S.ORDER_STATUSES)})",
                      "channel_valid": f"channel IN ({_sql_list(S.CHANNELS)})",
                      "total_non_negative": "total_amount >= 0"},
    "order_items": {"quantity_positive": "quantity > 0", "unit_price_non_negative": "unit_price >= 0",
                    "discount_range": "discount_pct >= 0 AND discount_pct < 1"},
    "payments": {"status_valid": f"payment_status IN ({_sql_list(S.PAYMENT_STATUSES)})",
                 "method_valid": f"method IN ({_sql_list(S.PAYMENT_METHODS)})",
                 "amount_non_negative": "amount >= 0"},
}

CHECK_RULES_SQL = " UNION ALL ".join(
    _unpivot_sql(t, {f"{t}.{n}": f"count(*) FILTER (WHERE NOT ({r}))" for n, r in rules.items()})
    for t, rules in _RULES_SQL.items())

CHECK_LENGTHS_SQL = " UNION ALL ".join(
    _unpivot_sql(t, {f"{t}.{c}": f"count(*) FILTER (WHERE length({c}) > {n})" for c, n in limits.items()})
    for t, limits in S.LENGTH_LIMITS.items())

ORPHAN_ORDER_ITEMS_SQL = """
SELECT 'orphan_order_items' AS check_name, count(*) AS bad_rows FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id)"""

ORPHAN_PAYMENTS_SQL = """
SELECT 'orphan_payments' AS check_name, count(*) AS bad_rows FROM payments y
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = y.order_id)"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT 'orders_without_lines' AS check_name, count(*) AS bad_rows FROM order_headers o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)"""

HEADER_VS_LINES_SQL = f"""
SELECT o.order_id, o.total_amount, l.lines_total, CAST(o.total_amount - l.lines_total AS DECIMAL(23,2)) AS difference
FROM order_headers o JOIN (SELECT order_id, CAST(sum(round({NET}, 2)) AS DECIMAL(22,2)) AS lines_total
                           FROM order_items i GROUP BY 1) l ON l.order_id = o.order_id
WHERE abs(o.total_amount - l.lines_total) > 0.01"""

EMAIL_COLLISIONS_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_normalised, count(DISTINCT customer_id) AS accounts,
       min(customer_id) AS first_customer_id
FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2"""

REFERENCE_SQL = {
    "check_not_null": CHECK_NOT_NULL_SQL, "check_unique": CHECK_UNIQUE_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL, "check_rules": CHECK_RULES_SQL,
    "check_lengths": CHECK_LENGTHS_SQL, "orphan_order_items": ORPHAN_ORDER_ITEMS_SQL,
    "orphan_payments": ORPHAN_PAYMENTS_SQL, "orders_without_lines": ORDERS_WITHOUT_LINES_SQL,
    "header_vs_lines": HEADER_VS_LINES_SQL, "email_collisions": EMAIL_COLLISIONS_SQL,
}
