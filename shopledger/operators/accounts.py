"""Merging customer accounts that share an email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.quality import normalised_email
from shopledger.sources.tables import RetailTables


def merge_customer_accounts(t: RetailTables) -> dict[str, DataFrame]:
    """Keep the oldest account (lowest id) of each email address and move the others' orders to it.

    Addresses are compared without outer blanks and case; accounts without an
    address are never merged. The kept account takes the earliest signup date
    and, if it has no phone, that of the next account with one. Returns
    ``customers`` (with ``accounts``, the number merged into each), ``moves``
    (removed account and where it went) and ``order_headers``.
    """
    email = normalised_email()
    alone = F.when(F.coalesce(email, F.lit("")) == "", F.col("customer_id"))
    accounts = t.customers.withColumns({"email": email, "_alone": alone, "_email": F.coalesce(email, F.lit(""))})
    group = ["_email", "_alone"]
    kept = accounts.groupBy(*group).agg(
        F.min(F.struct("customer_id", "name", "email", "city", "state")).alias("own"),
        F.min(F.when(F.col("phone").isNotNull(), F.struct("customer_id", "phone"))).alias("reachable"),
        F.min("signup_date").alias("signup_date"), F.count(F.lit(1)).alias("accounts"))
    customers = kept.select("own.customer_id", "own.name", "own.email", "reachable.phone", "own.city", "own.state",
                            "signup_date", "accounts")
    shared = kept.where("accounts > 1").select("_email", F.col("own.customer_id").alias("kept_id"))
    moves = (accounts.join(shared, "_email").where("customer_id != kept_id")
             .select("customer_id", "kept_id"))
    orders = t.orders.join(moves, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id"))
    return {"customers": customers, "moves": moves, "order_headers": orders.select(*t.orders.columns)}


# Reference SQL (DuckDB), for tests.
MERGE_CUSTOMER_ACCOUNTS_SQL = r"""
WITH a AS (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS address FROM customers),
     k AS (SELECT *, min(customer_id) OVER (PARTITION BY address, CASE WHEN coalesce(address, '') = '' THEN customer_id END) AS kept_id
           FROM a),
     o AS (SELECT k.kept_id, count(*) AS orders FROM order_headers h JOIN k USING (customer_id) GROUP BY 1),
     g AS (SELECT kept_id AS customer_id, arg_min(phone, customer_id) FILTER (WHERE phone IS NOT NULL) AS phone,
                  min(signup_date) AS signup_date, count(*) AS accounts FROM k GROUP BY kept_id)
SELECT g.customer_id, a.name, a.address AS email, g.phone, a.city, a.state, g.signup_date, g.accounts,
       coalesce(o.orders, 0) AS orders
FROM g JOIN a USING (customer_id) LEFT JOIN o ON o.kept_id = g.customer_id"""

REFERENCE_SQL = {"merge_customer_accounts": MERGE_CUSTOMER_ACCOUNTS_SQL}
