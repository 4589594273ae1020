"""SQL functions for analysts working in Spark SQL over the published views.

``register_sql_functions`` creates two temporary SQL functions over a
temporary view of the order headers:

- ``customer_lifetime_value(customer_id)``: completed lifetime value of one
  customer, 0.00 for non-buyers and unknown ids.
- ``revenue_between(start_date, end_date)``: a table function with completed
  orders, revenue and average order per month in an inclusive date range.

They are conveniences for ad-hoc SQL; batch jobs use the DataFrame versions
in ``shopledger.operators.lookups``, which aggregate once instead of once per
looked-up id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_sql_functions(spark: SparkSession, orders: DataFrame, view: str = "order_headers") -> list[str]:
    """Publish ``orders`` as ``view`` and create the two functions over it; returns their names."""
    orders.createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION customer_lifetime_value(cid BIGINT) RETURNS DECIMAL(14,2)
        RETURN (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(14,2)) FROM {view}
                WHERE status = 'COMPLETED' AND customer_id = cid)""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION revenue_between(start_date DATE, end_date DATE)
        RETURNS TABLE (month DATE, orders BIGINT, revenue DECIMAL(22,2), avg_order DECIMAL(22,2))
        RETURN SELECT trunc(order_date, 'month'), count(*), CAST(sum(total_amount) AS DECIMAL(22,2)),
                      CAST(round(sum(total_amount) / count(*), 2) AS DECIMAL(22,2))
               FROM {view} WHERE status = 'COMPLETED' AND order_date BETWEEN start_date AND end_date
               GROUP BY 1""")
    return ["customer_lifetime_value", "revenue_between"]
