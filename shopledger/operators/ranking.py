"""Rankings over all buyers or all products: customer ranks, per-category top-k, Pareto, RFM.

Global orderings never use an unpartitioned window over the entity table:
the top of a ranking comes from a distributed top-k, and full numberings use
the range-partitioned helpers in ``shopledger.functions.ordering``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import money as M
from shopledger.functions.dates import date_lit, days_between
from shopledger.functions.ordering import freeze, global_row_number, global_running_sum, tile, top_n
from shopledger.functions.sqltext import ITEMS, NET, money_mean, pct, ratio, rnd
from shopledger.operators.sales import completed_orders, product_revenue
from shopledger.sources.schemas import DEFAULT_AS_OF
from shopledger.sources.tables import RetailTables


def buyer_totals(t: RetailTables) -> DataFrame:
    """Existing customers with a completed order: name, city, orders and revenue."""
    per = (completed_orders(t).groupBy("customer_id")
           .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                F.sum("total_amount").cast(M.SUM_MONEY).alias("revenue"),
                F.max("order_date").alias("_last")))
    return per.join(t.customers.select("customer_id", "name", "city"), "customer_id")


def customer_ranking(t: RetailTables, n: int = 20) -> DataFrame:
    """Top ``n`` buyers by revenue with rank, dense rank, row number, percentile and quartile.

    The statistics refer to all buyers, but only the top rows are output:
    every buyer ranked above a top row is itself in the top rows or tied
    with the last one, so the distinct revenues at or above the n-th value
    (at most n of them) settle every rank.
    """
    buyers = freeze(buyer_totals(t).drop("_last"))
    top = top_n(buyers, [F.col("revenue").desc(), F.col("customer_id").asc()], n, "row_num")
    bound = top.agg(F.min("revenue").alias("lo")).first()["lo"]
    total = buyers.count()
    if bound is None:
        return top.select("customer_id", "name", "city", "orders", "revenue",
                          F.lit(None).cast("int").alias("revenue_rank"), F.lit(None).cast("int").alias("dense_rank"),
                          "row_num", F.lit(None).cast("double").alias("percentile"),
                          F.lit(None).cast("int").alias("revenue_quartile"))
    tiers = buyers.where(F.col("revenue") >= F.lit(bound)).groupBy("revenue").agg(F.count(F.lit(1)).alias("_ties"))
    desc = Window.orderBy(F.col("revenue").desc())
    tiers = tiers.select(
        "revenue", "_ties",
        (F.coalesce(F.sum("_ties").over(desc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int").alias("revenue_rank"),
        F.row_number().over(desc).cast("int").alias("dense_rank"))
    out = top.join(F.broadcast(tiers), "revenue")
    lower = F.lit(total) - (F.col("revenue_rank") - 1) - F.col("_ties")
    percentile = F.coalesce(M.pct(lower, F.lit(total - 1), 1), F.lit(0.0))
    return out.select("customer_id", "name", "city", "orders", "revenue", "revenue_rank", "dense_rank",
                      "row_num", percentile.alias("percentile"),
                      tile("row_num", F.lit(total), 4).alias("revenue_quartile"))


def top_products_per_category(t: RetailTables, k: int = 3) -> DataFrame:
    """Top ``k`` product names by completed revenue in each category, with category share.

    The rank window holds only the row number, so Spark trims each category
    to k rows before the shuffle; category totals are a separate aggregate.
    """
    g = product_revenue(t, "product_name", "category").select("category", "product_name", F.col("units_sold").alias("units"), "_rev")
    w = Window.partitionBy("category").orderBy(F.col("_rev").desc(), F.col("product_name").asc())
    ranked = g.withColumn("rank_in_category", F.row_number().over(w).cast("int")).where(
        F.col("rank_in_category") <= k)
    totals = g.groupBy(F.col("category").alias("_category")).agg(F.sum("_rev").alias("_cat"))
    out = ranked.join(totals, F.col("category").eqNullSafe(F.col("_category")))
    return out.select("category", "rank_in_category", "product_name", "units",
                      M.round_money("_rev").alias("revenue"), M.pct("_rev", "_cat", 1).alias("pct_of_category"))


def pareto(t: RetailTables, cutoff=80) -> DataFrame:
    """Product names ranked by completed revenue, with cumulative shares and the core band.

    The running revenue of a group sums every group with revenue at least
    its own, so ties share one value: it is a running sum over the distinct
    revenue values, joined back to the ranked groups.
    """
    from decimal import Decimal
    g = freeze(product_revenue(t, "product_name", "category").select("product_name", "category", "_rev"))
    stats = g.agg(F.sum("_rev").alias("total"), F.count(F.lit(1)).alias("groups")).first()
    if not stats["groups"]:
        return t.spark.createDataFrame([], "rank int, product_name string, category string, revenue decimal(22,2), "
                                           "cumulative_revenue_pct double, cumulative_product_pct double, "
                                           "pareto_band string")
    total, groups = F.lit(stats["total"]), F.lit(int(stats["groups"]))
    ranked = global_row_number(g, [F.col("_rev").desc(), F.col("product_name").asc(), F.col("category").asc()],
                               "rank")
    values = g.groupBy("_rev").agg(F.sum("_rev").alias("_tier"))
    running = global_running_sum(values, [F.col("_rev").desc()], "_tier", "_running").drop("_tier")
    out = ranked.join(running, "_rev")
    core = F.col("_running") * F.lit(100) <= F.lit(Decimal(str(cutoff))) * total
    return out.select(F.col("rank").cast("int"), "product_name", "category",
                      M.round_money("_rev").alias("revenue"),
                      M.pct("_running", total, 1).alias("cumulative_revenue_pct"),
                      M.pct("rank", groups, 1).alias("cumulative_product_pct"),
                      F.when(core, "CORE 80%").otherwise("LONG TAIL").alias("pareto_band"))


def rfm_segment(r="r_score", f="f_score", m="m_score"):
    r, f, m = F.col(r), F.col(f), F.col(m)
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 3) & (f >= 3), "Loyal")
            .when((r >= 4) & (f <= 2), "New / Promising")
            .when((r <= 2) & (f >= 4), "At Risk - was valuable")
            .when((r <= 2) & (m >= 4), "Cannot Lose Them")
            .when(r <= 2, "Hibernating")
            .otherwise("Needs Attention"))


def rfm_scores(t: RetailTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintiles and a segment for every existing buyer."""
    b = freeze(buyer_totals(t).select("customer_id", "name", "city",
                                      days_between("_last", date_lit(as_of)).alias("recency_days"),
                                      F.col("orders").alias("frequency"), F.col("revenue").alias("monetary")))
    total = F.lit(b.count())
    b = global_row_number(b, [F.col("recency_days").desc(), F.col("customer_id").asc()], "_r")
    b = global_row_number(b, [F.col("frequency").asc(), F.col("customer_id").asc()], "_f")
    b = global_row_number(b, [F.col("monetary").asc(), F.col("customer_id").asc()], "_m")
    b = b.withColumns({"r_score": tile("_r", total, 5), "f_score": tile("_f", total, 5),
                       "m_score": tile("_m", total, 5)})
    return b.select("customer_id", "name", "city", "recency_days", "frequency", "monetary", "r_score",
                    "f_score", "m_score",
                    F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                             F.col("m_score").cast("string")).alias("rfm_cell"),
                    rfm_segment().alias("segment"))


def rfm_segments(t: RetailTables, as_of=DEFAULT_AS_OF, scores: DataFrame | None = None) -> DataFrame:
    """Customers, recency, frequency and revenue per RFM segment."""
    s = scores if scores is not None else rfm_scores(t, as_of)
    g = (s.groupBy("segment")
         .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
              F.sum("recency_days").alias("_rec"), F.sum("frequency").alias("_freq"),
              F.sum("monetary").cast(M.SUM_MONEY).alias("revenue")))
    share = M.pct(F.col("revenue"), F.sum("revenue").over(Window.partitionBy()), 1)
    return g.select("segment", "customers",
                    M.rounded_ratio("_rec", "customers", 0, type_="double").alias("avg_recency_days"),
                    M.rounded_ratio("_freq", "customers", 1, type_="double").alias("avg_orders"),
                    "revenue", M.mean_money("revenue", "customers").alias("avg_lifetime_value"),
                    share.alias("revenue_share_pct"))


# Reference SQL (DuckDB) at the default parameters, for tests.
_BUYERS = """(SELECT c.customer_id, c.name, c.city, x.orders, x.revenue, x.last_order FROM customers c
  JOIN (SELECT customer_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
               max(order_date) AS last_order FROM order_headers WHERE status = 'COMPLETED' GROUP BY 1) x
  ON x.customer_id = c.customer_id)"""

CUSTOMER_RANKING_SQL = f"""
WITH r AS (SELECT customer_id, name, city, orders, revenue,
                  CAST(rank() OVER (ORDER BY revenue DESC) AS INT) AS revenue_rank,
                  CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INT) AS dense_rank,
                  CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INT) AS row_num,
                  count(*) OVER () AS n,
                  CAST(ntile(4) OVER (ORDER BY revenue DESC, customer_id) AS INT) AS revenue_quartile
           FROM {_BUYERS}),
     lower AS (SELECT a.customer_id, count(b.customer_id) AS below FROM r a LEFT JOIN r b ON b.revenue < a.revenue
               WHERE a.row_num <= 20 GROUP BY 1)
SELECT r.customer_id, name, city, orders, revenue, revenue_rank, dense_rank, row_num,
       coalesce({pct("lower.below", "n - 1")}, 0.0) AS percentile, revenue_quartile
FROM r JOIN lower ON lower.customer_id = r.customer_id WHERE row_num <= 20"""

_NAME_SALES = f"""(SELECT p.category, p.product_name, CAST(sum(i.quantity) AS BIGINT) AS units, sum({NET}) AS rev
  FROM {ITEMS} i JOIN order_headers o ON o.order_id = i.order_id AND o.status = 'COMPLETED'
  JOIN products p ON p.product_id = i.product_id GROUP BY 1, 2)"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, rank_in_category, product_name, units, {rnd("rev")} AS revenue, {pct("rev", "cat")} AS pct_of_category
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY rev DESC, product_name) AS INT) AS rank_in_category,
             sum(rev) OVER (PARTITION BY category) AS cat FROM {_NAME_SALES})
WHERE rank_in_category <= 3"""

PARETO_SQL = f"""
WITH r AS (SELECT product_name, category, rev,
                  row_number() OVER (ORDER BY rev DESC, product_name, category NULLS FIRST) AS rk,
                  sum(rev) OVER (ORDER BY rev DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
                  sum(rev) OVER () AS total, count(*) OVER () AS groups FROM {_NAME_SALES})
SELECT CAST(rk AS INT) AS rank, product_name, category, {rnd("rev")} AS revenue,
       {pct("running", "total")} AS cumulative_revenue_pct, {pct("rk", "groups")} AS cumulative_product_pct,
       CASE WHEN running * 100 <= 80 * total THEN 'CORE 80%' ELSE 'LONG TAIL' END AS pareto_band
FROM r"""

RFM_SCORES_SQL = f"""
WITH b AS (SELECT customer_id, name, city, CAST(DATE '2026-09-04' - last_order AS INT) AS recency_days,
                  orders AS frequency, revenue AS monetary FROM {_BUYERS}),
     s AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INT) AS r_score,
                  CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INT) AS f_score,
                  CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INT) AS m_score FROM b)
SELECT customer_id, name, city, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'New / Promising'
            WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk - was valuable'
            WHEN r_score <= 2 AND m_score >= 4 THEN 'Cannot Lose Them'
            WHEN r_score <= 2 THEN 'Hibernating' ELSE 'Needs Attention' END AS segment
FROM s"""

RFM_SEGMENTS_SQL = f"""
SELECT segment, count(*) AS customers, {ratio("sum(recency_days)", "count(*)", 0)} AS avg_recency_days,
       {ratio("sum(frequency)", "count(*)", 1)} AS avg_orders, CAST(sum(monetary) AS DECIMAL(22,2)) AS revenue,
       {money_mean("sum(monetary)", "count(*)")} AS avg_lifetime_value,
       {pct("sum(monetary)", "sum(sum(monetary)) OVER ()")} AS revenue_share_pct
FROM ({RFM_SCORES_SQL}) GROUP BY segment"""

REFERENCE_SQL = {
    "customer_ranking": CUSTOMER_RANKING_SQL, "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "pareto": PARETO_SQL, "rfm_scores": RFM_SCORES_SQL, "rfm_segments": RFM_SEGMENTS_SQL,
}
