"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. Each opens the tables of one
folder, runs one analysis or change job with its default parameters, and
returns the result as a DataFrame (jobs that write tables also return their
summary rows).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import accounts, bundles, catalogue, changes, growth, history, lookups, placement, planning
from shopledger.operators import pricing, quality, ranking, reach, receivables, repurchase, sales
from shopledger.plans import load, pipeline, reports, views
from shopledger.plans.views import Views
from shopledger.session import new_run_dir
from shopledger.sources import sinks
from shopledger.sources.tables import RetailTables, table_path
from shopledger.streaming import followups
from shopledger.streaming import jobs as streams
from shopledger.streaming.store import KeyedStore, read_feed


def _views(spark: SparkSession, root: str) -> Views:
    return Views(RetailTables(spark, root))


def _t(spark: SparkSession, root: str) -> RetailTables:
    return RetailTables(spark, root)


# Reporting views
def v_order_lines(spark, root) -> DataFrame:
    return _views(spark, root).order_lines


def v_order_summary(spark, root) -> DataFrame:
    return _views(spark, root).order_summary


def v_monthly_revenue(spark, root) -> DataFrame:
    return _views(spark, root).monthly_revenue


def v_product_performance(spark, root) -> DataFrame:
    return _views(spark, root).product_performance


def v_customer_value(spark, root) -> DataFrame:
    return _views(spark, root).customer_value


def v_payment_reconciliation(spark, root) -> DataFrame:
    return _views(spark, root).payment_reconciliation


def register_views(spark, root) -> DataFrame:
    return views.register_views(spark, _views(spark, root))


# Report pack
def r01_executive_kpis(spark, root) -> DataFrame:
    return reports.r01_executive_kpis(_views(spark, root))


def r02_monthly_trend(spark, root) -> DataFrame:
    return reports.r02_monthly_trend(_views(spark, root))


def r03_category_scorecard(spark, root) -> DataFrame:
    return reports.r03_category_scorecard(_views(spark, root))


def r04_top_products(spark, root) -> DataFrame:
    return reports.r04_top_products(_views(spark, root))


def r05_underperforming_stock(spark, root) -> DataFrame:
    return reports.r05_underperforming_stock(_views(spark, root))


def r06_customer_segments(spark, root) -> DataFrame:
    return reports.r06_customer_segments(_views(spark, root))


def r07_top_customers(spark, root) -> DataFrame:
    return reports.r07_top_customers(_views(spark, root))


def r08_city_performance(spark, root) -> DataFrame:
    return reports.r08_city_performance(_views(spark, root))


def r09_channel_performance(spark, root) -> DataFrame:
    return reports.r09_channel_performance(_views(spark, root))


def r10_payment_reconciliation(spark, root) -> DataFrame:
    return reports.r10_payment_reconciliation(_views(spark, root))


def r11_loss_analysis(spark, root) -> DataFrame:
    return reports.r11_loss_analysis(_views(spark, root))


def r12_recent_90_days(spark, root) -> DataFrame:
    return reports.r12_recent_90_days(_views(spark, root))


def r13_reorder_alert(spark, root) -> DataFrame:
    return reports.r13_reorder_alert(_views(spark, root))


# Aggregate analyses
def headline_kpis(spark, root) -> DataFrame:
    return sales.headline_kpis(_t(spark, root))


def revenue_by_month(spark, root) -> DataFrame:
    return sales.revenue_by_month(_t(spark, root))


def category_performance(spark, root) -> DataFrame:
    return sales.category_performance(_t(spark, root))


def category_revenue(spark, root) -> DataFrame:
    return sales.category_revenue(_t(spark, root))


def top_products(spark, root) -> DataFrame:
    return sales.top_products(_t(spark, root))


def slow_movers(spark, root) -> DataFrame:
    return sales.slow_movers(_t(spark, root))


def top_customers(spark, root) -> DataFrame:
    return sales.top_customers(_t(spark, root))


def geography_revenue(spark, root) -> DataFrame:
    return sales.geography_revenue(_t(spark, root))


def channel_mix(spark, root) -> DataFrame:
    return sales.channel_mix(_t(spark, root))


def status_breakdown(spark, root) -> DataFrame:
    return sales.status_breakdown(_t(spark, root))


def payment_health(spark, root) -> DataFrame:
    return sales.payment_health(_t(spark, root))


def basket_size_distribution(spark, root) -> DataFrame:
    return sales.basket_size_distribution(_t(spark, root))


def discount_bands(spark, root) -> DataFrame:
    return sales.discount_bands(_t(spark, root))


def revenue_rollup(spark, root) -> DataFrame:
    return sales.revenue_rollup(spark, _t(spark, root))


def approx_monthly_buyers(spark, root) -> DataFrame:
    return sales.approx_monthly_buyers(_t(spark, root))


def approx_order_value_quantiles(spark, root) -> DataFrame:
    return sales.approx_order_value_quantiles(_t(spark, root))


def restock_exposure(spark, root) -> DataFrame:
    return sales.restock_exposure(_t(spark, root))


# Join analyses and lookups
def recent_orders(spark, root) -> DataFrame:
    return lookups.recent_orders(_t(spark, root))


def customers_without_orders(spark, root) -> DataFrame:
    return lookups.customers_without_orders(_t(spark, root))


def order_lines_with_payment(spark, root) -> DataFrame:
    return lookups.order_lines_with_payment(_t(spark, root))


def products_never_sold(spark, root) -> DataFrame:
    return lookups.products_never_sold(_t(spark, root))


def uncollected_orders(spark, root) -> DataFrame:
    return lookups.uncollected_orders(_t(spark, root))


def booked_vs_cash(spark, root) -> DataFrame:
    return lookups.booked_vs_cash(_t(spark, root))


def product_pairs(spark, root) -> DataFrame:
    return lookups.product_pairs(_t(spark, root))


def category_month_grid(spark, root) -> DataFrame:
    return lookups.category_month_grid(spark, _t(spark, root))


def order_detail(spark, root) -> DataFrame:
    return lookups.order_detail(_t(spark, root))


def product_margins(spark, root) -> DataFrame:
    return lookups.product_margins(_t(spark, root))


def revenue_in_range(spark, root) -> DataFrame:
    return lookups.revenue_in_range(_t(spark, root))


def customer_order_history(spark, root) -> DataFrame:
    return lookups.customer_order_history(_t(spark, root))


def customer_order_totals(spark, root) -> DataFrame:
    return lookups.customer_order_totals(_t(spark, root))


def orders_in_year(spark, root) -> DataFrame:
    return lookups.orders_in_year(_t(spark, root))


def product_buyers(spark, root) -> DataFrame:
    return lookups.product_buyers(_t(spark, root))


def orders_by_status_or_date(spark, root) -> DataFrame:
    return lookups.orders_by_status_or_date(_t(spark, root))


def customer_lifetime_value(spark, root) -> DataFrame:
    return lookups.customer_lifetime_value(_t(spark, root))


def revenue_between(spark, root) -> DataFrame:
    return lookups.revenue_between(_t(spark, root))


def settlement_lag(spark, root) -> DataFrame:
    return lookups.settlement_lag(_t(spark, root))


# Growth, ranking, retention and segmentation
def monthly_growth(spark, root) -> DataFrame:
    return growth.monthly_growth(_t(spark, root))


def yoy_growth(spark, root) -> DataFrame:
    return growth.yoy_growth(_t(spark, root))


def repeat_purchase_gaps(spark, root) -> DataFrame:
    return growth.repeat_purchase_gaps(_t(spark, root))


def first_vs_repeat(spark, root) -> DataFrame:
    return growth.first_vs_repeat(_t(spark, root))


def new_vs_returning(spark, root) -> DataFrame:
    return growth.new_vs_returning(_t(spark, root))


def cohort_retention(spark, root) -> DataFrame:
    return growth.cohort_retention(_t(spark, root))


def biggest_order_per_customer(spark, root) -> DataFrame:
    return growth.biggest_order_per_customer(_t(spark, root))


def outsized_orders(spark, root) -> DataFrame:
    return growth.outsized_orders(_t(spark, root))


def customer_ranking(spark, root) -> DataFrame:
    return ranking.customer_ranking(_t(spark, root))


def top_products_per_category(spark, root) -> DataFrame:
    return ranking.top_products_per_category(_t(spark, root))


def pareto(spark, root) -> DataFrame:
    return ranking.pareto(_t(spark, root))


def rfm_scores(spark, root) -> DataFrame:
    return ranking.rfm_scores(_t(spark, root))


def rfm_segments(spark, root) -> DataFrame:
    return ranking.rfm_segments(_t(spark, root))


# Data quality
def check_not_null(spark, root) -> DataFrame:
    return quality.check_not_null(_t(spark, root))


def check_unique(spark, root) -> DataFrame:
    return quality.check_unique(_t(spark, root))


def check_foreign_keys(spark, root) -> DataFrame:
    return quality.check_foreign_keys(_t(spark, root))


def check_rules(spark, root) -> DataFrame:
    return quality.check_rules(_t(spark, root))


def check_lengths(spark, root) -> DataFrame:
    return quality.check_lengths(_t(spark, root))


def orphan_order_items(spark, root) -> DataFrame:
    return quality.orphan_order_items(_t(spark, root))


def orphan_payments(spark, root) -> DataFrame:
    return quality.orphan_payments(_t(spark, root))


def header_vs_lines(spark, root) -> DataFrame:
    return quality.header_vs_lines(_t(spark, root))


def orders_without_lines(spark, root) -> DataFrame:
    return quality.orders_without_lines(_t(spark, root))


def email_collisions(spark, root) -> DataFrame:
    return quality.email_collisions(_t(spark, root))


def revenue_consistency_checks(spark, root) -> DataFrame:
    return quality.revenue_consistency_checks(_t(spark, root))


# Change jobs (each returns the changed table; the catalogue files are not touched)
def refresh_order_totals(spark, root) -> DataFrame:
    return changes.refresh_order_totals(_t(spark, root))


def record_payments(spark, root) -> DataFrame:
    return changes.record_payments(_t(spark, root))


def set_order_status(spark, root) -> DataFrame:
    return changes.set_order_status(_t(spark, root))


def consume_stock(spark, root) -> DataFrame:
    return changes.consume_stock(_t(spark, root))


def reprice_unsold(spark, root) -> DataFrame:
    return changes.reprice_unsold(_t(spark, root))


def restock(spark, root) -> DataFrame:
    return changes.restock(_t(spark, root))


def stock_movement_summary(spark, root) -> DataFrame:
    return changes.stock_movement_summary(_t(spark, root))


def _write_all(frames: dict[str, DataFrame], out: str) -> None:
    """Write each table to its own folder, several at a time: small tables alone would leave most executors idle."""
    with ThreadPoolExecutor(4) as pool:
        written = [pool.submit(df.write.mode("overwrite").parquet, f"{out}/{name}") for name, df in frames.items()]
    for one in written:
        one.result()


def delete_orders(spark, root) -> DataFrame:
    """Remove the default orders and customers; write the four tables; count rows per table."""
    t = _t(spark, root)
    out = new_run_dir(spark, "delete_orders")
    after = changes.delete_orders(t)
    _write_all(after, out)
    before = {"payments": t.payments_raw, "order_items": t.items_raw, "order_headers": t.orders,
              "customers": t.customers}
    rows = []
    for name in ["customers", "order_headers", "order_items", "payments"]:
        b = before[name].count()
        a = spark.read.parquet(f"{out}/{name}").count()
        rows.append((name, b, b - a, a))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def order_status_audit(spark, root) -> DataFrame:
    """Apply logged statuses; write the orders and the extended log; return the audit rows."""
    out = new_run_dir(spark, "order_status_audit")
    res = history.order_status_audit(_t(spark, root))
    res["audit"].write.mode("overwrite").parquet(f"{out}/audit")
    res["order_headers"].write.mode("overwrite").parquet(f"{out}/order_headers")
    res["order_status_history"].write.mode("overwrite").parquet(f"{out}/order_status_history")
    return spark.read.parquet(f"{out}/audit")


def order_status_timeline(spark, root) -> DataFrame:
    return history.order_status_timeline(_t(spark, root))


def fulfilment_lead_times(spark, root) -> DataFrame:
    return history.fulfilment_lead_times(_t(spark, root))


def price_history_scd2(spark, root) -> DataFrame:
    """Build the price history; write versions and repriced products; return the versions."""
    out = new_run_dir(spark, "price_history_scd2")
    res = history.price_history_scd2(_t(spark, root))
    res["versions"].write.mode("overwrite").parquet(f"{out}/dim_product_scd2")
    res["products"].write.mode("overwrite").parquet(f"{out}/products")
    return spark.read.parquet(f"{out}/dim_product_scd2")


def place_orders(spark, root) -> DataFrame:
    """Settle every order request; write new orders, lines, payments, stock and rejects."""
    out = new_run_dir(spark, "place_orders")
    res = placement.place_orders(_t(spark, root))
    _write_all(res, out)
    return spark.read.parquet(f"{out}/outcome")


# Receivables, prices and accounts
def order_balances(spark, root) -> DataFrame:
    return receivables.order_balances(_t(spark, root))


def payment_lateness(spark, root) -> DataFrame:
    return receivables.payment_lateness(_t(spark, root))


def check_price_history(spark, root) -> DataFrame:
    return pricing.check_price_history(_t(spark, root).load("product_versions"))


def list_price_realisation(spark, root) -> DataFrame:
    return pricing.list_price_realisation(_t(spark, root))


def cross_sell_offers(spark, root) -> DataFrame:
    return pricing.cross_sell_offers(_t(spark, root))


def merge_customer_accounts(spark, root) -> DataFrame:
    """Merge accounts by email; write kept customers, moved accounts and orders; count accounts and orders."""
    t = _t(spark, root)
    out = new_run_dir(spark, "merge_customer_accounts")
    merged = accounts.merge_customer_accounts(t)
    merged["customers"].write.parquet(f"{out}/merged")
    kept = spark.read.parquet(f"{out}/merged")
    _write_all({**merged, "customers": kept.select(*t.customers.columns)}, out)
    orders = spark.read.parquet(f"{out}/order_headers").groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return kept.join(orders, "customer_id", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))


# Sinks and pipelines
def materialize_monthly_revenue(spark, root) -> DataFrame:
    path = new_run_dir(spark, "monthly_revenue")
    return sinks.materialize_monthly_revenue(spark, _t(spark, root).orders, path)


def partition_orders_by_year(spark, root) -> DataFrame:
    return sinks.partition_orders_by_year(spark, _t(spark, root).orders, new_run_dir(spark, "orders_by_year"))


def cluster_tables(spark, root) -> DataFrame:
    t = _t(spark, root)
    tables = {"order_headers": t.orders, "order_items": t.items_raw, "payments": t.payments_raw,
              "customers": t.customers, "products": t.products}
    return sinks.cluster_tables(spark, tables, new_run_dir(spark, "clustered"))


def load_raw_tables(spark, root) -> DataFrame:
    return load.load_raw_tables(spark, root, new_run_dir(spark, "clean"))


def report_pack_export(spark, root) -> DataFrame:
    """Load and clean the raw tables, then write the report pack from the clean tables."""
    out = new_run_dir(spark, "report_pack")
    load.load_raw_tables(spark, root, f"{out}/clean")
    from shopledger.sources.tables import FrameTables
    t = FrameTables(spark, load.clean_frames(spark, f"{out}/clean"))
    return pipeline.report_pack_export(spark, t, f"{out}/reports")


def daily_close(spark, root) -> DataFrame:
    return pipeline.daily_close(spark, root, new_run_dir(spark, "daily_close"))


# Streaming jobs: the whole table read as a stream, run until it is processed
def payments_stream_ingest(spark, root) -> DataFrame:
    out = new_run_dir(spark, "payments_ingest")
    q = streams.payments_ingest_stream(spark, read_feed(spark, root, "payments", "payments.parquet"), out,
                                       f"{out}/_checkpoint")
    q.awaitTermination()
    return streams.read_ingested_payments(spark, out)


def payments_stream_daily_cash(spark, root) -> DataFrame:
    out = new_run_dir(spark, "daily_cash")
    store = KeyedStore(spark, f"{out}/table", "payment_date", streams.DAILY_CASH)
    store.initialize()
    q = streams.daily_cash_stream(spark, read_feed(spark, root, "payments", "payments.parquet"), store,
                                  f"{out}/_checkpoint")
    q.awaitTermination()
    return streams.read_daily_cash(store)


def status_stream_current(spark, root) -> DataFrame:
    out = new_run_dir(spark, "status_current")
    store = KeyedStore(spark, f"{out}/table", "order_id", streams.CURRENT_STATUS)
    store.initialize()
    feed = read_feed(spark, root, "order_status_history", "order_status_history.parquet")
    q = streams.status_current_stream(spark, feed, store, f"{out}/_checkpoint")
    q.awaitTermination()
    return store.read()


def order_totals_stream_refresh(spark, root) -> DataFrame:
    t = _t(spark, root)
    out = new_run_dir(spark, "order_totals")
    store = KeyedStore(spark, f"{out}/table", "order_id", streams.ORDER_TOTALS)
    store.initialize()
    streams.order_totals_stream(read_feed(spark, root, "order_items", "order_items.parquet"), store, f"{out}/_checkpoint").awaitTermination()
    return streams.read_order_totals(t.orders, store)


def place_orders_stream(spark, root) -> DataFrame:
    t = _t(spark, root)
    out = new_run_dir(spark, "place_orders_stream")
    # One batch takes the whole table, as its files need not be listed in request order.
    feed = read_feed(spark, root, "order_requests", "order_requests.parquet")
    q = streams.place_orders_stream(spark, t, feed, f"{out}/batches", f"{out}/_checkpoint")
    q.awaitTermination()
    return streams.read_stream_outcomes(spark, f"{out}/batches")


# Catalogue upkeep
def append_rows(spark, root) -> DataFrame:
    """Append the product feed to the catalogue; the new catalogue and the refused rows are written."""
    products = _t(spark, root).products
    out = new_run_dir(spark, "append_products")
    catalogue.append_products(products, spark.read.parquet(table_path(root, "product_feed")), out)
    return spark.read.schema(products.schema).parquet(f"{out}/products")


def stock_ledger(spark, root) -> DataFrame:
    t = _t(spark, root)
    return catalogue.stock_ledger(t.products, t.load("stock_movements"))


# Planning and follow-up
def replenishment_plan(spark, root) -> DataFrame:
    return planning.replenishment_plan(_t(spark, root))


def second_purchase_curve(spark, root) -> DataFrame:
    return planning.second_purchase_curve(_t(spark, root))


def repurchase_scores(spark, root) -> DataFrame:
    return repurchase.repurchase_scores(_t(spark, root).orders)


def revenue_bridge(spark, root) -> DataFrame:
    return planning.revenue_bridge(_t(spark, root))


def product_bundles(spark, root) -> DataFrame:
    return bundles.product_bundles(_t(spark, root))


def check_status_log(spark, root) -> DataFrame:
    return history.check_status_log(_t(spark, root))


def allocate_credits(spark, root) -> DataFrame:
    """Settle debts with credits; the payments table is written with the new entries."""
    out = new_run_dir(spark, "allocate_credits")
    _write_all(receivables.allocate_credits(_t(spark, root)), out)
    return spark.read.parquet(f"{out}/transfers")


def overdue_orders_stream(spark, root) -> DataFrame:
    """Watch the status log for orders that stay PLACED; returns the alerts that stand."""
    out = new_run_dir(spark, "overdue_orders")
    store = KeyedStore(spark, f"{out}/table", "order_id", followups.OVERDUE_ORDERS)
    store.initialize()
    feed = read_feed(spark, root, "order_status_history", "order_status_history.parquet")
    followups.overdue_orders_stream(spark, _t(spark, root).orders, feed, store, out, f"{out}/_checkpoint").awaitTermination()
    return followups.read_overdue_orders(store)


def payment_retry_stream(spark, root) -> DataFrame:
    """Group arriving payment attempts into sessions; returns those with a failed attempt."""
    out = new_run_dir(spark, "payment_retries")
    store = KeyedStore(spark, f"{out}/table", "order_id", followups.RETRY_SESSIONS)
    store.initialize()
    feed = read_feed(spark, root, "payment_arrivals", "payment_arrivals.parquet")
    followups.payment_retry_stream(_t(spark, root).payments_raw, feed, store, f"{out}/_checkpoint").awaitTermination()
    return followups.read_retry_sessions(store)


def buyer_reach(spark, root) -> DataFrame:
    """Store a sketch of each day's buyers, then count buyers over the last 30, 90 and 365 days from the sketches."""
    path = f"{new_run_dir(spark, 'buyer_reach')}/sketches"
    reach.daily_buyer_sketches(_t(spark, root).orders).write.parquet(path)
    return reach.buyer_reach(spark.read.parquet(path))
