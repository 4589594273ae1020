"""Physical plans: filters reach the scan, only needed columns are read, no Python in the hot path."""

from __future__ import annotations

import os

import pytest

from shopledger import jobs
from shopledger.sources import tables as source_tables
from shopledger.sources.tables import RetailTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.channel_mix(spark, sf001))
    assert "ReadSchema: struct<status:string,channel:string,total_amount:decimal(12,2)>" in plan


def test_no_python_udfs_in_analyses(spark, sf001):
    for name in ["r01_executive_kpis", "v_order_summary", "pareto", "customer_ranking", "cohort_retention",
                 "product_pairs", "check_rules"]:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_only_partition_counts_meet_in_one_task(spark, sf001):
    # A single-partition exchange may only carry the one-row-per-partition counts of the ranking helper.
    lines = _plan(jobs.rfm_scores(spark, sf001)).splitlines()
    gathered = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert gathered
    for i in gathered:
        assert "HashAggregate(keys=[_part" in lines[i + 1], lines[i + 1]


def test_partitioned_orders_prune_years(spark, scratch, sf001):
    from shopledger.sources.sinks import partition_orders_by_year, read_orders_between
    path = os.path.join(scratch, "by_year")
    partition_orders_by_year(spark, RetailTables(spark, sf001).orders, path)
    df = read_orders_between(spark, path, "2026-01-01", "2026-03-31")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert df.count() == RetailTables(spark, sf001).orders.where(
        "order_date between date'2026-01-01' and date'2026-03-31'").count()


def test_order_lines_are_shuffled_once(spark, sf001):
    # De-duplication and the per-order aggregate share one hash partitioning of the lines by order_id.
    plan = _plan(jobs.v_order_summary(spark, sf001))
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "order_item_id" in line]
    assert len(scans) == 1
    above = [line for line in lines[:scans[0]] if "Exchange" in line]
    assert "REPARTITION_BY_NUM" in above[-1] and "hashpartitioning(order_id" in above[-1]


def test_recent_orders_are_chosen_before_lines_are_shuffled(spark, sf001):
    for name in ["r12_recent_90_days", "restock_exposure"]:
        lines = _plan(getattr(jobs, name)(spark, sf001)).splitlines()
        scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "order_item_id" in line)
        exchange = max(i for i in range(scan) if "Exchange" in lines[i] and "REPARTITION_BY_NUM" in lines[i])
        assert any("LeftSemi" in line for line in lines[exchange:scan]), name


def test_rollup_counts_orders_where_their_lines_are(spark, sf001):
    # The lines of an order are together already, so no set of order ids is shuffled again.
    exchanges = [line for line in _plan(jobs.revenue_rollup(spark, sf001)).splitlines() if "ENSURE_REQUIREMENTS" in line]
    assert exchanges and not any("order_id" in line for line in exchanges)


@pytest.mark.parametrize("name", [
    "category_performance", "top_products", "r04_top_products", "r11_loss_analysis", "revenue_bridge", "discount_bands",
    "r02_monthly_trend", "v_monthly_revenue"])
def test_lines_are_not_sorted_for_a_large_catalogue(spark, sf0001, monkeypatch, name):
    """Where products and customers are too many to be sent whole, tasks hash them and let the lines pass by."""
    expected = getattr(jobs, name)(spark, sf0001).collect()
    monkeypatch.setattr(source_tables, "SMALL_TABLE", 0)
    found = getattr(jobs, name)(spark, sf0001)
    assert "ShuffledHashJoin [product_id" in _plan(found)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected))


@pytest.mark.parametrize("name", ["slow_movers", "top_products_per_category"])
def test_lines_are_summed_before_they_meet_the_catalogue(spark, sf0001, name):
    lines = _plan(getattr(jobs, name)(spark, sf0001)).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join [product_id" in line)
    assert any("HashAggregate(keys=[product_id" in line for line in lines[join:])
