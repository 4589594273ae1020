"""Pipelines: the report pack on disk and a restartable nightly close."""

from __future__ import annotations

import os

from shopledger.plans import pipeline
from shopledger.plans.load import load_raw_tables
from shopledger.plans.reports import REPORT_NAMES


def test_load_raw_tables_accounts_for_every_row(spark, sf0001, scratch):
    out = load_raw_tables(spark, sf0001, os.path.join(scratch, "clean"))
    for r in out.collect():
        assert r["rows_read"] == r["rows_loaded"] + r["rows_quarantined"] + r["repeats_dropped"]
    orphans = spark.read.parquet(os.path.join(scratch, "clean", "order_items")).join(
        spark.read.parquet(os.path.join(scratch, "clean", "order_headers")), "order_id", "left_anti")
    assert orphans.count() == 0


def test_daily_close_runs_then_resumes_without_rework(spark, sf0001, scratch):
    work = os.path.join(scratch, "close")
    first = {r["step_no"]: (r["rows_out"], r["failed"]) for r in pipeline.daily_close(spark, sf0001, work).collect()}
    assert all(not f for _, f in first.values())
    assert first[5][0] == len(REPORT_NAMES)
    # Every step is recorded as finished, so a second start reruns nothing and reports the same rows.
    again = {r["step_no"]: (r["rows_out"], r["failed"]) for r in pipeline.daily_close(spark, sf0001, work).collect()}
    assert again == first
    csv = spark.read.option("header", True).csv(os.path.join(work, "reports", "r02_monthly_trend"))
    assert csv.columns[0] == "order_month"


def test_daily_close_in_two_sittings_matches_one_run(spark, sf0001, scratch):
    whole = {r["step_no"]: (r["rows_out"], r["failed"])
             for r in pipeline.daily_close(spark, sf0001, os.path.join(scratch, "one")).collect()}
    work = os.path.join(scratch, "two")
    part = pipeline.daily_close(spark, sf0001, work, stop_after=2).collect()
    assert [r["step_no"] for r in part] == [1, 2]
    first_marker = spark.read.json(os.path.join(work, "_progress", "step_1")).inputFiles()
    rest = {r["step_no"]: (r["rows_out"], r["failed"]) for r in pipeline.daily_close(spark, sf0001, work).collect()}
    assert rest == whole
    # Step 1 was not run again: its marker files are the ones the first sitting wrote.
    assert spark.read.json(os.path.join(work, "_progress", "step_1")).inputFiles() == first_marker
    months = spark.read.parquet(os.path.join(work, "monthly_revenue")).count()
    assert months == spark.read.parquet(os.path.join(scratch, "one", "monthly_revenue")).count()
