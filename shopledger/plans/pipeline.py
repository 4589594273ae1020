"""Batch pipelines: the report pack export and the nightly close.

The nightly close runs its steps in order, each on the tables written by the
steps before it, and writes each step's tables to a new folder. A marker per
finished step lets a stopped run resume after the last finished step
without applying any step twice. All markers and logs are written with
Spark, so the work folder can live on any shared file system.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shopledger.operators.changes import refresh_order_totals
from shopledger.operators.history import order_status_audit
from shopledger.plans import reports
from shopledger.plans.load import clean_frames, load_raw_tables
from shopledger.plans.views import Views
from shopledger.sources import schemas as S
from shopledger.sources.sinks import materialize_monthly_revenue, write_csv_report
from shopledger.sources.tables import FrameTables, RetailTables, table_path

LOG = logging.getLogger(__name__)

#: Views that several reports read, each after those it builds on.
SHARED_VIEWS = ["v_order_lines", "v_order_summary", "v_product_performance", "v_customer_value"]
PACK_SCHEMA = "report_name string, rows_written bigint, failed boolean"


def report_pack_export(spark: SparkSession, t: RetailTables, out_dir: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Write the thirteen reports as CSV folders under ``out_dir``; one row per report.

    A failing report is recorded (``failed`` true, no row count) and the
    others are still written. Row counts are read back from the files. The
    views that several reports share are computed once and kept in
    ``out_dir/_views``.
    """
    v = Views(t, as_of)
    for name in SHARED_VIEWS:
        try:
            v.store(name, f"{out_dir}/_views/{name}")
        except Exception:  # the reports that need it compute it themselves, or fail one by one
            LOG.exception("view %s could not be stored", name)
    rows = []
    for name in reports.REPORT_NAMES:
        try:
            n = write_csv_report(reports.build_report(v, name, as_of), f"{out_dir}/{name}")
            rows.append((name, int(n), False))
        except Exception:  # a report failure must not stop the pack
            LOG.exception("report %s failed", name)
            rows.append((name, None, True))
    return spark.createDataFrame(rows, PACK_SCHEMA)


STEPS = ["load_raw_tables", "order_status_audit", "refresh_order_totals", "materialize_monthly_revenue",
         "report_pack_export"]
#: Steps whose output each step needs.
NEEDS = {"order_status_audit": ["load_raw_tables"], "refresh_order_totals": ["order_status_audit"],
         "materialize_monthly_revenue": ["refresh_order_totals"],
         "report_pack_export": ["load_raw_tables", "refresh_order_totals"]}
STEP_SCHEMA = "step_no int, step_name string, rows_out bigint, failed boolean"


def _done_marker(spark: SparkSession, work: str, step_no: int):
    try:
        return spark.read.schema(STEP_SCHEMA).json(f"{work}/_progress/step_{step_no}").first()
    except AnalysisException:
        return None


def _history_table(spark: SparkSession, root: str) -> DataFrame:
    from shopledger.sources.tables import read_table
    return read_table(spark, table_path(root, "order_status_history"), "order_status_history")


def _run_step(spark: SparkSession, name: str, root: str, work: str, as_of) -> int:
    """Run one step; returns its output row count."""
    if name == "load_raw_tables":
        out = load_raw_tables(spark, root, f"{work}/clean")
        return out.count()
    if name == "order_status_audit":
        frames = clean_frames(spark, f"{work}/clean")
        frames["order_status_history"] = _history_table(spark, root)
        res = order_status_audit(FrameTables(spark, frames))
        res["order_headers"].write.mode("overwrite").parquet(f"{work}/audited/order_headers")
        res["order_status_history"].write.mode("overwrite").parquet(f"{work}/audited/order_status_history")
        res["audit"].write.mode("overwrite").parquet(f"{work}/audited/audit")
        return spark.read.parquet(f"{work}/audited/audit").count()
    if name == "refresh_order_totals":
        frames = clean_frames(spark, f"{work}/clean")
        frames["order_headers"] = spark.read.parquet(f"{work}/audited/order_headers")
        out = refresh_order_totals(FrameTables(spark, frames))
        out.select(*[F.col(c).cast("decimal(12,2)") if c == "total_amount" else F.col(c)
                     for c in out.columns]).write.mode("overwrite").parquet(f"{work}/refreshed/order_headers")
        return spark.read.parquet(f"{work}/refreshed/order_headers").count()
    if name == "materialize_monthly_revenue":
        orders = spark.read.parquet(f"{work}/refreshed/order_headers")
        return materialize_monthly_revenue(spark, orders, f"{work}/monthly_revenue").count()
    if name == "report_pack_export":
        frames = clean_frames(spark, f"{work}/clean")
        frames["order_headers"] = spark.read.parquet(f"{work}/refreshed/order_headers")
        pack = report_pack_export(spark, FrameTables(spark, frames), f"{work}/reports", as_of)
        if pack.where(F.col("failed")).count():
            raise RuntimeError("a report failed")
        return pack.count()
    raise ValueError(name)


def daily_close(spark: SparkSession, root: str, work: str, as_of=S.DEFAULT_AS_OF,
                stop_after: int | None = None) -> DataFrame:
    """Run (or resume) the nightly close over the raw tables in ``root`` inside folder ``work``.

    Returns one row per step: step_no, step_name, rows_out, failed. A
    step that needs a failed step is skipped and marked failed.
    ``stop_after`` ends the run after that step (for example to close in
    two sittings); a later call with the same ``work`` carries on.
    """
    results: dict[str, tuple] = {}
    for i, name in enumerate(STEPS, start=1):
        if stop_after is not None and i > stop_after:
            break
        done = _done_marker(spark, work, i)
        if done is not None and not done["failed"]:  # a failed step is tried again
            results[name] = (i, name, done["rows_out"], done["failed"])
            continue
        if any(results[d][3] for d in NEEDS.get(name, [])):
            row = (i, name, None, True)
        else:
            try:
                row = (i, name, int(_run_step(spark, name, root, work, as_of)), False)
            except Exception:  # recorded as a failed step; later independent steps still run
                LOG.exception("step %s failed", name)
                row = (i, name, None, True)
        spark.createDataFrame([row], STEP_SCHEMA).coalesce(1).write.mode("overwrite").json(
            f"{work}/_progress/step_{i}")
        results[name] = row
    rows = [results[n] for n in STEPS if n in results]
    stamp = dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")
    log = [f"{stamp} step {r[0]} {r[1]} rows_out={r[2]} failed={r[3]}" for r in rows]
    spark.createDataFrame([(line,) for line in log], "value string").coalesce(1).write.mode("overwrite").text(
        f"{work}/run_log")
    return spark.createDataFrame(rows, STEP_SCHEMA)


def main(argv=None) -> int:
    """Command line: ``python -m shopledger.plans.pipeline ROOT WORK [AS_OF]``; exit 1 if a step failed."""
    import sys

    from shopledger.session import build_session
    args = list(sys.argv[1:] if argv is None else argv)
    spark = build_session()
    as_of = dt.date.fromisoformat(args[2]) if len(args) > 2 else S.DEFAULT_AS_OF
    out = daily_close(spark, args[0], args[1], as_of)
    out.show(truncate=False)
    return 1 if out.where(F.col("failed")).count() else 0


if __name__ == "__main__":
    raise SystemExit(main())
