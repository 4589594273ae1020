"""Streaming jobs: split feeds, late and repeated rows, and a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from decimal import Decimal as D
from pyspark.errors import StreamingQueryException
from pyspark.sql import types as T

from fixtures import customer, line, order, payment, product, tables
from shopledger import jobs
from shopledger.sources import schemas as S
from shopledger.streaming import followups
from shopledger.streaming import jobs as streams
from shopledger.streaming.store import KeyedStore, read_feed


def _arrow_type(t):
    from pyspark.sql import types as T
    if isinstance(t, T.ArrayType):
        return pa.list_(_arrow_type(t.elementType))
    if isinstance(t, T.DecimalType):
        return pa.decimal128(t.precision, t.scale)
    return {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(), T.DateType: pa.date32(),
            T.BooleanType: pa.bool_(), T.TimestampType: pa.timestamp("us", tz="UTC")}[type(t)]


def _write(folder, name, rows, schema_fields):
    schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema_fields])
    cols = {f.name: [r[i] for r in rows] for i, f in enumerate(schema_fields)}
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, name))


def _write_in_turn(feed, table, parts, fields):
    """One file for each part; a stream reads files in the order of their times, so these are set a minute apart."""
    os.makedirs(feed, exist_ok=True)
    for k, rows in enumerate(parts):
        name = f"{table}_{len(os.listdir(feed))}_{k}.parquet"
        _write(feed, name, rows, fields)
        os.utime(os.path.join(feed, name), (1_750_000_000 + 60 * len(os.listdir(feed)),) * 2)


def test_daily_cash_with_late_and_repeated_rows_survives_restart(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    first = [payment(1, 10, d1, "5.00"), payment(2, 11, d2, "7.00", status="REFUNDED"),
             payment(3, 12, d1, "1.00", status="PENDING")]
    # A repeat of row 1 and a late payment for the first day arrive in a later file.
    second = [payment(1, 10, d1, "5.00"), payment(4, 13, d1, "2.50")]
    fields = S.PAYMENTS.fields
    _write(feed, "payments_0001.parquet", first, fields)
    store = KeyedStore(spark, os.path.join(scratch, "table"), "payment_date", streams.DAILY_CASH)
    store.initialize()
    ck = os.path.join(scratch, "ck")
    streams.daily_cash_stream(spark, read_feed(spark, feed, "payments"), store, ck).awaitTermination()
    _write(feed, "payments_0002.parquet", second, fields)
    # A new run with the same checkpoint resumes after the first file.
    streams.daily_cash_stream(spark, read_feed(spark, feed, "payments"), store, ck).awaitTermination()
    got = {r["payment_date"]: (r["paid"], r["refunded"], r["net_cash"], r["payments"])
           for r in streams.read_daily_cash(store).collect()}
    assert got == {d1: (D("7.50"), D("0.00"), D("7.50"), 2), d2: (D("0.00"), D("7.00"), D("-7.00"), 1)}


def test_current_status_ignores_late_older_rows(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    t1, t2 = dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 2, 10)
    fields = S.ORDER_STATUS_HISTORY.fields
    _write(feed, "order_status_history_1.parquet", [(1, 7, "PLACED", "SHIPPED", t2, "bot")], fields)
    store = KeyedStore(spark, os.path.join(scratch, "table"), "order_id", streams.CURRENT_STATUS)
    store.initialize()
    ck = os.path.join(scratch, "ck")
    streams.status_current_stream(spark, read_feed(spark, feed, "order_status_history"), store, ck).awaitTermination()
    _write(feed, "order_status_history_2.parquet", [(2, 7, None, "PLACED", t1, "bot"),
                                                   (1, 7, "PLACED", "SHIPPED", t2, "bot")], fields)
    streams.status_current_stream(spark, read_feed(spark, feed, "order_status_history"), store, ck).awaitTermination()
    row = store.read().first()
    assert (row["current_status"], row["changes"]) == ("SHIPPED", 2)


def test_order_totals_follow_new_lines(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    day = dt.date(2026, 1, 5)
    t = tables(spark, products=[product(1)], customers=[customer(1)],
               orders=[order(1, 1, day, total="99.00"), order(2, 1, day, total="5.00")])
    store = KeyedStore(spark, os.path.join(scratch, "table"), "order_id", streams.ORDER_TOTALS)
    store.initialize()
    fields = S.ORDER_ITEMS.fields
    _write(feed, "order_items_1.parquet", [line(1, 1, 1, qty=2, price="10.05", disc="0.1000"),
                                           line(9, 42, 1)], fields)
    ck = os.path.join(scratch, "ck")
    streams.order_totals_stream(read_feed(spark, feed, "order_items"), store, ck).awaitTermination()
    _write(feed, "order_items_2.parquet", [line(1, 1, 1, qty=2, price="10.05", disc="0.1000"),
                                           line(2, 1, 1, qty=1, price="1.00")], fields)
    streams.order_totals_stream(read_feed(spark, feed, "order_items"), store, ck).awaitTermination()
    got = {r["order_id"]: r["total_amount"] for r in streams.read_order_totals(t.orders, store).collect()}
    assert got == {1: D("19.09"), 2: D("5.00")}


def test_keyed_store_merges_old_batches(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
    store = KeyedStore(spark, os.path.join(scratch, "table"), "id", schema, merge_every=3)
    store.initialize(spark.createDataFrame([(0, "first"), (99, None)], schema))
    expected = {0: "first", 99: None}
    for batch in range(8):
        rows = [(key, None if key == 4 else f"batch {batch}") for key in range(batch % 3, 8, 3)]
        store.upsert(spark.createDataFrame([(1, "stopped half-way")], schema), batch)
        store.upsert(spark.createDataFrame(rows, schema), batch)  # the batch runs again and replaces its own rows
        expected.update(rows)
        assert {r.id: r.note for r in store.read().collect()} == expected
    # Folders that a merge has replaced are not read any more: a row added to one stays unseen.
    store.upsert(spark.createDataFrame([(500, "unseen")], schema), 2)
    assert {r.id: r.note for r in store.read().collect()} == expected
    assert {r.id for r in store.rows_before(7).collect()} == expected.keys()


def test_place_orders_stream_equals_one_pass(spark, scratch):
    from shopledger.operators.placement import place_orders
    at = dt.datetime(2026, 8, 1)
    requests = [(i, 1, [1, 2][: 1 + i % 2], [2, 1][: 1 + i % 2], None, None, at) for i in range(1, 13)]
    t = tables(spark, products=[product(1, stock=9), product(2, stock=3)], customers=[customer(1)],
               requests=requests)
    once = {r["request_id"]: (r["accepted"], r["reason"]) for r in place_orders(t)["outcome"].collect()}
    feed = os.path.join(scratch, "feed")
    _write_in_turn(feed, "order_requests", [requests[:4], requests[4:8], requests[8:]], S.ORDER_REQUESTS.fields)
    work, ck = os.path.join(scratch, "work"), os.path.join(scratch, "ck")
    streams.place_orders_stream(spark, t, read_feed(spark, feed, "order_requests", max_files_per_trigger=1),
                                work, ck).awaitTermination()
    streamed = {r["request_id"]: (r["accepted"], r["reason"])
                for r in streams.read_stream_outcomes(spark, work).collect()}
    assert streamed == once
    ids = [r["order_id"] for r in spark.read.option("basePath", work).parquet(f"{work}/epoch=*/order_headers").collect()]
    assert len(ids) == len(set(ids)) == sum(1 for v in once.values() if v[0])
    pays = [r["payment_id"] for r in spark.read.option("basePath", work).parquet(f"{work}/epoch=*/payments").collect()]
    assert len(pays) == len(set(pays)) == len(ids)


def test_a_request_that_arrives_too_late_stops_the_stream(spark, scratch):
    at = dt.datetime(2026, 8, 1)
    requests = [(i, 1, [1], [1], None, None, at) for i in range(1, 5)]
    t = tables(spark, products=[product(1)], customers=[customer(1)], requests=requests)
    feed = os.path.join(scratch, "feed")
    _write_in_turn(feed, "order_requests", [requests[2:], requests[:2]], S.ORDER_REQUESTS.fields)
    query = streams.place_orders_stream(spark, t, read_feed(spark, feed, "order_requests", max_files_per_trigger=1),
                                        os.path.join(scratch, "work"), os.path.join(scratch, "ck"))
    with pytest.raises(StreamingQueryException, match="request 1 arrived after request 4"):
        query.awaitTermination()


def _in_batches(spark, scratch, table, parts, start, store):
    """Write one part after another and run the stream after each, as if it had been stopped in between."""
    feed = os.path.join(scratch, "feed")
    for part in parts:
        _write_in_turn(feed, table, [part], S.SCHEMAS[table].fields)
        start(read_feed(spark, feed, table)).awaitTermination()
        yield store


def test_overdue_alerts_are_raised_dated_and_withdrawn(spark, scratch):
    def at(day, hour=0):
        return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)

    day = dt.date(2026, 3, 1)  # due on 7 March
    t = tables(spark, orders=[order(i, 9, day, "PLACED") for i in (1, 2, 3)] + [order(4, 9, day, "SHIPPED"), order(5, 9, dt.date(2026, 3, 9), "PLACED")])
    parts = [[(1, 99, "PLACED", "SHIPPED", at(7), "bot")],  # the deadline itself is not late yet
             [(2, 99, "PLACED", "SHIPPED", at(7, 1), "bot"), (3, 1, "PLACED", "PLACED", at(2), "bot")],
             [(4, 1, "PLACED", "SHIPPED", at(8), "bot"), (5, 2, "PLACED", "SHIPPED", at(6), "bot"), (2, 99, "PLACED", "SHIPPED", at(7, 1), "bot")],
             [(6, 1, "PLACED", "lost", at(7, 2), "bot"), (7, 5, "PLACED", "SHIPPED", at(16), "bot")]]
    store = KeyedStore(spark, os.path.join(scratch, "table"), "order_id", followups.OVERDUE_ORDERS)
    store.initialize()

    def start(feed):
        return followups.overdue_orders_stream(spark, t.orders, feed, store, scratch, os.path.join(scratch, "ck"))

    steps = [{(r.order_id, r.left_at and r.left_at.astimezone(dt.timezone.utc)) for r in followups.read_overdue_orders(s).collect()}
             for s in _in_batches(spark, scratch, "order_status_history", parts, start, store)]
    assert steps == [set(), {(1, None), (2, None), (3, None)}, {(1, at(8)), (3, None)}, {(1, at(7, 2)), (3, None), (5, at(16))}]


def test_retry_sessions_are_joined_by_late_arrivals(spark, scratch):
    def at(hours):
        return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)

    day = dt.date(2026, 3, 1)
    pays = [payment(1, 7, day, status="FAILED"), payment(2, 7, day, status="PENDING"), payment(3, 7, day), payment(4, 7, day, status="REFUNDED"),
            payment(5, 8, day), payment(3, 7, day)]
    t = tables(spark, payments=pays)
    parts = [[(1, 1, at(0)), (2, 3, at(96)), (3, 5, at(1)), (4, 77, at(2))], [(5, 2, at(49))], [(6, 2, at(48)), (7, 3, at(96)), (8, 4, at(97))]]
    store = KeyedStore(spark, os.path.join(scratch, "table"), "order_id", followups.RETRY_SESSIONS)
    store.initialize()

    def start(feed):
        return followups.payment_retry_stream(t.payments_raw, feed, store, os.path.join(scratch, "ck"))

    steps = [{tuple(r)[3:] for r in followups.read_retry_sessions(s).collect()}
             for s in _in_batches(spark, scratch, "payment_arrivals", parts, start, store)]
    # An hour too late to follow the failed attempt; a repeated arrival then shows that it came earlier.
    assert steps == [{(1, 1, False)}, {(1, 1, False)}, {(3, 1, True)}]


def test_jobs_read_tables_stored_as_folders(spark, scratch):
    """A table may be a folder of part files, with the requests of the later file listed first."""
    day = dt.date(2026, 3, 1)
    for name, fields, parts in [
            ("payments", S.PAYMENTS, [[payment(1, 10, day), payment(2, 10, day)], [payment(1, 10, day), payment(3, 11, day, status="LOST")]]),
            ("products", S.PRODUCTS, [[product(1, stock=3)]]), ("customers", S.CUSTOMERS, [[customer(1)]]),
            ("order_headers", S.ORDER_HEADERS, [[]]), ("order_items", S.ORDER_ITEMS, [[]]),
            ("order_requests", S.ORDER_REQUESTS, [[(i, 1, [1], [2], "WEB", "UPI", dt.datetime(2026, 3, 1, 9))] for i in (2, 1)])]:
        os.makedirs(os.path.join(scratch, f"{name}.parquet"))
        for k, rows in enumerate(parts):
            _write(os.path.join(scratch, f"{name}.parquet"), f"part-{k}.parquet", rows, fields.fields)
            os.utime(os.path.join(scratch, f"{name}.parquet", f"part-{k}.parquet"), (1_750_000_000 + 60 * k,) * 2)
    assert sorted(r.payment_id for r in jobs.payments_stream_ingest(spark, scratch).collect()) == [1, 2]
    assert {r.request_id: r.accepted for r in jobs.place_orders_stream(spark, scratch).collect()} == {1: True, 2: False}
