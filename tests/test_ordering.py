"""Distributed row numbers, running sums and tiles agree with Spark's own window functions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopledger.functions.ordering import global_row_number, global_running_sum, tile, top_n


def test_row_number_matches_window(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, v int").repartition(7)
    ours = global_row_number(df, [F.col("v").desc(), F.col("id").asc()], "n")
    ref = df.withColumn("n", F.row_number().over(Window.orderBy(F.col("v").desc(), F.col("id").asc())))
    assert sorted(ours.select("id", "n").collect()) == sorted(ref.select("id", "n").collect())


def test_running_sum_matches_window(spark):
    rows = [(i, (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, v bigint").repartition(5)
    ours = global_running_sum(df, [F.col("id").asc()], "v", "s")
    ref = df.withColumn("s", F.sum("v").over(Window.orderBy("id").rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(ours.select("id", "s").collect()) == sorted(ref.select("id", "s").collect())


def test_tile_matches_ntile(spark):
    for n in range(1, 40):
        df = spark.range(n).withColumn("rn", F.row_number().over(Window.orderBy("id")))
        for k in (4, 5):
            got = df.select(tile("rn", F.lit(n), k).alias("t"),
                            F.ntile(k).over(Window.orderBy("id")).alias("e")).collect()
            assert all(r["t"] == r["e"] for r in got), (n, k)


def test_seven_buyers_in_quintiles(spark):
    df = spark.range(7).withColumn("rn", F.col("id") + 1)
    assert [r[0] for r in df.orderBy("rn").select(tile("rn", F.lit(7), 5)).collect()] == [1, 1, 2, 2, 3, 4, 5]


def test_top_n_numbers_in_order(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(20)], "id bigint, v int")
    top = top_n(df, [F.col("v").desc(), F.col("id").asc()], 5).orderBy("rank_no").collect()
    assert [(r["id"], r["rank_no"]) for r in top] == [(3, 1), (7, 2), (11, 3), (15, 4), (19, 5)]
