"""Scores for whom to contact: how likely each buyer is to order again soon."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dates import as_date, date_lit, days_between

#: Days added to a customer's age, so that one early order does not look like a habit.
SETTLING_DAYS = 180

FEATURES = ["pace", "orders", "recent_orders", "age", "silence"]


def buying_habits(orders: DataFrame, cutoff, days: int = 90) -> DataFrame:
    """One row per customer with a completed order before ``cutoff``: ``customer_id`` and ``FEATURES``.

    Only orders before ``cutoff`` count. All features are logarithms, as the
    tenth order tells less than the second.
    """
    age = days_between(F.min("order_date"), date_lit(cutoff))
    recent = F.count_if(F.col("order_date") >= date_lit(as_date(cutoff) - dt.timedelta(days=days)))
    return (orders.where(F.col("order_date") < date_lit(cutoff)).groupBy("customer_id")
            .agg(F.log(F.count(F.lit(1)) / (age + SETTLING_DAYS)).alias("pace"), F.log1p(F.count(F.lit(1))).alias("orders"),
                 F.log1p(recent).alias("recent_orders"), F.log1p(age).alias("age"),
                 F.log1p(days_between(F.max("order_date"), date_lit(cutoff))).alias("silence"),
                 F.bool_or(F.col("status") == "COMPLETED").alias("_buyer"))
            .where("_buyer").drop("_buyer"))


def repurchase_scores(orders: DataFrame, cutoff=dt.date(2026, 6, 1), days: int = 90) -> DataFrame:
    """The chance that each buyer orders again within ``days`` days from ``cutoff``.

    A logistic regression learns from the ``days`` days before ``cutoff`` which
    habits led to another order, and is applied to the habits at ``cutoff``.
    Later orders are never read. Where there was no buyer to learn from,
    every score is 0.5.
    """
    earlier = as_date(cutoff) - dt.timedelta(days=days)
    came_back = orders.where((F.col("order_date") >= date_lit(earlier)) & (F.col("order_date") < date_lit(cutoff))).select(
        "customer_id", F.lit(1.0).alias("label")).distinct()
    known = buying_habits(orders, earlier, days).join(came_back, "customer_id", "left").fillna(0.0, ["label"])
    buyers = buying_habits(orders, cutoff, days)
    if known.isEmpty():
        return buyers.select("customer_id", F.lit(0.5).alias("score"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(assemble.transform(known).select("features", "label"))
    # Written out as a column, the model's formula leaves no model object for the tasks to load.
    margin = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return buyers.select("customer_id", (1 / (1 + F.exp(-margin))).alias("score"))
