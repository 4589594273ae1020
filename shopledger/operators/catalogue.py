"""Catalogue upkeep: taking on new products and following their stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.dates import utc_date
from shopledger.sources.schemas import DEFAULTS
from shopledger.sources.sinks import append_rows


def append_products(products: DataFrame, feed: DataFrame, out: str) -> None:
    """Append the acceptable rows of ``feed`` to the catalogue.

    Omitted columns take their declared default. Writes the whole catalogue to
    ``products`` under ``out`` and the refused rows, each with the first rule it
    breaks, to ``refused``. Of several acceptable rows for one product the one
    with the lowest ``entry_id`` is taken; a refused row never blocks another.
    """
    filled = feed.withColumns({c: F.coalesce(c, F.lit(v)) for c, v in DEFAULTS["products"].items()})
    known = products.select("product_id", F.lit(True).alias("_known"))
    rule = (F.when(F.col("category").isNull(), "category missing")
            .when((F.length("product_name") > 150) | (F.length("category") > 60), "text too long")
            .when(F.col("price") <= 0, "price not positive")
            .when((F.col("cost_price") < 0) | (F.col("cost_price") > F.col("price")), "cost out of range")
            .when(F.col("stock") < 0, "negative stock")
            .when(F.col("_known"), "already in the catalogue"))
    checked = filled.join(known, "product_id", "left").withColumn("rule", rule)
    first = checked.where("rule IS NULL").groupBy("product_id").agg(F.min("entry_id").alias("_first"))
    later = F.when(F.col("entry_id") > F.col("_first"), "product repeated in the feed")
    judged = checked.join(first, "product_id", "left").withColumn("rule", F.coalesce("rule", later))
    append_rows(products, judged.where("rule IS NULL")).write.parquet(f"{out}/products")
    judged.where("rule IS NOT NULL").select(*feed.columns, "rule").write.parquet(f"{out}/refused")


def stock_ledger(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Running stock after each movement, and the first UTC date on which it was negative.

    Movements apply in order of time and id on top of the catalogue's stock;
    exact repeats count once and unknown products are left out. Movements are
    summed within each day and shifted by the totals of the days before, so a
    busy product is spread over many tasks.
    """
    known = movements.dropDuplicates(["movement_id"]).join(products.select("product_id", "stock"), "product_id")
    # Movements without a time come first, in a day of their own.
    moves = known.withColumn("_day", F.coalesce(F.unix_date(utc_date("moved_at")), F.lit(-2**31)))
    within = Window.partitionBy("product_id", "_day").orderBy("moved_at", "movement_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("product_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moves.groupBy("product_id", "_day").agg(F.sum("delta").alias("_total"))
            .select("product_id", "_day", F.sum("_total").over(earlier).alias("_shift")))
    so_far = F.coalesce(F.col("_shift") + F.col("_within"), "_shift", "_within")
    ledger = (moves.withColumn("_within", F.sum("delta").over(within)).join(days, ["product_id", "_day"])
              .withColumn("stock_after", F.col("stock").cast("bigint") + so_far))
    negative = ledger.where("stock_after < 0").groupBy("product_id").agg(utc_date(F.min("moved_at")).alias("first_negative_on"))
    return ledger.join(negative, "product_id", "left").select(
        "movement_id", "product_id", "moved_at", "delta", "stock_after", "first_negative_on")
