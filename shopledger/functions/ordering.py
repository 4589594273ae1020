"""Global row numbers and tiles without a single-partition window.

An unpartitioned window moves every row into one task. Here rows are range
partitioned on the sort keys, numbered inside each partition, and shifted by
the row counts of the partitions before them (one small row per partition,
broadcast). The range bounds come from sampling, so the numbered rows are
checkpointed to the shared folder: a retried task then sees the same rows,
bounds and numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_num") -> DataFrame:
    """Add ``name`` = 1..n in the total order ``order`` (must break all ties)."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = freeze(ranged.withColumn("_rid", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    # One row per partition: a window over it is tiny.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_rid") - F.col("_first") + F.lit(1)) \
        .drop("_rid", "_part", "_offset", "_first")


def tile(row_number, total, tiles: int) -> Column:
    """The NTILE(tiles) bucket of 1-based ``row_number`` among ``total`` rows.

    With q = total div tiles and r = total mod tiles the first r tiles hold
    q + 1 rows and the rest q rows.
    """
    i = F.col(row_number) if isinstance(row_number, str) else row_number
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    in_big = F.ceil(i / (q + 1))
    in_small = r + F.ceil(F.try_divide(i - big, q))
    return F.when(i <= big, in_big).otherwise(in_small).cast("int")


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank_no") -> DataFrame:
    """The first ``n`` rows in ``order`` (a total order), numbered 1..n in ``name``.

    Planned as a distributed top-k (each task keeps its best n); only the n
    survivors meet in one task to be numbered.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_running_sum(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` over this row and every row before it in ``order``.

    Same layout as ``global_row_number``: range partitions are summed in
    place, and each partition adds the totals of the partitions before it.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = freeze(ranged.withColumn("_rid", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))
    sums = tagged.groupBy("_part").agg(F.sum(value).alias("_psum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_offset", F.sum("_psum").over(before)).select("_part", "_offset")
    within = Window.partitionBy("_part").orderBy("_rid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = tagged.join(F.broadcast(offsets), "_part")
    running = F.sum(value).over(within)
    return summed.withColumn(name, F.when(F.col("_offset").isNull(), running)
                             .otherwise(F.col("_offset") + running)).drop("_rid", "_part", "_offset")


def freeze(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once for several later passes, as a reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
