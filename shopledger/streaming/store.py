"""Feeds read as streams, and a keyed table that streaming jobs upsert into.

Parquet has no MERGE, so ``KeyedStore`` never changes a file: each micro-batch
writes the rows of its changed keys to a folder of its own. A batch that is
stopped half-way and run again overwrites that folder alone, and all other rows
stay as they are. Every so often the rows of all finished batches are merged into
one folder, so that a reader opens a bounded number of batches however long the
stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shopledger.sources.schemas import SCHEMAS

#: The number under which a table's first rows are stored; micro-batches count from 0.
_START = -1


def read_feed(spark: SparkSession, folder: str, table: str, glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files in ``folder`` as a stream with the declared schema.

    ``glob`` selects them (default ``<table>*.parquet``), be each one file or
    a folder of part files; new ones arrive as new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces even a plain name is a pattern, which may match a file as well as a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{glob or f'{table}*.parquet'}}}")


class KeyedStore:
    """A Parquet table upserted by key: a reader takes each key's row from its latest batch.

    ``merge_every`` is the number of micro-batches between two merges. Folders
    that a merge has replaced are no longer read and are left in place, as a
    reader may still have them open; they can be deleted once none has.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType, merge_every: int = 50):
        self.spark, self.path, self.key, self.schema, self.merge_every = spark, path, key, schema, merge_every

    def initialize(self, rows: DataFrame | None = None) -> None:
        """Create the table, empty or from ``rows``."""
        empty = self.spark.createDataFrame([], self.schema)
        self._write(empty, f"batches/batch={_START}")
        self._publish(empty if rows is None else rows, _START)

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Store whole rows, one per key, under the number of their micro-batch."""
        if batch > 0 and batch % self.merge_every == 0 and self._merged_until() < batch - 1:
            self._publish(self._latest(self._rows(batch)), batch - 1)
        self._write(rows, f"batches/batch={batch}")

    def rows_before(self, batch: int) -> DataFrame:
        """The rows stored by earlier micro-batches; some that were replaced are among them."""
        return self._rows(batch).drop("batch")

    def read(self) -> DataFrame:
        return self._latest(self._rows())

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/{folder}")

    def _publish(self, rows: DataFrame, until: int) -> None:
        """Write the merged rows of all batches up to ``until``; readers use them once the mark beside them exists."""
        self._write(rows, f"merged/until={until}")
        self.spark.createDataFrame([(until,)], "merged int").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/marks/until={until}")

    def _merged_until(self) -> int:
        return self.spark.read.schema("merged int").parquet(f"{self.path}/marks").agg(F.max("merged")).first()[0]

    def _rows(self, before: int | None = None) -> DataFrame:
        """The merged rows and those of later batches, with the number of their ``batch``."""
        until = self._merged_until()
        merged = self.spark.read.schema(self.schema).parquet(f"{self.path}/merged/until={until}").withColumn("batch", F.lit(until))
        later = self.spark.read.schema(StructType([*self.schema.fields, StructField("batch", IntegerType())])).parquet(
            f"{self.path}/batches").where(F.col("batch") > until)
        return merged.unionByName(later if before is None else later.where(F.col("batch") < before))

    def _latest(self, rows: DataFrame) -> DataFrame:
        row = F.struct(*self.schema.fieldNames())
        return rows.groupBy(F.col(self.key).alias("_key")).agg(F.max_by(row, "batch").alias("_row")).select("_row.*")
