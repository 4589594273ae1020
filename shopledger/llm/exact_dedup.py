"""Exact deduplication as a stream with keyed state.

Arriving documents are appended to a content store together with their
SHA-256 digest. A streaming aggregation keeps, per digest and without expiry,
the identifier of the document that stays and the place of its bytes in the
store. The state lives in RocksDB on the executors' disks with snapshots in
the shared folder, so it may outgrow memory and survives lost executors.
Copies of one text are combined before the shuffle: a text that makes up a
third of all rows sends one row per task. The full bytes of every hit are
compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.session import new_run_dir

#: Keyed state on disk, with one bounded memory pool per executor. Stores reserve
#: no disk ahead of need: many small ones would hold megabytes each.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def track_copies(spark: SparkSession, store: str, groups: str, progress: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Bring the groups in folder ``groups`` up to date with the documents in ``store``.

    ``progress`` holds the stream's position and state: a later call with the
    same folders reads only the files added since. Each micro-batch writes
    the groups it has touched to a folder of its own, so a replayed batch
    changes nothing.
    """
    session = spark.newSession()
    partitions = "spark.sql.shuffle.partitions"
    for key, value in {**STATE_CONF, partitions: spark.conf.get(partitions)}.items():
        session.conf.set(key, value)
    reader = session.readStream.schema(session.read.parquet(store).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = reader.parquet(store).groupBy("digest").agg(
        F.max(F.struct("id", "locator")).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
    (state.writeStream.outputMode("update").option("checkpointLocation", progress).trigger(availableNow=True)
     .foreachBatch(lambda rows, batch: rows.write.mode("overwrite").parquet(f"{groups}/batch={batch}"))
     .start().awaitTermination())


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the rows of ``docs`` by identical text; the largest ``key`` of a group stays.

    Returns one row per input row: ``doc`` (a struct with every input column),
    ``digest``, ``keep_id``, ``group_size`` and ``kept``. A NULL text counts as
    empty. A NULL key stays only if its group has no other; of rows that also
    share the key, exactly one stays. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "exact_dedup")
    store, groups = f"{folder}/store", f"{folder}/groups"
    body = F.coalesce(F.col(text), F.lit(""))
    (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(key).alias("id"),
                 F.unhex(F.sha2(body, 256)).alias("digest"), F.monotonically_increasing_id().alias("locator"))
     .write.parquet(store))
    track_copies(spark, store, groups, f"{folder}/progress")

    stored = spark.read.parquet(store)
    schema = "digest binary, keeper struct<id: {}, locator: bigint>, group_size bigint".format(
        stored.schema["id"].dataType.simpleString())
    latest = (spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(groups)
              .groupBy("digest").agg(F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size")))
    _compare_bytes(stored.select("digest", F.coalesce(F.col(f"doc.`{text}`"), F.lit("")).alias("body")))
    return stored.join(latest, "digest").select(
        "doc", "digest", F.col("keeper.id").alias("keep_id"), "group_size",
        (F.col("locator") == F.col("keeper.locator")).alias("kept"))


def _compare_bytes(stored: DataFrame) -> None:
    """Compare the full texts behind every digest; raise if one covers two texts.

    The smallest and the largest text of a group are equal only if all are.
    Each task combines its copies first, and the text moves once.
    """
    clash = (stored.groupBy("digest").agg(F.min("body").alias("low"), F.max("body").alias("high"))
             .where("low != high").select("digest").head(1))
    if clash:
        raise ValueError(f"different texts share the digest {clash[0][0].hex()}")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row left of each group of identical texts."""
    return find_copies(docs).where("kept").select("doc.*")
