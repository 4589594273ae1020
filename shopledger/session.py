"""Session settings and the shared work folder.

Jobs that write tables put them under the folder named by the session's
``spark.checkpoint.dir`` so that every executor sees the same files; lineage
is cut only with checkpoints in that shared folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC dates, adaptive execution with skew
#: splitting, streaming state kept in RocksDB (off-heap, spills to local
#: disk, snapshots to the checkpoint folder), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a popular product's lines even where the grouping after the join then needs a shuffle of its own.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "shopledger", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    Named by ``spark.checkpoint.dir``. A session on one machine may do without
    the setting and then uses its warehouse folder; on a cluster that is an error.
    """
    path = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        path = spark.conf.get("spark.sql.warehouse.dir")
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder that all executors share")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let checkpoints go to the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under ``shared_dir``."""
    return f"{shared_dir(spark)}/shopledger/{job}/{uuid.uuid4().hex}"
