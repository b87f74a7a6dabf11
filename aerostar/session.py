"""Session settings and the shared work folder.

Jobs that must write intermediate results (staged table versions, streaming
checkpoints, landed copies) put them under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage; a
local default is only made when the session runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution with skew splitting, UTC
# session time, exact (ANSI) arithmetic and casts, and streaming state kept in
# RocksDB so it can grow beyond executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "aerostar", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged writes.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a fresh local folder is made and registered; on a cluster an
    unset folder is an error, as executors could not share a local one.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aerostar-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder name unique to one run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet folder under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` does, so a lost executor
    recomputes from the written files rather than from the sources, and reused
    results are computed once. Unlike an RDD checkpoint, the result keeps
    file statistics that adaptive execution uses to size joins. A recomputed
    task of the result reads the same rows in the same order.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
