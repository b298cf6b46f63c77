"""Spark session setup and shared working folders.

All jobs assume UTC: window boundaries are multiples of the slide since the
Unix epoch and every report formats its times in UTC.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans shuffles at run time (coalescing
# small partitions and splitting skewed ones); the session time zone fixes how
# timestamps are formatted in reports and CSV files; streaming state lives in
# RocksDB, off the JVM heap, since the edge state grows with the graph.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "trendlines", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make the session format and parse times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only when neither is set and the session runs in local
    mode, as in tests, a fresh local folder is created and registered; on a
    cluster an unset folder is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="trendlines-checkpoints-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it.

    Used where a result feeds several later steps, so its inputs are read and
    its work done once, and so lineage stays short when an executor is lost.
    """
    return write_table(df, "materialized")


def write_table(df, name: str):
    """Write ``df`` as a parquet table in a new folder under the shared folder.

    Returns a DataFrame reading the table. Like a reliable checkpoint it cuts
    the lineage, so a lost executor costs a re-read, not a recomputation; the
    table is columnar and compressed, and ``df`` is computed once (an eager
    checkpoint of a plan that is not cached computes its last stage twice).
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
