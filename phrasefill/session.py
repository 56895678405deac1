"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state (seen record and request ids, open hours) lives in RocksDB on
# local disk instead of the JVM heap; its stores share one limit of memory.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Settings every job relies on: event days are UTC, AQE re-plans joins and
# splits skewed partitions at run time, and the web UI stays off.
DEFAULT_CONF = STATE_CONF | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "phrasefill",
                  conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state as ``STATE_CONF`` says, in
    any session, unless it has settings of its own. A query copies the settings
    when it starts, so the session gets its old ones back."""
    added = [key for key in STATE_CONF if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, STATE_CONF[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def work_root(spark: SparkSession) -> str:
    """The shared folder for saved intermediate tables and checkpoints.

    Uses ``spark.checkpoint.dir`` as the cluster names it. Only when it is
    unset on a single machine (a laptop or a test) does it fall back to a folder
    under the warehouse directory and register that as the checkpoint folder. A
    cluster without the setting is an error: its workers share no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all workers share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_phrasefill_work"
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
