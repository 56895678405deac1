"""Export of string pairs to a key-value store.

Each partition opens one client from a caller-supplied factory, sends pairs in
batches of ``batch_size`` with idempotent set-many calls, retries a failed batch
with back-off, and closes the client. Because a set of the same pair is a no-op,
a rerun after a stop simply resends everything.

The default client writes batches as JSON-lines files in a shared folder, with
the time they were sent; the value sent last counts. For another store pass a
factory for its client (for example a Redis pipeline), which must have
``set_many(pairs)`` and ``close()``.
"""

from __future__ import annotations

import json
import sys
import time
import uuid
from collections.abc import Callable, Iterable

from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("sent_at", T.LongType()),
])


class FileKeyValueClient:
    """Keeps pairs as JSON-lines batch files under ``root``, a path or address
    that all workers share (``hdfs:``, ``s3:``, ``gs:``, ``file:``). An address
    of another kind is an error."""

    def __init__(self, root: str):
        self.files, self.root = FileSystem.from_uri(root)
        self.files.create_dir(self.root)

    def set_many(self, pairs: list[tuple[str, str]]) -> None:
        sent_at = time.time_ns()
        body = "".join(json.dumps({"key": k, "value": v, "sent_at": sent_at}) + "\n" for k, v in pairs)
        name = f"{sent_at}-{uuid.uuid4().hex}.json"
        hidden = f"{self.root}/.{name}.tmp"  # not read until it is whole
        with self.files.open_output_stream(hidden) as out:
            out.write(body.encode("utf-8"))
        self.files.move(hidden, f"{self.root}/{name}")

    def close(self) -> None:
        pass


class FileKeyValueStore:
    """Picklable factory of ``FileKeyValueClient`` for one folder."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self) -> FileKeyValueClient:
        return FileKeyValueClient(self.root)


def _send_partition(rows: Iterable, client_factory: Callable, batch_size: int,
                    retries: int, backoff_s: float) -> None:
    client = client_factory()
    try:
        batch: list[tuple[str, str]] = []

        def flush():
            for attempt in range(retries + 1):
                try:
                    client.set_many(batch)
                    return
                except Exception:
                    if attempt == retries:
                        raise
                    time.sleep(backoff_s * (2 ** attempt))

        for row in rows:
            batch.append((row["key"], row["value"]))
            if len(batch) >= batch_size:
                flush()
                batch = []
        if batch:
            flush()
    finally:
        client.close()


def export_key_values(pairs: DataFrame, client_factory: Callable, batch_size: int = 1000,
                      retries: int = 3, backoff_s: float = 0.5) -> None:
    """Send every ``(key, value)`` row of ``pairs`` (both cast to string).

    This module travels to the executors with the task, so the sender works
    even where the package is not installed on the workers.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = pairs.select(F.col("key").cast("string").alias("key"),
                        F.col("value").cast("string").alias("value"))
    rows.foreachPartition(
        lambda it: _send_partition(it, client_factory, batch_size, retries, backoff_s))


def read_file_store(spark: SparkSession, root: str) -> DataFrame:
    """The pairs held by a ``FileKeyValueStore`` folder: each key with the value sent last."""
    raw = spark.read.schema(PAIR_SCHEMA).json(root)
    return raw.groupBy("key").agg(F.max_by("value", "sent_at").alias("value"))
