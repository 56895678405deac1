"""Idempotent micro-batch sinks and the current view over a change log.

Batch ``N`` is written to a fresh attempt folder under ``batch_id=N`` and
committed when complete. A batch replayed after a restart writes a new
attempt; readers take the newest committed attempt of each batch id, so a
replay never adds rows twice and nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phrasefill.session import state_on_disk
from phrasefill.sources.commits import mark_committed, new_attempt, newest_per_tag


def batch_attempt(out_path: str, batch_id: int) -> str:
    return new_attempt(out_path, f"batch_id={batch_id}")


def batch_writer(out_path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing batch N to a committed attempt."""

    def write(batch: DataFrame, batch_id: int) -> None:
        df = transform(batch) if transform else batch
        attempt = batch_attempt(out_path, batch_id)
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(attempt)
        mark_committed(batch.sparkSession, attempt)

    return write


def start_foreach(stream: DataFrame, write, checkpoint: str, output_mode: str = "update",
                  available_now: bool = True, processing_time: str | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` function and a checkpoint."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(stream.sparkSession):
        return writer.start()


def start(stream: DataFrame, out_path: str, checkpoint: str, output_mode: str = "update",
          available_now: bool = True, processing_time: str | None = None,
          transform: Callable[[DataFrame], DataFrame] | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with the idempotent per-batch Parquet sink."""
    return start_foreach(stream, batch_writer(out_path, transform), checkpoint, output_mode,
                         available_now, processing_time, name)


def run_until_done(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to drain their input, raising any error."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def committed_batches(spark: SparkSession, out_path: str) -> list[str]:
    """The newest committed attempt folder of every batch id."""
    return list(newest_per_tag(spark, out_path).values())


def read_log(spark: SparkSession, out_path: str, sub: str | None = None) -> DataFrame:
    """All committed batches of a sink (``sub`` picks a folder inside each)."""
    paths = committed_batches(spark, out_path)
    if sub:
        paths = [f"{p}/{sub}" for p in paths]
    if not paths:
        raise FileNotFoundError(f"no committed batches under {out_path}")
    return spark.read.parquet(*paths)


def current_view(log: DataFrame, key: list[str], order: str = "batch_id") -> DataFrame:
    """Newest row per key in a change log, by ``order`` (the batch by default)."""
    cols = [c for c in log.columns if c not in key and c != "batch_id"]
    best = F.max_by(F.struct(*cols), F.col(order))
    return log.groupBy(*key).agg(best.alias("_r")).select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])
