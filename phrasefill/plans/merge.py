"""Incremental n-gram totals: fold newly arrived shards into saved totals.

The totals live as snapshots, each a committed attempt folder holding the
totals and the list of shards they include. A merge reads the newest
committed snapshot, skips shards it already holds, adds the counts of the new
ones and commits a new snapshot. A merge stopped midway never commits, so
readers keep using the previous snapshot; nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasefill.operators.counts import ngram_totals
from phrasefill.sources.commits import committed, mark_committed, new_attempt, newest

TAG = "snapshot"


def snapshot_count(spark: SparkSession, root: str) -> int:
    """Number of committed snapshots."""
    return len(committed(spark, root, TAG))


def read_merged_totals(spark: SparkSession, root: str) -> DataFrame:
    snap = newest(spark, root, TAG)
    if snap is None:
        raise FileNotFoundError(f"no committed totals under {root}")
    return spark.read.parquet(f"{snap}/totals").select(F.col("n").cast("int"), "ngram", "freq")


def merge_shards(spark: SparkSession, records: DataFrame, root: str) -> int:
    """Add the shards of ``records`` not yet loaded; returns the number of
    committed snapshots afterwards (unchanged when nothing was new)."""
    snap = newest(spark, root, TAG)
    if snap:
        loaded = spark.read.parquet(f"{snap}/shards")
        prev = spark.read.parquet(f"{snap}/totals")
    else:
        loaded = spark.createDataFrame([], "shard string")
        prev = None
    new_records = records.join(loaded, "shard", "left_anti")
    new_shards = new_records.select("shard").distinct()
    if new_shards.isEmpty():
        return snapshot_count(spark, root)
    added = ngram_totals(new_records)
    merged = added if prev is None else (
        prev.select("n", "ngram", "freq").unionByName(added)
        .groupBy("n", "ngram").agg(F.sum("freq").alias("freq")))
    attempt = new_attempt(root, TAG)
    loaded.unionByName(new_shards).write.parquet(f"{attempt}/shards")
    merged.write.parquet(f"{attempt}/totals")
    mark_committed(spark, attempt)
    return snapshot_count(spark, root)
