"""Keyed stores: salted, bucketed, sorted tables that serve point reads.

A store is a Parquet table partitioned by ``salt``: bucket ``i`` is exactly the
folder ``salt=i``, written by one task into one file whose rows are ascending
by the sort columns (row key, then qualifier). This is the bulk-load layout of
a pre-split key-value table: each bucket maps to one region, and a lookup that
states the salt reads one folder only. The bucket count grows with the data
(see ``operators.layout.plan_buckets``), so files stay a bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phrasefill.functions import salt
from phrasefill.sources.layout import write_layout


TARGET_FILE_BYTES = 256 * 1024 * 1024


def cluster_by_salt(df: DataFrame, buckets: int, salt_col: str = "salt",
                    sort_by: tuple[str, ...] = ("row_key",), files_per_bucket: int = 1) -> DataFrame:
    """Route each salt bucket to its own task(s) and sort the rows.

    With one file per bucket, ``repartitionById`` sends salt ``i`` to
    partition ``i``, so no two salts share a task and none is empty by accident
    of hashing. With more, the rows are range-partitioned on (salt, sort
    columns) into ``buckets * files_per_bucket`` tasks: every bucket is split
    into sorted, non-overlapping files, and all rows of one row key (the first
    sort column) land in the same file, so a hot row key stays whole. The salt leads the sort so a
    partitioned writer keeps the row order.
    """
    if files_per_bucket <= 1:
        # A salt outside 0..buckets-1 (say, from an older bucket count) or not
        # a number is still routed somewhere; its folder keeps the salt it has.
        bucket = F.pmod(F.coalesce(F.col(salt_col).try_cast("int"), F.lit(0)), F.lit(buckets))
        routed = df.repartitionById(buckets, bucket)
    else:
        # Ranges are cut on (salt, row key) only, so one row key never spans files.
        routed = df.repartitionByRange(buckets * files_per_bucket, F.col(salt_col), F.col(sort_by[0]))
    return routed.sortWithinPartitions(salt_col, *sort_by)


def write_keyed_store(df: DataFrame, path: str, buckets: int, key_column: str,
                      sort_by: tuple[str, ...] = ("row_key",), salt_col: str = "salt",
                      family: str | None = None, qualifier: str | None = None,
                      mode: str = "errorifexists", options: dict | None = None,
                      files_per_bucket: int = 1, page_size: int | None = None,
                      finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write ``df`` (which already has ``salt`` and ``row_key``) as a store.

    ``finish`` is applied to the rows once they are in their bucket and sorted, for columns too long to move.
    ``page_size`` is recorded for stores whose values are pages. Files are compressed with zstd, as example ids
    are long and alike. ``options`` pass straight to the Parquet writer, e.g.
    ``compression``, ``parquet.bloom.filter.enabled#row_key``,
    ``parquet.page.size`` or ``maxRecordsPerFile``.
    """
    placed = cluster_by_salt(df, buckets, salt_col, sort_by, files_per_bucket)
    writer = (finish(placed) if finish else placed).write.mode(mode)
    for key, value in {"compression": "zstd", **(options or {})}.items():
        writer = writer.option(key, value)
    writer.partitionBy(salt_col).parquet(path)
    write_layout(df.sparkSession, path, key_column, buckets, family, qualifier, sort_by, page_size)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store back. ``salt`` stays a partition column, so a filter on it
    skips whole buckets, and stays text ('07', not 7)."""
    found = spark.read.parquet(path).schema
    return spark.read.schema(T.StructType([
        T.StructField(f.name, T.StringType() if f.name == "salt" else f.dataType) for f in found])).parquet(path)


def lookup_salts(store: DataFrame, salts: list[str]) -> DataFrame:
    """Restrict a store read to some buckets; prunes to those folders."""
    return store.where(F.col("salt").isin(salts))


def prune_to_salts(df: DataFrame, salt_col: str, keys: DataFrame, key_col: str, buckets: int) -> DataFrame:
    """Keep the partitions of ``df`` (partitioned by ``salt_col``) that the
    distinct ``keys`` fall in. At most ``buckets`` salt values reach the
    driver, and the filter on the partition column prunes whole folders."""
    wanted = [r[0] for r in keys.select(salt(F.col(key_col), buckets)).distinct().collect()]
    return df.where(F.col(salt_col).isin(wanted))


def scan_store(store: DataFrame) -> DataFrame:
    """Each row key of a store once. Every bucket is scanned in parallel and
    the keys are de-duplicated by a distributed aggregate; none reaches the
    driver."""
    return store.select("row_key").distinct()


def count_store_rows(store: DataFrame) -> DataFrame:
    """Rows (distinct row keys) and cells of a store, as one aggregate row."""
    per_row = store.groupBy("row_key").agg(F.count(F.lit(1)).alias("cells"))
    return per_row.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                       F.coalesce(F.sum("cells"), F.lit(0)).cast("bigint").alias("n_cells"))
