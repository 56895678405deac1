"""Upsert of freshly built cells into an existing versioned candidate store.

New cells are appended as a named version batch under ``versions_root``,
stamped one microsecond after the newest existing version; old versions are
never rewritten. A batch is written to a fresh attempt folder and committed;
once a batch has a committed attempt it is never written again, so a rerun
after a stop adds no second version of a cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasefill.operators.store import CELL_KEY
from phrasefill.sources.commits import mark_committed, new_attempt, newest_per_tag

VERSION_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]


def _batch_tag(batch: str) -> str:
    return f"batch={batch}"


def all_versions(spark: SparkSession, base: DataFrame, versions_root: str) -> DataFrame:
    """Every cell version: the base table plus committed batches, with ``batch``
    (null for base rows)."""
    out = base.select(*VERSION_COLUMNS, F.lit(None).cast("string").alias("batch"))
    attempts = newest_per_tag(spark, versions_root)
    if attempts:
        added = spark.read.parquet(*attempts.values())
        out = out.unionByName(added.select(*VERSION_COLUMNS, F.col("batch").cast("string")))
    return out


def upsert_cells(spark: SparkSession, base: DataFrame, new_cells: DataFrame, versions_root: str,
                 batch: str) -> None:
    """Append ``new_cells`` (``row_key, family, qualifier, value``) as batch ``batch``."""
    if _batch_tag(batch) in newest_per_tag(spark, versions_root):
        return
    others = all_versions(spark, base, versions_root)
    newest_micros = others.agg(F.max(F.unix_micros("version"))).first()[0]
    version = (F.timestamp_micros(F.lit(newest_micros + 1)) if newest_micros is not None
               else F.current_timestamp())
    attempt = new_attempt(versions_root, _batch_tag(batch))
    (new_cells.select(*CELL_KEY, "value").withColumn("version", version)
     .withColumn("batch", F.lit(batch)).write.parquet(attempt))
    mark_committed(spark, attempt)


def newest_view(spark: SparkSession, base: DataFrame, versions_root: str, batch: str) -> DataFrame:
    """Newest version of each cell, with ``source`` 'new' when it is from
    ``batch`` and 'kept' otherwise."""
    versions = all_versions(spark, base, versions_root)
    best = F.max_by(F.struct("value", "batch"), "version")
    return versions.groupBy(*CELL_KEY).agg(best.alias("b")).select(
        *CELL_KEY, F.col("b.value").alias("value"),
        F.when(F.col("b.batch") == batch, F.lit("new")).otherwise(F.lit("kept")).alias("source"))
