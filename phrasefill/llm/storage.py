"""Saving an intermediate table once, in the folder all executors share."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from phrasefill.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back.

    Cuts the lineage: later steps read files that survive a lost executor, and
    what made them runs once however often they are read.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_package(spark: SparkSession) -> None:
    """Lets Python workers import this library from where the driver has it.

    Only matters where it is neither installed nor on ``PYTHONPATH``.
    """
    root = str(Path(__file__).resolve().parents[2])
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, (root, known)))
