"""Ranks and running sums over groups that may be too large for one task.

Rows are cut into sorted ranges once and saved with the number of their range.
Each (group, range) is then summed by itself and the sums of the group's
earlier ranges are added, so no task sorts a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def save_in_ranges(df: DataFrame, order: list, path: str) -> DataFrame:
    """``df`` saved at the new ``path`` in ranges of ``order``, numbered by ``range_no``."""
    df.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_sum(ranges: DataFrame, group: list[str], order: list, weight: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``weight`` over the group's rows up to and including each row.

    ``ranges`` comes from ``save_in_ranges`` over the ``group`` columns, then ``order``.
    """
    before = Window.partitionBy(*group).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(*group, "range_no").agg(F.sum(weight).alias("range_sum"))
    starts = sums.select(*group, "range_no", F.coalesce(F.sum("range_sum").over(before), F.lit(0)).alias("range_start"))
    within = Window.partitionBy(*group, "range_no").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranges.withColumn("in_range", F.sum(weight).over(within))
            .join(starts, [*group, "range_no"])
            .withColumn(name, F.col("range_start") + F.col("in_range"))
            .drop("range_no", "range_start", "in_range"))
