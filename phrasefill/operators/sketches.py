"""Cheap full-scale estimates: distinct counts, heavy hitters, popular keys.

Each is one pass whose state per task has a fixed size: HyperLogLog++ registers
for distinct counts, a fixed number of counters for frequent items.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasefill.functions import utc_day

COUNTERS = 8192


def approx_distinct_ngrams(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct n-gram texts per n (HyperLogLog++, 1% relative error)."""
    return parsed.groupBy("n").agg(
        F.approx_count_distinct("ngram", rsd).cast("double").alias("est_ngrams")
    ).select(F.col("n").cast("int"), "est_ngrams")


def approx_distinct_query_keys(valid: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct query keys asked per UTC day."""
    return valid.groupBy(utc_day("asked_at").alias("day")).agg(
        F.approx_count_distinct("query_key", rsd).cast("double").alias("est_keys"))


def frequent_items(weights: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``item, weight`` summaries of rows ``item, weight``, at most ``2 * counters`` rows per
    task, with the task's whole weight under a null item.

    When a task holds too many items, all of them give up the weight of the
    largest that has to go. Each loss is shared by more than ``counters`` items,
    so summed over all tasks no item lacks more than ``1 / counters`` of the
    whole weight, and none has too much.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        held, total = None, 0
        for batch in batches:
            new = pa.Table.from_batches([batch])
            total += pc.sum(new["weight"]).as_py() or 0
            held = (pa.concat_tables([held, new]) if held else new).group_by("item").aggregate(
                [("weight", "sum")]).rename_columns(["item", "weight"])
            if len(held) > 2 * counters:
                lost = pc.array_sort_indices(held["weight"], order="descending")[counters]
                least = held["weight"][lost.as_py()]
                held = held.set_column(1, "weight", pc.subtract(held["weight"], least))
                held = held.filter(pc.greater(held["weight"], 0))
        if held:
            yield from held.combine_chunks().to_batches()
            yield pa.RecordBatch.from_arrays([pa.array([None], pa.string()), pa.array([total])],
                                             names=["item", "weight"])
    return weights.mapInArrow(run, "item string, weight long")


def heavy_ngrams(summaries: DataFrame, share: float = 0.001) -> DataFrame:
    """N-grams carrying at least ``share`` of all counted occurrences, and none below half of it.

    ``summaries`` are the saved ``frequent_items`` of n-grams by match count.
    """
    total = float(summaries.where("item IS NULL").agg(F.sum("weight")).first()[0] or 0)
    freq = F.sum("weight").cast("double")
    return (summaries.where("item IS NOT NULL").groupBy(F.col("item").alias("ngram")).agg(freq.alias("est_freq"))
            .where(F.col("est_freq") >= 0.75 * share * total)
            .withColumn("share", F.col("est_freq") / F.lit(total)))


def popular_query_keys(valid: DataFrame, top: int = 20, counters: int = 10_000) -> DataFrame:
    """The ``top`` most requested keys, from a summary of at most ``counters`` keys per task."""
    best = valid.agg(F.expr(f"approx_top_k(query_key, {top}, {counters})").alias("best"))
    return best.select(F.posexplode("best").alias("i", "key")).select(
        (F.col("i") + 1).alias("rank"), F.col("key.item").alias("query_key"),
        F.col("key.count").cast("double").alias("est_requests"))
