"""How many new n-grams each further shard of book records brings.

Every shard leaves a small sketch of its n-grams. Sketches can be united, so
the number of distinct n-grams up to any shard is known without reading older
shards again. A shard that is offered twice is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from phrasefill.operators.counts import parse_ngram_records
from phrasefill.sources.commits import committed, mark_committed, new_attempt

TAG = "sketches"
SKETCH_BITS = 14  # 16,384 registers: a standard error below 1 %


def _sketches(spark: SparkSession, root: str) -> DataFrame:
    attempts = [attempt for _, attempt in committed(spark, root, TAG)]
    schema = "n int, shard string, sketch binary"
    return spark.read.schema(schema).parquet(*attempts) if attempts else spark.createDataFrame([], schema)


def add_shards(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Save the sketches of the shards in ``records`` that have none yet under ``root``."""
    known = _sketches(spark, root).select("n", "shard").distinct()
    # One row per shard and n, so the records themselves need no shuffle.
    new = records.join(F.broadcast(known), ["n", "shard"], "left_anti")
    attempt = new_attempt(root, TAG)
    (parse_ngram_records(new).groupBy("n", "shard").agg(F.hll_sketch_agg("ngram", SKETCH_BITS).alias("sketch"))
     .write.parquet(attempt))
    mark_committed(spark, attempt)


def shard_growth(spark: SparkSession, root: str) -> DataFrame:
    """``n, shard, est_ngrams, est_total``: distinct n-grams of each shard, and of it and all before it."""
    upto = Window.partitionBy("n").orderBy("shard")
    return _sketches(spark, root).select(
        "n", "shard", F.hll_sketch_estimate("sketch").cast("double").alias("est_ngrams"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(upto)).cast("double").alias("est_total"))
