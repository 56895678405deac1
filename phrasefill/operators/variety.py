"""Example sentences that score well and differ from each other.

Web text repeats, so the three best-scored examples of a candidate can be one
sentence three times. Examples are chosen one after another by their score less
the share of words they have in common with one already chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasefill.functions import tokens

EXAMPLES = 3
HIGHEST = 10 ** 18  # stands for an infinite score
CELL = ["query_key", "rank"]


def word_overlap(a: Column, b: Column) -> Column:
    """Distinct words in both lists by those in either; two lists without words are equal."""
    both = F.size(F.array_intersect(a, b))
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(both / either)


def varied_examples(top: DataFrame, sentences: DataFrame, work_path: str, m: int = EXAMPLES) -> DataFrame:
    """``query_key, rank, ex_rank, candidate, sentence_id, sentence``, up to ``m`` per candidate.

    ``top`` has ``query_key, rank, candidate, example_ids``; ``sentences`` has
    ``sentence_id, sentence, score_e12`` (null when unscored). Ties go to the
    smaller overlap, then the smaller id. Each choice is one aggregation with a
    partial result per task, so a candidate with many examples is never sorted.
    Intermediate tables go to the new folder ``work_path``.
    """
    spark = top.sparkSession
    known = sentences.select("sentence_id", F.array_distinct(tokens(F.col("sentence"))).alias("words"),
                             F.least(F.coalesce("score_e12", F.lit(0)), F.lit(HIGHEST)).cast("double").alias("score"))
    (top.select(*CELL, F.explode(F.array_distinct("example_ids")).alias("sentence_id")).join(known, "sentence_id")
     .write.parquet(f"{work_path}/examples"))
    left = spark.read.parquet(f"{work_path}/examples").withColumn("overlap", F.lit(0.0))
    for i in range(1, m + 1):
        worth = F.struct((-F.col("score") * (1 - F.col("overlap"))).alias("loss"), "overlap", "sentence_id")
        (left.groupBy(*CELL).agg(F.min_by(F.struct("sentence_id", "words"), worth).alias("chosen"))
         .write.parquet(f"{work_path}/chosen/ex_rank={i}"))
        if i < m:
            chosen = spark.read.parquet(f"{work_path}/chosen/ex_rank={i}")
            left = (left.join(chosen, CELL).where(F.col("sentence_id") != F.col("chosen.sentence_id"))
                    .withColumn("overlap", F.greatest("overlap", word_overlap(F.col("words"), F.col("chosen.words"))))
                    .drop("chosen"))
    chosen = spark.read.parquet(f"{work_path}/chosen").select(
        *CELL, F.col("ex_rank").cast("int"), F.col("chosen.sentence_id").alias("sentence_id"))
    return (chosen.join(top.select(*CELL, "candidate"), CELL)
            .join(sentences.select("sentence_id", "sentence"), "sentence_id")
            .select(*CELL, "ex_rank", "candidate", "sentence_id", "sentence"))
