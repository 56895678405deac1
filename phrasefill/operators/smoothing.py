"""Smoothed probabilities of candidates (interpolated Kneser-Ney).

A phrase seen a few times says little about which word fits its blank. So every
count is reduced by ``DISCOUNT`` and what that frees is shared out by how well
the word fits the phrase without the word farthest from the blank, and so on
down to the bare blank. For shortened phrases not occurrences count but in how
many longer phrases the word was seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasefill.functions import BLANK_TOKEN
from phrasefill.operators.candidates import expand_candidates

DISCOUNT = 0.75
MAX_WORDS = 5


def plain_ngrams(totals: DataFrame) -> DataFrame:
    """Totals of n-grams of 2 to 5 words joined by single spaces, none of them '_', that occurred."""
    return totals.where(F.col("ngram").rlike(rf"\A\S+( \S+){{1,{MAX_WORDS - 1}}}\z") & (F.col("freq") > 0)
                        & ~F.array_contains(F.split("ngram", " "), BLANK_TOKEN))


def shorter_key(key: Column) -> Column:
    """A query key without the word farthest from the blank (ties: the first)."""
    words = F.split(key, ",")
    blank, last = F.array_position(words, BLANK_TOKEN), F.size(words) - 1
    first_goes = blank * 2 >= last + 2  # as many words before the blank as behind it, or more
    return F.array_join(F.slice(words, F.when(first_goes, 2).otherwise(1), last), ",")


def _discounted(count: Column, total: Column, kinds: Column, shorter: Column) -> Column:
    return (F.greatest(count - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * shorter) / total


def smoothed_candidates(ngrams: DataFrame, work_path: str) -> DataFrame:
    """``query_key, candidate, freq, probability`` of every word that was counted in a phrase.

    ``ngrams`` comes from ``plain_ngrams``. Intermediate tables go to the new
    folder ``work_path``.
    """
    spark = ngrams.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_path}/{name}")
        return spark.read.parquet(f"{work_path}/{name}")

    seen = saved(expand_candidates(ngrams).select("query_key", "candidate", "freq",
                                                  shorter_key(F.col("query_key")).alias("shorter")), "seen")
    # How many longer phrases hold the word, for each shortened phrase, and what that adds up to.
    held = seen.groupBy(F.col("shorter").alias("query_key"), "candidate").agg(F.count("*").alias("held"))
    sums = held.groupBy("query_key").agg(F.sum("held").alias("total"), F.count("*").alias("kinds"))

    shortened = [F.col("shorter")]
    for _ in range(MAX_WORDS - 2):
        shortened.append(F.when(shortened[-1] != BLANK_TOKEN, shorter_key(shortened[-1])))
    wanted = (seen.select("candidate", F.explode(F.array_compact(F.array(*shortened))).alias("query_key"))
              .distinct().join(held, ["query_key", "candidate"], "left").join(sums.hint("merge"), "query_key", "left")
              .select("query_key", "candidate", F.coalesce("held", F.lit(0)).alias("held"), "total", "kinds",
                      F.size(F.split("query_key", ",")).alias("words")))
    wanted = saved(wanted, "wanted")

    bare = F.coalesce(F.col("held") / F.col("total"), F.lit(0.0))
    level = saved(wanted.where("words = 1").select("query_key", "candidate", bare.alias("p")), "levels/words=1")
    for words in range(2, MAX_WORDS):
        below = level.select(F.col("query_key").alias("shorter"), "candidate", F.col("p").alias("p_shorter"))
        p = F.when(F.col("total").isNull(), F.col("p_shorter")).otherwise(
            _discounted(F.col("held"), F.col("total"), F.col("kinds"), F.col("p_shorter")))
        level = saved(wanted.where(F.col("words") == words).withColumn("shorter", shorter_key(F.col("query_key")))
                      .join(below, ["shorter", "candidate"]).select("query_key", "candidate", p.alias("p")),
                      f"levels/words={words}")
    levels = spark.read.schema("query_key string, candidate string, p double").parquet(f"{work_path}/levels")
    phrases = seen.groupBy("query_key").agg(F.sum("freq").alias("total"), F.count("*").alias("kinds"))
    return (seen.join(levels.withColumnRenamed("query_key", "shorter"), ["shorter", "candidate"])
            .join(phrases.hint("merge"), "query_key")
            .select("query_key", "candidate", "freq",
                    _discounted(F.col("freq"), F.col("total"), F.col("kinds"), F.col("p")).alias("probability")))
