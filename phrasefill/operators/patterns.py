"""Requests with several blanks, answered from counted n-grams.

The store has one blank per key. For other requests the n-grams themselves are
blanked at the places that some request of their size leaves open, at most 57
combinations, and then meet the requests' patterns as equal texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from phrasefill.functions import BLANK_TOKEN, tokens
from phrasefill.operators.lookup import MAX_TOKENS, MIN_TOKENS, TOP_K, validate_phrases


def blank_patterns(requests: DataFrame) -> DataFrame:
    """``pattern, places, n_words, n_requests`` of distinct requests with several blanks;
    ``places`` lists the blanks from 0."""
    words = F.transform(tokens(F.col("phrase")), lambda w: F.when(w.rlike(r"\A_+\z"), BLANK_TOKEN).otherwise(w))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i) == BLANK_TOKEN)
    return (validate_phrases(requests).where("reason = 'many_blanks'").select(words.alias("words"))
            .where(F.size("words").between(MIN_TOKENS, MAX_TOKENS))
            .select(F.array_join("words", ",").alias("pattern"), places.alias("places"), F.size("words").alias("n_words"))
            .groupBy("pattern", "places", "n_words").agg(F.count("*").alias("n_requests")))


def fill_patterns(patterns: DataFrame, ngrams: DataFrame, k: int = TOP_K) -> DataFrame:
    """``pattern, rank, ngram, words, freq, n_requests``: the ``k`` most frequent n-grams that fit.

    ``patterns`` should be a saved table. A pattern of blanks alone fits every
    n-gram of its size; each task passes on its best ``k`` only.
    """
    words = F.split("ngram", " ")
    combinations = patterns.select("n_words", "places").distinct()
    open_word = lambda w, i: F.when(F.array_contains("places", i), BLANK_TOKEN).otherwise(w)
    blanked = (ngrams.select("ngram", "freq", words.alias("ngram_words"), F.size(words).alias("n_words"))
               .join(F.broadcast(combinations), "n_words")  # at most one row per set of blanks
               .withColumn("pattern", F.array_join(F.transform("ngram_words", open_word), ",")))
    fits = blanked.join(patterns.drop("n_words"), ["pattern", "places"])
    best = Window.partitionBy("pattern").orderBy(F.desc("freq"), "ngram")
    filled = F.array_join(F.transform("places", lambda i: F.get("ngram_words", i)), ",")
    return (fits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("pattern", "rank", "ngram", filled.alias("words"), "freq", "n_requests"))
