"""Stored phrases one typing error away from a requested one.

Two words that differ by one inserted, deleted or replaced character share a
form with one character less, or one is such a form of the other. So each key
is listed under its forms, one word at a time, and only keys that share a form
are compared. The work grows with the number of forms, not with pairs of keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasefill.functions import BLANK_TOKEN


def shorter_forms(word: Column) -> Column:
    """The word itself and every form of it that lacks one character."""
    places = F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1)))
    return F.array_distinct(F.concat(F.array(word), F.transform(places, lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))))


def key_forms(keys: DataFrame, name: str) -> DataFrame:
    """``name, word, rest, form`` for each word of each ``query_key`` but the blank; ``rest``
    is the key without the word, with a gap in its place."""
    words = F.split("query_key", ",")
    each = keys.select(F.col("query_key").alias(name), words.alias("words"), F.posexplode(words).alias("place", "word"))
    rest = F.concat_ws(",", F.slice("words", 1, F.col("place")), F.lit(""),
                       F.slice("words", F.col("place") + 2, F.size("words")))
    return each.where(F.col("word") != BLANK_TOKEN).select(
        name, F.col("word").alias(f"{name}_word"), F.col("place").alias("place"), rest.alias("rest"),
        F.explode(shorter_forms(F.col("word"))).alias("form"))


def close_keys(missed: DataFrame, stored: DataFrame) -> DataFrame:
    """``query_key, stored_key``: pairs that agree in all words but one, which differs by one
    character. Both inputs have distinct ``query_key`` values."""
    shared = key_forms(missed, "missed_key").join(key_forms(stored, "stored_key"), ["place", "rest", "form"])
    return (shared.where(F.levenshtein("missed_key_word", "stored_key_word") == 1)
            .select(F.col("missed_key").alias("query_key"), "stored_key").distinct())
