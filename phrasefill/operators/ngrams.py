"""N-grams of example sentences and the inverted index over them.

Every full window of 2 to 5 consecutive tokens of one sentence is an n-gram,
its tokens joined by single spaces. There are no unigrams, no partial windows
and no windows across sentences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MIN_N = 2
MAX_N = 5


def explode_ngrams(tokenized: DataFrame, min_n: int = MIN_N, max_n: int = MAX_N) -> DataFrame:
    """``sentence_id, start, n, ngram``: one row per window.

    Each token position is paired with every window size and windows running
    past the end are dropped; both generators run inside whole-stage code
    generation. A sentence of t tokens gives ``max(t - n + 1, 0)`` rows for
    each n.
    """
    sizes = F.array(*[F.lit(n) for n in range(min_n, max_n + 1)])
    starts = tokenized.select("sentence_id", "tokens",
                              F.posexplode("tokens").alias("start", "_token"))
    windows = (starts.select("sentence_id", "tokens", "start", F.explode(sizes).alias("n"))
               .where(F.col("start") + F.col("n") <= F.size("tokens")))
    return windows.select(
        "sentence_id", F.col("start").cast("int"), F.col("n").cast("int"),
        F.array_join(F.slice("tokens", F.col("start") + 1, F.col("n")), " ").alias("ngram"))


def distinct_postings(occurrences: DataFrame) -> DataFrame:
    """One row per (ngram, sentence_id) with ``n`` and the repeat count.

    The shuffle key includes the sentence, so a hot n-gram spreads over many
    tasks instead of landing on one.
    """
    return occurrences.groupBy("ngram", "sentence_id").agg(
        F.first("n").alias("n"), F.count(F.lit(1)).alias("n_occurrences"))


def ngram_stats(postings: DataFrame) -> DataFrame:
    """Per n-gram: ``n``, ``n_sentences``, ``n_occurrences`` and ``id_bytes``
    (the length of its sentences' ids in a cell value, each written ``,SS:ID``),
    without id lists."""
    return postings.groupBy("ngram").agg(
        F.first("n").cast("int").alias("n"),
        F.count(F.lit(1)).cast("int").alias("n_sentences"),
        F.sum("n_occurrences").cast("bigint").alias("n_occurrences"),
        F.sum(F.length(F.col("sentence_id").cast("string")) + 4).alias("id_bytes"))


def build_ngram_index(postings: DataFrame) -> DataFrame:
    """``ngram, n, sentence_ids, n_sentences, n_occurrences``; ids ascending,
    with no cap however many."""
    return postings.groupBy("ngram").agg(
        F.first("n").cast("int").alias("n"),
        F.array_sort(F.collect_list("sentence_id")).alias("sentence_ids"),
        F.sum("n_occurrences").cast("bigint").alias("n_occurrences"),
    ).select("ngram", "n", "sentence_ids", F.size("sentence_ids").cast("int").alias("n_sentences"),
             "n_occurrences")


def hot_ngrams(stats: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` n-grams by number of sentences (ties by text), with
    ``id_copies = n_sentences * n``, the ids that blanking copies into
    candidate rows. A top-k sort keeps only ``top`` rows per task."""
    order = [F.desc("n_sentences"), F.asc("ngram")]
    ranked = stats.orderBy(*order).limit(top)
    # The window sees only the ``top`` rows left after the limit.
    w = ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return w.select("rank", "ngram", "n_sentences", "n_occurrences",
                    (F.col("n_sentences").cast("bigint") * F.col("n")).alias("id_copies"))
