"""How often a candidate store offers the word that an author really wrote.

Every word of every n-gram of a text is hidden in turn and looked up under the
rest. The store answers few of these blanks, so the others are dropped before
they are shuffled and only their number is kept. Only the best ten candidates
of a key matter, and they are found with a limit per task, so no task ranks a
whole key. Hidden words that are not among them are counted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasefill.operators.candidates import expand_candidates
from phrasefill.operators.ngrams import explode_ngrams
from phrasefill.operators.prefilter import maybe_among, null_unless_among

TOP_K = 10


def answered_blanks(windows: DataFrame, top: DataFrame) -> DataFrame:
    """``n, blank_pos, query_key, candidate, blanks, ranked``: the blanks under stored keys, equal ones
    counted, with the key's candidates in order of rank. ``candidate`` is null for most words not in ``top``."""
    packed = top.groupBy("query_key").agg(F.array_sort(F.collect_list(F.struct("rank", "candidate"))).alias("ranked"))
    hidden = expand_candidates(windows.select("n", "ngram")).select("n", "blank_pos", "query_key", "candidate")
    stored = maybe_among(hidden, "query_key", top.where("rank = 1"))
    counted = null_unless_among(stored, "query_key", "candidate", top).groupBy(*hidden.columns).agg(
        F.count("*").alias("blanks"))
    return counted.join(packed.withColumn("ranked", F.col("ranked.candidate")).hint("merge"), "query_key")


def blank_accuracy(tokenized: DataFrame, top: DataFrame) -> DataFrame:
    """``n, blank_pos, n_blanks, n_answered, n_top1, n_top10`` per n-gram size and hidden place.

    ``tokenized`` has ``sentence_id, tokens``. ``top`` has ``query_key, rank, candidate`` for ranks 1 to
    10 of every stored key. Both should be saved tables, as they are read twice.
    """
    windows = explode_ngrams(tokenized)
    rank = F.array_position("ranked", F.col("candidate"))
    hits = answered_blanks(windows, top).groupBy("n", "blank_pos").agg(
        F.sum("blanks").alias("answered"), F.sum(F.when(rank == 1, F.col("blanks"))).alias("first"),
        F.sum(F.when(rank > 0, F.col("blanks"))).alias("offered"))
    places = windows.groupBy("n").agg(F.count("*").alias("n_blanks")).select(
        "n", "n_blanks", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("blank_pos"))
    total = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return places.join(hits, ["n", "blank_pos"], "left").select(
        "n", "blank_pos", "n_blanks", total("answered").alias("n_answered"), total("first").alias("n_top1"),
        total("offered").alias("n_top10"))
