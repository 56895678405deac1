"""Counted n-grams meet the sentence index; each word is blanked in turn.

The working form is flat postings ``(ngram, sentence_id)``: the join with the
book totals and the sentence scores both run on it, so a hot n-gram is split
across tasks by AQE's skew handling instead of travelling as one huge row. Id
lists are built only where the output needs them (the candidate cell value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from phrasefill.functions import BLANK_TOKEN, salt, salted_key

CANDIDATE_BUCKETS = 98
SENTENCE_BUCKETS = 70
FAMILY = "a"


def join_counts_postings(postings: DataFrame, totals: DataFrame) -> DataFrame:
    """Inner join on exact n-gram text: ``ngram, sentence_id, n, freq``.

    Both sides grow with the data, so the join is pinned to a sort-merge
    join: runtime statistics measure compressed shuffle bytes, and postings of
    a common n-gram compress so well that a broadcast chosen from them can
    exhaust memory. The postings side may be skewed on a common n-gram, which
    AQE's skew join splits.
    """
    return postings.select("ngram", "sentence_id", "n").join(
        totals.select("ngram", "freq").hint("merge"), "ngram", "inner")


def join_counts_stats(stats: DataFrame, totals: DataFrame) -> DataFrame:
    """Inner join of per-n-gram figures with the totals. Both sides hold an
    n-gram once, so a common one is a row like any other."""
    return stats.join(totals.select("ngram", "freq").hint("merge"), "ngram")


def salted_ids(sentence_buckets: int = SENTENCE_BUCKETS) -> Column:
    """The store row keys (``SS:ID``) of ``sentence_ids``."""
    return F.transform("sentence_ids", lambda i: salted_key(i, sentence_buckets))


def joined_ngrams(joined_postings: DataFrame, *more: Column, sentence_buckets: int = SENTENCE_BUCKETS) -> DataFrame:
    """Per joined n-gram: ``ngram, n, freq, sentence_ids, salted_ids, n_sentences`` and the aggregates ``more``.

    ``sentence_ids`` are ascending; ``salted_ids`` are the store row keys of the
    sentences (``SS:ID``) in the same order, made after the shuffle.
    """
    return joined_postings.groupBy("ngram").agg(
        F.first("n").cast("int").alias("n"),
        F.first("freq").alias("freq"),
        F.sort_array(F.collect_list("sentence_id")).alias("sentence_ids"),
        F.count("sentence_id").cast("int").alias("n_sentences"), *more).withColumn("salted_ids", salted_ids(sentence_buckets))


def expand_candidates(ngrams: DataFrame) -> DataFrame:
    """One row per (ngram, blank_pos): the word there becomes ``candidate`` and
    ``query_key`` is the words (runs of non-white-space) with it replaced by
    '_', joined by ','.

    Every position is blanked, first and last included. Extra columns of
    ``ngrams`` are carried along.
    """
    words = F.regexp_extract_all(F.col("ngram"), F.lit(r"\S+"), 0)
    with_words = ngrams.withColumn("_words", words)
    exploded = with_words.select("*", F.posexplode("_words").alias("blank_pos", "candidate"))
    pos = F.col("blank_pos")
    key = F.concat_ws(",", F.slice("_words", 1, pos), F.lit(BLANK_TOKEN),
                      F.slice("_words", pos + 2, F.size("_words")))
    return (exploded.withColumn("query_key", key)
            .withColumn("_has_blank_word", F.array_contains("_words", BLANK_TOKEN))
            .drop("_words")
            .withColumn("blank_pos", F.col("blank_pos").cast("int")))


def lost_blanks(counted: DataFrame) -> DataFrame:
    """``ngram, lost``: blank positions at which another n-gram keeps the cell.

    Two different n-grams give the same (query_key, candidate) only when both
    hold a literal '_' word. Of those the higher freq wins, then the smaller
    n-gram text. Only these rare n-grams, without their id lists, are shuffled
    and ranked. ``counted`` has ``ngram`` and ``freq``; repeated rows do no harm.
    """
    risky = expand_candidates(counted.where(F.col("ngram").contains(BLANK_TOKEN)).select("ngram", "freq").distinct())
    w = Window.partitionBy("query_key", "candidate").orderBy(F.desc("freq"), F.asc("ngram"), F.asc("blank_pos"))
    beaten = risky.where("_has_blank_word").withColumn("_rn", F.row_number().over(w)).where("_rn > 1")
    return beaten.groupBy("ngram").agg(F.collect_set("blank_pos").alias("lost"))


def stored_candidates(ngrams: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """``expand_candidates`` without the rows that lose a collision, in one pass
    over ``ngrams``. ``counted`` names a cheaper source of their ``ngram, freq``."""
    lost = lost_blanks(ngrams if counted is None else counted)
    expanded = expand_candidates(ngrams.join(lost, "ngram", "left"))
    return expanded.where(F.col("lost").isNull() | ~F.array_contains("lost", F.col("blank_pos"))).drop("lost")


def blank_collisions(candidates: DataFrame) -> DataFrame:
    """(query_key, candidate) pairs made by two or more n-grams, and the one kept."""
    risky = candidates.where(F.col("_has_blank_word"))
    best = F.min(F.struct((-F.col("freq")).alias("neg_freq"), F.col("ngram"), F.col("freq")))
    return (risky.groupBy("query_key", "candidate")
            .agg(F.count(F.lit(1)).cast("int").alias("n_ngrams"), best.alias("best"))
            .where(F.col("n_ngrams") >= 2)
            .select("query_key", "candidate", "n_ngrams",
                    F.col("best.ngram").alias("kept_ngram"), F.col("best.freq").alias("kept_freq")))


def candidate_cell_sizes(ngrams: DataFrame, buckets: int = CANDIDATE_BUCKETS) -> DataFrame:
    """``salt, row_key, bytes`` of the cells that ``candidate_cells`` would build,
    from n-grams with ``freq`` and ``id_bytes``: the UTF-8 bytes of row key,
    qualifier and value."""
    s = salt(F.col("query_key"), buckets)
    keyed = stored_candidates(ngrams).withColumn("salt", s).withColumn(
        "row_key", F.concat("salt", F.lit(":"), F.col("query_key")))
    return keyed.select("salt", "row_key", (
        F.octet_length("row_key") + F.octet_length("candidate")
        + F.length(F.col("freq").cast("string")) + F.col("id_bytes")).alias("bytes"))


def _cells(ngrams: DataFrame, buckets: int, counted: DataFrame | None, *columns) -> DataFrame:
    s = salt(F.col("query_key"), buckets)
    return stored_candidates(ngrams, counted).select(
        s.alias("salt"),
        F.concat(s, F.lit(":"), F.col("query_key")).alias("row_key"),
        "query_key",
        F.lit(FAMILY).alias("family"),
        F.col("candidate").alias("qualifier"),
        "freq", *columns)


def _value(ids) -> Column:
    return F.concat_ws(",", F.col("freq").cast("string"), ids).alias("value")


def candidate_cells(ngrams: DataFrame, buckets: int = CANDIDATE_BUCKETS, counted: DataFrame | None = None) -> DataFrame:
    """Store cells from joined n-grams (with ``salted_ids``); ``counted`` as in ``stored_candidates``.

    ``row_key = salt(query_key):query_key``, ``qualifier`` the candidate and
    ``value = freq,SS:ID,SS:ID,...`` with ids ascending.
    """
    return _cells(ngrams, buckets, counted, F.size("salted_ids").cast("int").alias("n_ids"), _value(F.col("salted_ids")))


def unwritten_cells(ngrams: DataFrame, buckets: int = CANDIDATE_BUCKETS, counted: DataFrame | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """``candidate_cells`` with the short ``sentence_ids`` in place of ``value``, which ``write_values`` makes
    of them once the cells are where they are stored. ``keep`` names further columns of ``ngrams``."""
    return _cells(ngrams, buckets, counted, F.size("sentence_ids").cast("int").alias("n_ids"), "sentence_ids", *keep)


def write_values(cells: DataFrame) -> DataFrame:
    """Cells with ``value`` in place of ``sentence_ids``; null ids, of deleted cells, give none."""
    return cells.withColumn("value", F.when(F.col("sentence_ids").isNotNull(), _value(salted_ids()))).drop("sentence_ids")


def usage_cells(usage: DataFrame) -> DataFrame:
    """Each stored candidate with the years its n-gram was in use, from n-grams
    with ``freq, first_year, last_year, median_year``."""
    return stored_candidates(usage).select(
        "query_key", "candidate", "ngram", "freq", "first_year", "last_year", "median_year")
