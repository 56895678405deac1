"""Candidate store and sentence scores from example sentences and book totals.

Stages: tokens and 2..5-gram postings of each sentence; inner join with the
letters-only totals, saved once as the joined-postings table; candidate cells
(blank each word in turn) written as a 98-bucket store; sentence scores from
the same saved table, written as text lines and as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasefill.operators.candidates import (CANDIDATE_BUCKETS, join_counts_postings, joined_ngrams,
                                             unwritten_cells, write_values)
from phrasefill.operators.counts import filter_alpha_ngrams
from phrasefill.operators.ngrams import distinct_postings, explode_ngrams
from phrasefill.operators.prefilter import maybe_among
from phrasefill.operators.scoring import score_lines, score_sentences, weight_postings
from phrasefill.operators.sentences import tokenize_sentences
from phrasefill.sources.commits import mark_committed, new_attempt
from phrasefill.sources.fs import require_absent
from phrasefill.sources.sentence_text import malformed_sentence_lines, read_sentence_text
from phrasefill.sources.store import read_store, write_keyed_store
from phrasefill.sources.tables import SENTENCE_LINES

MAX_SCORE_FILES = 256


def totals_over_n(totals: DataFrame) -> DataFrame:
    """Totals summed over all n: one freq per n-gram text."""
    if "n" in totals.columns:
        return totals.groupBy("ngram").agg(F.sum("freq").alias("freq"))
    return totals


def usable_totals(totals: DataFrame) -> DataFrame:
    """The totals that sentences are joined with: letters-only n-grams, ``ngram, freq``."""
    return filter_alpha_ngrams(totals_over_n(totals))


def joined_postings(sentences: DataFrame, totals: DataFrame) -> DataFrame:
    """Postings of n-grams that are counted, letters-only and in a sentence. Most n-grams of a
    sentence are in no book count and are dropped before they are shuffled.

    ``totals`` are read twice, so a saved table spares counting the records again."""
    alpha = usable_totals(totals)
    found = maybe_among(explode_ngrams(tokenize_sentences(sentences)), "ngram", alpha)
    return join_counts_postings(distinct_postings(found), alpha)


def write_scores(scores: DataFrame, text_path: str, table_path: str) -> DataFrame:
    """Save scores as a Parquet table, then as ``(id,score)`` text lines in at
    most 256 files derived from the saved table, so the scores are computed
    once. Both paths must be new. Returns the saved table."""
    scores.write.parquet(table_path)
    saved = scores.sparkSession.read.parquet(table_path)
    score_lines(saved).coalesce(MAX_SCORE_FILES).write.text(text_path)
    return saved


def build_candidates(spark: SparkSession, sentences: DataFrame, totals: DataFrame,
                     work_path: str, store_path: str, scores_path: str | None = None,
                     buckets: int = CANDIDATE_BUCKETS, files_per_bucket: int = 1) -> DataFrame:
    """Join, save the joined postings once, write the store and the scores.

    The joined postings go to a fresh attempt folder under ``work_path``; the
    store and score paths must not exist yet. ``files_per_bucket`` splits each
    salt bucket into sorted, non-overlapping files for large stores. Returns the store's cells read back.
    """
    joined_path = new_attempt(work_path, "joined_postings")
    joined_postings(sentences, totals).write.parquet(joined_path)
    saved = spark.read.parquet(joined_path)
    cells = unwritten_cells(joined_ngrams(saved), buckets, saved)
    write_keyed_store(cells, store_path, buckets, "query_key", sort_by=("row_key", "qualifier"), family="a",
                      files_per_bucket=files_per_bucket, finish=write_values)
    if scores_path:
        scores = score_sentences(weight_postings(saved))
        write_scores(scores, f"{scores_path.rstrip('/')}/lines", f"{scores_path.rstrip('/')}/table")
    return read_store(spark, store_path)


def run_candidate_store_build(spark: SparkSession, sentences_path: str, counts_path: str,
                              store_path: str, scores_path: str, work_path: str,
                              quarantine_path: str | None = None,
                              buckets: int = CANDIDATE_BUCKETS, files_per_bucket: int = 1) -> DataFrame:
    """Entry point with named paths: sentence export lines (Parquet of
    ``file, line``), totals (Parquet of ``ngram, freq`` [, ``n``]), store and
    scores outputs (new paths), and a work folder for the saved joined table."""
    require_absent(spark, store_path, scores_path)
    lines = spark.read.schema(SENTENCE_LINES).parquet(sentences_path)
    if quarantine_path:
        attempt = new_attempt(quarantine_path, "sentence_lines")
        malformed_sentence_lines(lines).write.parquet(attempt)
        mark_committed(spark, attempt)
    totals = spark.read.parquet(counts_path)
    return build_candidates(spark, read_sentence_text(lines), totals, work_path, store_path,
                            scores_path, buckets, files_per_bucket)


def main(argv=None):
    p = argparse.ArgumentParser(description="Build the candidate store and sentence scores")
    p.add_argument("--sentences", required=True)
    p.add_argument("--counts", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--scores", required=True)
    p.add_argument("--work", required=True)
    p.add_argument("--quarantine")
    p.add_argument("--buckets", type=int, default=CANDIDATE_BUCKETS)
    p.add_argument("--files-per-bucket", type=int, default=1, help="files per salt bucket")
    a = p.parse_args(argv)
    from phrasefill.session import build_session
    run_candidate_store_build(build_session(), a.sentences, a.counts, a.store, a.scores, a.work,
                              a.quarantine, a.buckets, a.files_per_bucket)


if __name__ == "__main__":
    main()
