"""Candidates that fit a phrase and a wider context, from a block index.

The index lists, for each run of 1 to 5 tokens, the sentences that hold it.
Sentences are numbered and the numbers cut into blocks, one row per block, so a
row never holds more than ``BLOCK`` sentences however common its tokens are.
Two lists meet block by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from phrasefill.functions import tokens
from phrasefill.operators.candidates import stored_candidates
from phrasefill.operators.lookup import validate_phrases
from phrasefill.operators.ngrams import MAX_N, explode_ngrams

BLOCK = 4096


def sentence_blocks(tokenized: DataFrame) -> DataFrame:
    """``ngram, block, places`` from a saved table of tokenized sentences, which are numbered
    by their place in its files."""
    numbered = tokenized.select(F.monotonically_increasing_id().alias("sentence_id"), "tokens")
    return explode_ngrams(numbered, min_n=1).groupBy("ngram", F.expr(f"sentence_id div {BLOCK}").alias("block")).agg(
        F.collect_set((F.col("sentence_id") % BLOCK).cast("smallint")).alias("places"))


def valid_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct ``phrase, context`` pairs that can be answered, with ``query_key`` and ``context_ngram``."""
    words = tokens(F.col("context"))
    return (validate_phrases(pairs.distinct()).where(F.col("valid") & F.size(words).between(1, MAX_N))
            .select("phrase", "context", "query_key", F.array_join(words, " ").alias("context_ngram")))


def context_candidates(pairs: DataFrame, blocks: DataFrame, counted: DataFrame) -> DataFrame:
    """``phrase, context, rank, candidate, freq, n_sentences, n_both``: the candidates of each
    phrase that share sentences with its context, most such sentences first.

    ``blocks`` is the saved index and ``counted`` the saved n-grams with their
    ``freq`` and ``n_sentences``.
    """
    asked = valid_pairs(pairs)
    offered = stored_candidates(counted.select("ngram", "freq", "n_sentences"), counted).join(asked, "query_key")
    near = asked.join(blocks.withColumnRenamed("ngram", "context_ngram"), "context_ngram").select(
        "phrase", "context", "block", F.col("places").alias("near"))
    both = F.sum(F.size(F.array_intersect("places", "near")))
    found = (offered.join(blocks, "ngram").join(near, ["phrase", "context", "block"])
             .groupBy("phrase", "context", "candidate", "freq", "n_sentences").agg(both.alias("n_both"))
             .where("n_both > 0"))
    order = Window.partitionBy("phrase", "context").orderBy(F.desc("n_both"), F.desc("freq"), "candidate")
    return found.select("phrase", "context", F.row_number().over(order).alias("rank"), "candidate", "freq",
                        F.col("n_sentences").cast("bigint"), "n_both")
