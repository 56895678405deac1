"""Example ids of a candidate cell as numbered pages of a fixed size.

A common n-gram occurs in a large share of all sentences. Its ids are numbered
range by range: the ids of all postings are cut into ranges of about equal
counts, each (n-gram, range) is numbered by itself, and the counts of the
ranges before it are added. No task sorts all ids of an n-gram and no stored
value grows with the corpus.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from phrasefill.functions import salt
from phrasefill.operators.candidates import CANDIDATE_BUCKETS, FAMILY, SENTENCE_BUCKETS, stored_candidates

PAGE_SIZE = 100


def number_examples(postings: DataFrame, ranges: int = 64) -> DataFrame:
    """Adds ``place``: the 0-based position of ``sentence_id`` among the ascending ids of its ``ngram``.

    ``postings`` is read three times and should be a saved table.
    """
    shares = [i / ranges for i in range(1, ranges)]
    cuts = postings.agg(F.percentile_approx("sentence_id", shares, 100 * ranges)).first()[0] or []
    part = reduce(add, [(F.col("sentence_id") >= c).cast("int") for c in sorted(set(cuts))], F.lit(0))
    cut = postings.withColumn("id_range", part)
    before = Window.partitionBy("ngram").orderBy("id_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("ngram", "id_range").agg(F.count("*").alias("ids")).select(
        "ngram", "id_range", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("ngram", "id_range").orderBy("sentence_id")
    return (cut.withColumn("nth", F.row_number().over(within)).join(starts.hint("merge"), ["ngram", "id_range"])
            .withColumn("place", F.col("start") + F.col("nth") - 1).drop("id_range", "start", "nth"))


def example_id_pages(postings: DataFrame, page_size: int = PAGE_SIZE, buckets: int = CANDIDATE_BUCKETS,
                     sentence_buckets: int = SENTENCE_BUCKETS) -> DataFrame:
    """``salt, row_key, query_key, family, qualifier, page, freq, n_ids, value`` from
    saved postings ``ngram, sentence_id, freq``; pages count from 1."""
    page = (F.floor(F.col("place") / page_size) + 1).cast("int")
    salted = F.concat(salt(F.col("sentence_id"), sentence_buckets), F.lit(":"), F.col("sentence_id").cast("string"))
    pages = (number_examples(postings).groupBy("ngram", "freq", page.alias("page"))
             .agg(F.array_sort(F.collect_list(F.struct("place", salted.alias("salted_id")))).alias("ids")))
    s = salt(F.col("query_key"), buckets)
    return stored_candidates(pages, postings).select(
        s.alias("salt"), F.concat(s, F.lit(":"), F.col("query_key")).alias("row_key"), "query_key",
        F.lit(FAMILY).alias("family"), F.col("candidate").alias("qualifier"), "page", "freq",
        F.size("ids").cast("int").alias("n_ids"), F.array_join(F.col("ids.salted_id"), ",").alias("value"))
