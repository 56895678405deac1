"""Taking sentences out of a growing store, for instance when a site's owner asks.

The sentences leave the sentence tables, text exports and sentence stores of
every batch. In the candidate store only the cells that gave them as examples
change: they get a newer version with the remaining examples, or a deletion
mark (a version without an n-gram) if none remains. Other sentences keep their
ids, and removed ids are never given out again.

Every step is committed when complete, so a rerun after a stop goes on where it
stopped and ends in the same stores. Superseded attempts hold the old text
until the retention job removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasefill.functions import BLANK_TOKEN
from phrasefill.operators.candidates import (CANDIDATE_BUCKETS, FAMILY, expand_candidates, joined_ngrams,
                                             unwritten_cells, write_values)
from phrasefill.operators.sentences import add_salt
from phrasefill.plans.extend import CELL, CELLS, batches, newest_cells, save_sentences
from phrasefill.sources.commits import mark_committed, new_attempt
from phrasefill.sources.store import write_keyed_store


def page_host(url) -> F.Column:
    """The lower-case text between the first ``://`` and the next ``/``; null without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    return F.when(F.contains(url, F.lit("://")), F.lower(F.regexp_extract(url, "://([^/]*)", 1)))


def largest_host(pages: DataFrame) -> str | None:
    """The host with the most rows of ``pages`` (``url``), ties by the smaller text."""
    top = (pages.select(page_host("url").alias("host")).where("host IS NOT NULL")
           .groupBy("host").count().orderBy(F.desc("count"), "host").first())
    return top and top["host"]


def _save_ids(spark: SparkSession, root: str, tag: str, sentence_ids: DataFrame) -> None:
    attempt = new_attempt(f"{root}/removed", tag)
    sentence_ids.select("sentence_id").distinct().write.parquet(f"{attempt}/ids")
    mark_committed(spark, attempt)


def _change_cells(spark: SparkSession, root: str, tag: str) -> None:
    attempt = new_attempt(f"{root}/cells", tag)
    removals, versions = batches(spark, root, "removed"), batches(spark, root, "cells")
    postings = spark.read.parquet(*[f"{path}/postings" for t, path in versions.items() if t.startswith("batch=")])
    removed = spark.read.parquet(*[f"{path}/ids" for path in removals.values()])

    # Where an n-gram with a '_' word goes, another such n-gram may get its cell, so one reading
    # finds the n-grams of the leaving sentences and those with a '_' that stay.
    leaving = spark.read.parquet(f"{removals[tag]}/ids").withColumn("leaves", F.lit(True))
    may_follow = F.col("ngram").contains(BLANK_TOKEN) & F.array_contains(F.split("ngram", r"\s+"), BLANK_TOKEN)
    gone = removed.distinct().join(leaving, "sentence_id", "left").withColumn("gone", F.lit(True))
    (postings.join(gone, "sentence_id", "left").where(F.col("leaves") | may_follow)
     .groupBy("ngram", "freq").agg(F.max("leaves").alias("touched"), F.max(F.col("gone").isNull()).alias("stays"))
     .write.parquet(f"{attempt}/ngrams"))
    found = spark.read.parquet(f"{attempt}/ngrams")
    touched = found.where("touched").select("ngram")
    keys = expand_candidates(touched).select("query_key", F.col("candidate").alias("qualifier"), "ngram")
    changed = (newest_cells(spark, list(versions.values()), keys, ("ngram", "n_ids")).select(*CELL, "old.ngram", "old.n_ids")
               .join(keys, [*CELL, "ngram"], "left_semi").select(*CELL, F.col("n_ids").alias("n_before")))

    # Saved before the lists are made, so that a common n-gram's postings can be split over tasks.
    (postings.join(found.select("ngram"), "ngram", "left_semi")
     .join(removed, "sentence_id", "left_anti").write.parquet(f"{attempt}/remaining"))
    remaining = spark.read.parquet(f"{attempt}/remaining")
    cells = unwritten_cells(joined_ngrams(remaining), CANDIDATE_BUCKETS, found.where("stays"), keep=("ngram",)).select(
        *CELL, "ngram", "freq", "n_ids", "sentence_ids")
    new = add_salt(changed.join(cells, CELL, "left"), "query_key", CANDIDATE_BUCKETS).withColumns({
        "family": F.lit(FAMILY), "n_ids": F.coalesce("n_ids", F.lit(0)), "n_new": F.lit(0)})
    write_keyed_store(new, f"{attempt}/store", CANDIDATE_BUCKETS, "query_key", sort_by=("row_key", "qualifier"),
                      family=FAMILY, finish=write_values)
    mark_committed(spark, attempt)


def _drop_sentences(spark: SparkSession, root: str, tag: str) -> None:
    """Write the sentences of each batch that still holds removed ones anew, without them."""
    removed = spark.read.parquet(f"{batches(spark, root, 'removed')[tag]}/ids")
    for batch, path in batches(spark, root, "sentences").items():
        table = spark.read.parquet(f"{path}/table")
        if not table.join(removed, "sentence_id", "left_semi").isEmpty():
            save_sentences(spark, root, batch, table.join(removed, "sentence_id", "left_anti"))


def remove_sentences(spark: SparkSession, root: str, sentence_ids: DataFrame, request: str) -> DataFrame:
    """Take the sentences with the given ids (``sentence_id``) out of the stores under ``root``, which
    ``plans.extend`` made, and return the changed cells: ``row_key, query_key, qualifier, ngram, freq,
    n_before, n_ids, value``. Deleted cells have 0 ids and no n-gram, frequency or value.

    ``request`` names the removal; repeating it changes nothing further. Ids that no sentence has are ignored.
    """
    root, tag = root.rstrip("/"), f"takedown={request}"
    if tag not in batches(spark, root, "removed"):
        _save_ids(spark, root, tag, sentence_ids)
    if tag not in batches(spark, root, "cells"):
        _change_cells(spark, root, tag)
    _drop_sentences(spark, root, tag)
    return spark.read.schema(f"{CELLS}, n_before int").parquet(f"{batches(spark, root, 'cells')[tag]}/store")
