"""Answering a list of phrases straight from the saved stores.

Both stores are split into salt buckets, so a lookup reads only the buckets of
its query keys and of the sentences their candidates name. Scores lie in the
sentence store; no raw record or n-gram is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasefill.functions import salt, salted_key
from phrasefill.operators import lookup, store
from phrasefill.operators.scoring import ranking_score
from phrasefill.session import new_run_dir
from phrasefill.sources.layout import read_layout
from phrasefill.sources.store import prune_to_salts, read_store, write_keyed_store

SENTENCE_BUCKETS = 70


def write_scored_sentence_store(sentences: DataFrame, scores: DataFrame, path: str,
                                buckets: int = SENTENCE_BUCKETS) -> None:
    """Save ``sentence_id, sentence`` with each sentence's score as a salted store at the new ``path``."""
    scored = sentences.select("sentence_id", "sentence").join(
        scores.select("sentence_id", ranking_score().alias("score_e12")), "sentence_id", "left")
    write_keyed_store(scored.select(salt("sentence_id", buckets).alias("salt"),
                                    salted_key("sentence_id", buckets).alias("row_key"),
                                    "sentence_id", "sentence", "score_e12"),
                      path, buckets, "sentence_id")


def look_up_phrases(spark: SparkSession, phrases: list[str], candidate_store: str,
                    sentence_store: str) -> DataFrame:
    """``phrase, query_key, rank, candidate, freq, examples`` for every valid phrase.

    Ranks go to ten; ``examples`` holds up to three sentence texts, best score
    first. A phrase listed twice is answered once; invalid phrases and phrases
    the store lacks have no rows.
    """
    given = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = lookup.validate_phrases(given).where("valid").select("phrase", "query_key")
    buckets = read_layout(spark, candidate_store)["buckets"]
    row_keys = [r[0] for r in asked.select(salted_key("query_key", buckets)).distinct().collect()]
    cells = prune_to_salts(read_store(spark, candidate_store), "salt", asked, "query_key", buckets)
    # A fresh build has one version of each cell and no version column.
    found = store.parse_cells(cells.where(F.col("row_key").isin(row_keys)).withColumn(
        "version", F.lit(None).cast("timestamp")))
    out = new_run_dir(spark, "point_lookup")
    lookup.rank_candidates(found).select("query_key", "rank", F.col("qualifier").alias("candidate"), "freq",
                                         "example_ids").write.parquet(out)
    top = spark.read.parquet(out)

    ids = top.select(F.explode("example_ids").alias("sentence_id"))
    sentences = prune_to_salts(read_store(spark, sentence_store), "salt", ids, "sentence_id",
                               read_layout(spark, sentence_store)["buckets"])
    texts = lookup.attach_examples(top.drop("freq"), sentences).groupBy("query_key", "rank").agg(
        F.array_sort(F.collect_list(F.struct("ex_rank", "sentence"))).alias("texts"))
    return (asked.join(top.drop("example_ids"), "query_key").join(texts, ["query_key", "rank"], "left")
            .select("phrase", "query_key", "rank", "candidate", "freq",
                    F.coalesce(F.col("texts.sentence"), F.array().cast("array<string>")).alias("examples")))
