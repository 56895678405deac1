"""Cleaning a document corpus and mixing its sources, stage by stage.

Each stage takes ``(spark, docs, data_dir)``, keeps or shapes whole documents
and returns a DataFrame, which is saved before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasefill.llm import decontamination, exact, mixing, simhash, toxicity
from phrasefill.llm.queries import TOXIC_FROM
from phrasefill.llm.rows import text_hash
from phrasefill.llm.storage import saved
from phrasefill.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(toxicity.toxicity(model, F.col("text")) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents the mix takes words of, with ``taken_words`` (repeats counted) and ``pieces``.

    A piece says that slot ``slot`` of the schedule takes ``words`` words from
    word ``first_word`` on. Written out in order of slots, the pieces of all
    documents hold each source's share of words. Rows that repeat both id and
    text all stay and show what the mix takes of them together. Columns of these
    two names in ``docs`` are replaced.
    """
    row = F.struct("doc_id", text_hash(F.col("text")).alias("text_hash"))
    rows = docs.select(row.alias("doc_id"), "source", "text")
    taken = (mixing.mix_pieces(rows).where("words > 0").groupBy(F.col("doc_id").alias("mixed"))
             .agg(F.sum("words").alias("taken_words"),
                  F.sort_array(F.collect_list(F.struct("slot", "first_word", "words"))).alias("pieces")))
    docs = docs.drop("taken_words", "pieces")
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["mixed"]["doc_id"])
                     & (text_hash(docs["text"]) == taken["mixed"]["text_hash"])).drop(taken["mixed"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each saved before the next begins."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
