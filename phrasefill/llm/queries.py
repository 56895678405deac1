"""The operators applied to whole tables, each a function of ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels``, ``pages`` and ``benchmark`` as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasefill.llm import (decontamination, exact, hosts, language, mixing, packing, repeats, simhash, tokens,
                            toxicity)
from phrasefill.sources.tables import table_path

TOXIC_FROM = 0.3
TOKENIZER = "word_bpe_49k.json"
PAGE_RULES = [
    hosts.Rule("allow", "org"), hosts.Rule("block", "example.org", "/es/"),
    hosts.Rule("block", "example.org", "/en/1"), hosts.Rule("allow", "com", "/fr/"),
    hosts.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, by a model that learned from three quarters of the
    labelled ones; ``held_out`` marks the last quarter."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score")
                       ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of sources by target weights takes."""
    return mixing.mix_totals(mixing.mix_pieces(_table(spark, data_dir, "documents")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return tokens.count_tokens(_table(spark, data_dir, "documents"),
                               os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontamination.find_contained_items(_table(spark, data_dir, "documents"),
                                                _table(spark, data_dir, "benchmark"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rules and by host reputation.

    The number in a page's path is the document made from it, whose quality
    label is the page's outcome.
    """
    pages = _table(spark, data_dir, "pages")
    number = F.regexp_extract(hosts.url_path(F.col("url")), r"/(\d{1,18})(?!.*/\d)", 1)
    made = pages.select(hosts.url_host(F.col("url")).alias("host"), F.nullif(number, F.lit("")).cast("long").alias("doc_id"))
    outcomes = made.join(_table(spark, data_dir, "labels"), "doc_id").select("host", F.col("quality").alias("good"))
    return hosts.judge_pages(pages, outcomes, PAGE_RULES)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur more than once."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts each document belongs to, and which one stays."""
    return exact.exact_duplicates(_table(spark, data_dir, "documents"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page from its text, markup and address."""
    return language.identify_languages(_table(spark, data_dir, "pages"), _table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of at most 2,048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
