"""Explicit schemas of the raw input tables, and a reader that applies them.

Reading with a declared schema skips inference, fails loudly on a changed
layout and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NGRAM_RECORDS = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("rec_key", T.LongType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

PARAGRAPHS = T.StructType([
    T.StructField("para_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

PHRASE_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("session", T.StringType()),
    T.StructField("phrase", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("picked_word", T.StringType()),
])

SENTENCE_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

STORE_CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.TimestampType()),
])

STORE_LAYOUTS = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("key_column", T.StringType()),
    T.StructField("buckets", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "ngram_records": NGRAM_RECORDS,
    "paragraphs": PARAGRAPHS,
    "phrase_lookups": PHRASE_LOOKUPS,
    "sentence_lines": SENTENCE_LINES,
    "store_cells": STORE_CELLS,
    "store_layouts": STORE_LAYOUTS,
    "documents": DOCUMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_corpus_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain (or gzip/bzip2) text corpus, one record per line.

    Lines carry no id of their own, so they are numbered from 0 without gaps:
    a first pass counts the lines of every input split. Numbers stay the same
    as long as the files and their splits do. Byte order marks at a line's start
    are dropped.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    # The generated id holds the split in its upper 31 bits and the line in the lower 33.
    lines = spark.read.text(path).withColumn("id", F.monotonically_increasing_id()).withColumn(
        "split", F.shiftright("id", 33))
    before = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy("split").count().select(
        "split", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return lines.join(F.broadcast(starts), "split").select(  # one row per split
        (F.col("start") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))).alias("para_id"), 
        F.regexp_replace("value", "^\uFEFF+", "").alias("text"))
