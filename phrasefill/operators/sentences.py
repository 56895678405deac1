"""Example sentences: split crawled paragraphs, keep long fragments, give ids.

Only full stops and line ends split, so ``Dr.`` and ``3.14`` split and ``?``
and ``!`` do not. A fragment is kept when, after stripping U+0000..U+0020 from
both ends, it is longer than 50 code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasefill.functions import WORD_PATTERN, fragments, salt, strip_ascii_controls, tokens

SENTENCE_BUCKETS = 70
MIN_LENGTH_EXCLUSIVE = 50
# Sentence ids are para_id * ID_STRIDE + pos: reproducible on rerun, unique as
# long as a paragraph has fewer than ID_STRIDE fragments (checked).
ID_STRIDE = 1_000_000
MAX_PARA_ID = (2 ** 63 - 1) // ID_STRIDE - 1


def split_sentences(paragraphs: DataFrame, id_col: str = "para_id",
                    text_col: str = "text") -> DataFrame:
    """One row per raw fragment: ``para_id, pos, fragment`` (untrimmed)."""
    return paragraphs.select(
        F.col(id_col).alias("para_id"),
        F.posexplode(fragments(F.col(text_col))).alias("pos", "fragment"))


def filter_sentences(frags: DataFrame, longer_than: int = MIN_LENGTH_EXCLUSIVE) -> DataFrame:
    """Trim fragments and keep those longer than ``longer_than`` code points."""
    trimmed = frags.select("para_id", "pos", strip_ascii_controls("fragment").alias("sentence"))
    return trimmed.where(F.length("sentence") > longer_than)


def assign_sentence_ids(sentences: DataFrame) -> DataFrame:
    """Add ``sentence_id = para_id * 1,000,000 + pos``; equal texts stay apart.

    Fails rather than risk a collision or overflow.
    """
    bad = (F.col("pos") >= ID_STRIDE) | (F.col("para_id") > MAX_PARA_ID) | (F.col("para_id") < 0)
    sid = F.when(bad, F.raise_error(F.concat(
        F.lit("cannot number sentence of paragraph "), F.col("para_id").cast("string"),
        F.lit(" at position "), F.col("pos").cast("string")))
    ).otherwise(F.col("para_id") * F.lit(ID_STRIDE) + F.col("pos"))
    return sentences.withColumn("sentence_id", sid.cast("bigint"))


def add_salt(df: DataFrame, key_col: str, buckets: int) -> DataFrame:
    """Add ``salt`` and ``row_key = salt:key``."""
    s = salt(F.col(key_col), buckets)
    return df.withColumn("salt", s).withColumn(
        "row_key", F.concat(F.col("salt"), F.lit(":"), F.col(key_col).cast("string")))


def sentence_table(paragraphs: DataFrame, buckets: int = SENTENCE_BUCKETS) -> DataFrame:
    """``para_id, pos, sentence_id, salt, row_key, sentence`` from paragraphs."""
    kept = assign_sentence_ids(filter_sentences(split_sentences(paragraphs)))
    return add_salt(kept, "sentence_id", buckets).select(
        "para_id", "pos", "sentence_id", "salt", "row_key", "sentence")


def tokenize_sentences(sentences: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """``sentence_id, tokens, n_tokens``; a sentence without words keeps an
    empty array. ``pattern`` selects what a token is (ASCII words by default)."""
    toks = tokens(F.col("sentence"), pattern)
    return sentences.select("sentence_id", toks.alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("int"))


def duplicate_sentences(sentences: DataFrame) -> DataFrame:
    """Sentence texts found at two or more (para_id, pos) places.

    Texts compare exactly. Two aggregations with partial aggregation keep a
    text repeated millions of times from reaching one task as raw rows.
    """
    per_para = sentences.groupBy("sentence", "para_id").agg(F.count(F.lit(1)).alias("c"))
    return (per_para.groupBy("sentence").agg(
        F.sum("c").alias("n_copies"),
        F.count(F.lit(1)).alias("n_paragraphs"),
        F.min("para_id").alias("first_para_id"))
        .where(F.col("n_copies") >= 2)
        .select("sentence", F.col("n_copies").cast("bigint"),
                F.col("n_paragraphs").cast("bigint"), "first_para_id"))
