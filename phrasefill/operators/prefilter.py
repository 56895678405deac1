"""Dropping rows or values whose key is surely not in a table, before they are shuffled.

Most n-grams of a text are in no book count and most of its blanks in no store,
so a join would move many rows only to drop them. A bitmap with one bit per
hashed key is small enough to go to every task. It lets some unknown keys pass,
so the exact join still follows; more keys let more pass, and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 2048  # of 32,768 bits each: 8 MB in all


def _place(key: str) -> tuple[F.Column, F.Column]:
    """The block of a key and its bit there."""
    h = F.xxhash64(key)
    return h.bitwiseAND(F.lit(BLOCKS - 1)), F.shiftrightunsigned(h, 40).bitwiseAND(F.lit(32_767))


def key_bitmap(keys: DataFrame, key: str) -> DataFrame:
    """``block, words``: the hashed keys as bits, 64 to a word."""
    block, bit = _place(key)
    # The aggregate fills bytes from the lowest bit, and a word's first byte is its highest.
    bits = keys.select(block.alias("block"), bit.bitwiseXOR(F.lit(56)).alias("bit")).groupBy("block").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    word = lambda i: F.conv(F.hex(F.substring("bits", i * 8 + 1, F.lit(8))), 16, -10).cast("bigint")
    return bits.select("block", F.transform(F.sequence(F.lit(0), F.lit(511)), word).alias("words"))


def maybe_among(rows: DataFrame, key: str, keys: DataFrame, keys_column: str | None = None) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``; all others stay."""
    bitmap = key_bitmap(keys, keys_column or key).select(F.col("block").alias("_block"), F.col("words").alias("_words"))
    block, bit = _place(key)
    placed = rows.select("*", block.alias("_block"), bit.alias("_bit"))
    found = F.getbit(F.get("_words", F.shiftright("_bit", 6).cast("int")), F.col("_bit").bitwiseAND(F.lit(63)).cast("int"))
    return placed.join(F.broadcast(bitmap), "_block").where(found == 1).select(*rows.columns)


def null_unless_among(rows: DataFrame, key: str, column: str, keys: DataFrame) -> DataFrame:
    """All ``rows``, with null in ``column`` for most of those whose ``key`` and ``column`` are in no row of ``keys``."""
    pair = F.struct(key, column).alias("_pair")
    bitmap = key_bitmap(keys.select(pair), "_pair").select(F.col("block").alias("_block"), F.col("words").alias("_words"))
    block, bit = _place("_pair")
    placed = rows.select("*", pair).select(*rows.columns, block.alias("_block"), bit.alias("_bit"))
    found = F.getbit(F.get("_words", F.shiftright("_bit", 6).cast("int")), F.col("_bit").bitwiseAND(F.lit(63)).cast("int"))
    return placed.join(F.broadcast(bitmap), "_block", "left").withColumn(
        column, F.when(found == 1, F.col(column))).select(*rows.columns)
