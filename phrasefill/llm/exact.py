"""Exact de-duplication by sorting contents.

Texts are range-partitioned between sampled splitters and sorted, so equal
texts stand next to each other. Each text is compared in full with the one
before it; where they differ a new run begins, and its first row has the run's
smallest id.

A text that holds many rows would fill one range. Any text with more than one
row in ``SPLIT`` is therefore dealt over parts of about that many rows, each
with runs of its own. There are at most ``SPLIT`` such texts, so the first rows
of their runs are few; these are sorted and compared in the same way.

Defined cases: a null text is an empty text, and all empty texts are equal. A
null id sorts last and is chosen only if its group has no other. Rows that
repeat both id and text are one document: all of them stay or go. Extra columns
are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasefill.llm.rows import text_hash, without_rows
from phrasefill.llm.storage import saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SPLIT = 4096

# What exact_duplicates returns, as DuckDB SQL over ``documents``.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""


def _numbered_runs(rows: DataFrame, within: list[str], row_id: str) -> DataFrame:
    """Adds ``begins`` where a row's ``content`` differs from the row before it, and the run's number."""
    in_order = Window.partitionBy(*within).orderBy("content", F.col(row_id).asc_nulls_last())
    return (rows.withColumn("begins", ~F.lag("content").over(in_order).eqNullSafe(F.col("content")))
            .withColumn("run", F.count_if("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))


def equal_groups(docs: DataFrame) -> DataFrame:
    """``exact_duplicates`` with the ``text_hash`` of each row."""
    content = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    texts = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), content.alias("content")).withColumn(
        "mark", F.xxhash64("content"))
    share = F.col("rows") * SPLIT / F.lit(max(1, docs.count()))
    common = (texts.groupBy("mark").agg(F.count("*").alias("rows")).where(share > 1)
              .select("mark", F.ceil(share).alias("parts")))  # at most SPLIT rows
    dealt = texts.join(F.broadcast(common), "mark", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(0)))
    # Splitters are sampled on short keys that sort equal texts together, not on whole texts.
    keys = ["opening", "mark", "part"]
    ranges = dealt.withColumn("opening", F.substring("content", 1, 32)).repartitionByRange(*keys)
    of_run = Window.partitionBy(*keys, "run")
    runs = saved(_numbered_runs(ranges, keys, "doc_id").select(
        *keys, "run", "doc_id", "text_hash", F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("begins") & F.col("parts").isNotNull(), F.col("content")).alias("content"))
        .withColumn("run_id", F.min("doc_id").over(of_run)).withColumn("run_size", F.count("*").over(of_run)),
        "content_runs")

    of_group = Window.partitionBy("mark", "run")
    heads = runs.where("content IS NOT NULL").select(
        "mark", "part", F.col("run").alias("part_run"), "content", "run_id", "run_size")
    joined = _numbered_runs(heads, ["mark"], "run_id").select(
        "mark", "part", F.col("part_run").alias("run"), F.min("run_id").over(of_group).alias("least_id"),
        F.sum("run_size").over(of_group).alias("rows"))
    keep = F.when(F.col("rows").isNull(), F.col("run_id")).otherwise(F.col("least_id"))
    return (runs.join(F.broadcast(joined), ["mark", "part", "run"], "left")  # at most two rows for each of SPLIT parts
            .select("doc_id", keep.alias("keep_id"), F.coalesce("rows", "run_size").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256", "text_hash"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among documents with the same text, runs of
    white space counting as one space.
    """
    return equal_groups(docs).drop("text_hash")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text a smaller id already holds."""
    return without_rows(docs, equal_groups(docs).where(~F.col("kept")).select(
        F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")))
