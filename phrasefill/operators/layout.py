"""Salt checks and bucket planning for the keyed stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from phrasefill.functions import salt
from phrasefill.operators.order import running_sum, save_in_ranges

TARGET_BUCKET_BYTES = 1_048_576


def salt_keys(sentences: DataFrame, buckets: int = 70) -> DataFrame:
    """Salt and row key of every sentence id, and whether the written salt agrees."""
    s = salt(F.col("sentence_id"), buckets)
    return sentences.select(
        "sentence_id", s.alias("salt_new"), F.col("salt").alias("given")).select(
        "sentence_id", F.col("salt_new").alias("salt"),
        F.concat(F.col("salt_new"), F.lit(":"), F.col("sentence_id").cast("string")).alias("row_key"),
        (F.col("given") == F.col("salt_new")).alias("salt_ok"))


def salt_audit(cells: DataFrame, sentences: DataFrame, candidate_buckets: int,
               sentence_buckets: int) -> DataFrame:
    """Row keys and sentence lines whose written salt disagrees with their key."""
    keys = cells.select("row_key").distinct().select(
        F.substring_index("row_key", ":", 1).alias("given_salt"),
        F.expr("substr(row_key, instr(row_key, ':') + 1)").alias("key"))
    store_side = keys.select(F.lit("store").alias("source"), "key", "given_salt",
                             salt(F.col("key"), candidate_buckets).alias("expected_salt"))
    sentence_side = sentences.select(F.lit("sentence").alias("source"),
                                     F.col("sentence_id").cast("string").alias("key"),
                                     F.col("salt").alias("given_salt"),
                                     salt(F.col("sentence_id"), sentence_buckets).alias("expected_salt"))
    both = store_side.unionByName(sentence_side)
    return both.where(F.col("given_salt") != F.col("expected_salt"))


def sentence_sizes(sentences: DataFrame) -> DataFrame:
    """``sentence_id, bytes``: UTF-8 bytes of the id's decimal text plus the sentence's."""
    return sentences.select(
        "sentence_id",
        (F.octet_length(F.col("sentence_id").cast("string")) + F.octet_length("sentence")).alias("bytes"))


def bucket_count(sizes: DataFrame, target_bytes: int = TARGET_BUCKET_BYTES) -> int:
    """``max(1, ceil(total bytes / target_bytes))``, from one small aggregate."""
    total = sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("t")).first()["t"]
    return max(1, -(-int(total) // target_bytes))


def plan_buckets(sizes: DataFrame, buckets: int) -> DataFrame:
    """Rows, bytes and first row key of every bucket ``0..buckets-1`` (empty
    ones included) when ``sizes`` (``sentence_id, bytes``) is salted into
    ``buckets`` buckets."""
    s = salt(F.col("sentence_id"), buckets)
    per = (sizes.select(s.cast("int").alias("bucket"),
                        F.concat(s, F.lit(":"), F.col("sentence_id").cast("string")).alias("row_key"),
                        "bytes")
           .groupBy("bucket").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                                  F.sum("bytes").cast("bigint").alias("n_bytes"),
                                  F.min("row_key").alias("first_key")))
    all_buckets = sizes.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (all_buckets.join(per, "bucket", "left")
            .select("bucket", F.lit(buckets).cast("int").alias("buckets"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
                    "first_key"))


def salt_summary(clustered: DataFrame) -> DataFrame:
    """Per salt bucket: cells, distinct row keys, first and last row key."""
    per_row = clustered.groupBy("salt", "row_key").agg(F.count(F.lit(1)).alias("c"))
    return per_row.groupBy("salt").agg(
        F.sum("c").cast("bigint").alias("n_cells"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min("row_key").alias("first_row_key"),
        F.max("row_key").alias("last_row_key")).select(
        F.col("salt").cast("int").alias("salt"), "n_cells", "n_rows", "first_row_key", "last_row_key")


def store_bucket_sizes(cells: DataFrame, buckets: int, target_file_bytes: int) -> DataFrame:
    """Rows, cells and bytes of every salt bucket ``0..buckets-1`` of a store
    (empty ones included), and the files of about ``target_file_bytes`` each
    bucket needs. ``cells`` has ``salt, row_key, bytes`` per cell."""
    sized = cells.select(F.col("salt").cast("int").alias("bucket"), "row_key", "bytes")
    per_row = sized.groupBy("bucket", "row_key").agg(F.count(F.lit(1)).alias("c"), F.sum("bytes").alias("b"))
    per = per_row.groupBy("bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum("c").cast("bigint").alias("n_cells"),
        F.sum("b").cast("bigint").alias("n_bytes"),
        F.max("b").cast("bigint").alias("max_row_bytes"))
    all_buckets = cells.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    n_bytes = F.coalesce("n_bytes", F.lit(0))
    return (all_buckets.join(per, "bucket", "left")
            .select("bucket", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
                    n_bytes.cast("bigint").alias("n_bytes"),
                    F.coalesce("max_row_bytes", F.lit(0)).cast("bigint").alias("max_row_bytes"),
                    F.greatest(F.lit(1), F.ceil(n_bytes / F.lit(target_file_bytes))).cast("int")
                    .alias("files_needed")))


def split_regions(rows: DataFrame, regions: int, work_path: str) -> DataFrame:
    """Where to split a table so that its regions hold about equal bytes:
    ``region, first_key, n_rows, n_bytes`` in key order.

    ``rows`` has ``row_key`` and ``bytes``, one row per key. A region ends with
    the first row that fills its share, so none exceeds it by more than a row.
    The rows' sizes are saved once at the new path ``work_path``.
    """
    ranges = save_in_ranges(rows, ["row_key"], work_path)
    total = ranges.agg(F.sum("bytes")).first()[0] or 1
    upto = running_sum(ranges, [], ["row_key"], F.col("bytes"), "upto")
    filled = F.least(F.expr(f"upto * {regions} div {total}"), F.lit(regions - 1))
    found = upto.groupBy(filled.alias("filled")).agg(
        F.min("row_key").alias("first_key"), F.count("*").alias("n_rows"), F.sum("bytes").alias("n_bytes"))
    # At most ``regions`` rows are left to number.
    return found.select(F.row_number().over(Window.orderBy("filled")).alias("region"), "first_key", "n_rows", "n_bytes")
