"""Reading an existing candidate store as clients see it, and reports on it.

The store holds one row per cell version ``(row_key, family, qualifier,
version)``; a client sees only the newest version of each cell. The value is
``freq,SS:ID,SS:ID,...``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasefill.functions import salt

CELL_KEY = ["row_key", "family", "qualifier"]


def latest_cells(cells: DataFrame) -> DataFrame:
    """Newest version of each cell: ``row_key, family, qualifier, value, version``.

    Grouping on the whole cell key keeps a row with many qualifiers spread
    over tasks; ``max_by`` is a partial aggregate, so versions are reduced
    before the shuffle.
    """
    return cells.groupBy(*CELL_KEY).agg(
        F.max_by("value", "version").alias("value"),
        F.max("version").alias("version"))


def parse_cells(latest: DataFrame) -> DataFrame:
    """Adds ``salt, query_key, freq, example_ids, n_ids`` parsed from the key and value."""
    fields = F.split(F.col("value"), ",")
    ids = F.transform(F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))),
                      lambda f: F.substring_index(f, ":", -1).try_cast("bigint"))
    return latest.select(
        *CELL_KEY,
        F.substring_index("row_key", ":", 1).alias("salt"),
        F.expr("substr(row_key, instr(row_key, ':') + 1)").alias("query_key"),
        "version", "value",
        fields[0].try_cast("bigint").alias("freq"),
        ids.alias("example_ids")).withColumn("n_ids", F.size("example_ids").cast("int"))


def store_latest_cells(cells: DataFrame) -> DataFrame:
    return parse_cells(latest_cells(cells)).select(
        "row_key", "family", "qualifier", "salt", "query_key", "version", "freq",
        "n_ids", "example_ids")


def store_row_count(cells: DataFrame) -> DataFrame:
    """Distinct row keys, distinct cells and versions, in three partial
    aggregations; no key list ever reaches one machine."""
    per_cell = cells.groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("v"))
    per_row = per_cell.groupBy("row_key").agg(F.count(F.lit(1)).alias("c"), F.sum("v").alias("v"))
    return per_row.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_cells"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("n_versions"))


def store_row_keys(cells: DataFrame) -> DataFrame:
    """Each row key once, with its cells, versions and newest version."""
    per_cell = cells.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("v"), F.max("version").alias("newest"))
    return per_cell.groupBy("row_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cells"),
        F.sum("v").cast("bigint").alias("n_versions"),
        F.max("newest").alias("newest"))


def query_key_fanout(parsed: DataFrame) -> DataFrame:
    """Size of each stored query key: candidates, total freq, ids and bytes."""
    return parsed.groupBy("query_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_candidates"),
        F.sum("freq").cast("bigint").alias("total_freq"),
        F.sum("n_ids").cast("bigint").alias("total_ids"),
        F.sum(F.octet_length("value")).cast("bigint").alias("value_bytes"))


def cell_example_pairs(parsed: DataFrame) -> DataFrame:
    """One row per (cell, distinct example id)."""
    return parsed.select("row_key", "family", "qualifier", "query_key",
                         F.explode(F.array_distinct("example_ids")).alias("sentence_id")
                         ).where(F.col("sentence_id").isNotNull())


def dangling_example_ids(parsed: DataFrame, sentence_ids: DataFrame) -> DataFrame:
    """Example ids that point to no well-formed sentence line."""
    pairs = cell_example_pairs(parsed)
    return (pairs.join(sentence_ids.select("sentence_id"), "sentence_id", "left_anti")
            .select("row_key", "qualifier", "sentence_id"))


def store_diff(old_latest: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Cells a reload would add, change or leave stale (removed)."""
    old = old_latest.select(*CELL_KEY, F.col("value").alias("old_value"))
    new = new_cells.select(*CELL_KEY, F.col("value").alias("new_value"))
    both = old.join(new, CELL_KEY, "full_outer")
    change = (F.when(F.col("old_value").isNull(), F.lit("added"))
              .when(F.col("new_value").isNull(), F.lit("removed"))
              .when(F.col("old_value") != F.col("new_value"), F.lit("changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*CELL_KEY, "change", "old_value", "new_value"))


def repair_cells(cells: DataFrame, sentence_ids: DataFrame, buckets: int, sentence_buckets: int) -> DataFrame:
    """Cells that point reads find: ``salt, row_key, query_key, family, qualifier, version, value, n_dropped``.

    Of a cell's versions, under whatever salt, the newest stays (ties: the
    smaller row key) and gets the right salt. Example ids keep their order, once
    each; ids without a sentence are left out and counted in ``n_dropped``.
    """
    key = ["query_key", "family", "qualifier"]
    newest = (cells.withColumn("query_key", F.expr("substr(row_key, instr(row_key, ':') + 1)")).groupBy(*key)
              .agg(F.min_by("value", F.struct(-F.unix_micros("version"), "row_key")).alias("value"),
                   F.max("version").alias("version")))
    fields = F.split("value", ",")
    ids = newest.select(*key, "version", fields[0].alias("freq"),
                        F.posexplode_outer(F.slice(fields, 2, F.size(fields))).alias("place", "salted"))
    cell = [*key, "version", "freq"]
    once = (ids.withColumn("sentence_id", F.substring_index("salted", ":", -1).try_cast("bigint"))
            .groupBy(*cell, "sentence_id").agg(F.min("place").alias("place")))
    known = sentence_ids.select("sentence_id", F.lit(True).alias("known"))
    row_id = F.concat(salt(F.col("sentence_id"), sentence_buckets), F.lit(":"), F.col("sentence_id").cast("string"))
    kept = once.join(known, "sentence_id", "left").groupBy(*cell).agg(
        F.array_sort(F.collect_list(F.when(F.col("known"), F.struct("place", row_id.alias("row_id"))))).alias("ids"),
        F.count(F.when(F.col("known").isNull(), F.col("sentence_id"))).cast("int").alias("n_dropped"))
    s = salt(F.col("query_key"), buckets)
    return kept.select(s.alias("salt"), F.concat(s, F.lit(":"), F.col("query_key")).alias("row_key"), *key, "version",
                       F.concat_ws(",", "freq", F.col("ids.row_id")).alias("value"), "n_dropped")
