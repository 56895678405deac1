"""Choosing example sentences that illustrate many queries.

A sentence that illustrates many query keys is worth keeping in the serving
store; one that illustrates a single key may be pruned from the example lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasefill.operators.store import cell_example_pairs
from phrasefill.session import work_root
from phrasefill.sources.commits import new_attempt


def coverage_pairs(parsed_cells: DataFrame, sentence_ids: DataFrame) -> DataFrame:
    """Distinct (query_key, sentence_id) pairs whose sentence exists."""
    pairs = cell_example_pairs(parsed_cells).select("query_key", "sentence_id")
    return pairs.join(sentence_ids.select("sentence_id"), "sentence_id", "left_semi").distinct()


def sentence_coverage(pairs: DataFrame) -> DataFrame:
    """``sentence_id, n_queries``: distinct keys each sentence illustrates."""
    return pairs.groupBy("sentence_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_queries"))


def select_covering_sentences(pairs: DataFrame, min_queries: int = 2,
                              top: int | None = None) -> DataFrame:
    """Sentences illustrating at least ``min_queries`` keys; with ``top``,
    only the widest ``top`` of them (ties by the smaller id)."""
    kept = sentence_coverage(pairs).where(F.col("n_queries") >= min_queries)
    if top is not None:
        kept = kept.orderBy(F.desc("n_queries"), F.asc("sentence_id")).limit(top)
    return kept


def prune_example_lists(parsed_cells: DataFrame, keep: DataFrame) -> DataFrame:
    """Rewrite each cell's example ids without the sentences outside ``keep``.

    Cells are never removed; a candidate left with no example keeps its freq.
    The value is rebuilt as ``freq,SS:ID,...`` in the original order.
    """
    pairs = (parsed_cells.select("row_key", "family", "qualifier",
                                 F.posexplode("example_ids").alias("i", "sentence_id"))
             .join(keep.select("sentence_id"), "sentence_id", "left_semi"))
    value_ids = F.split(F.col("value"), ",")
    kept = pairs.groupBy("row_key", "family", "qualifier").agg(
        F.array_sort(F.collect_list(F.struct("i", "sentence_id"))).alias("kept"))
    return (parsed_cells.join(kept, ["row_key", "family", "qualifier"], "left")
            .select("row_key", "family", "qualifier", "query_key", "freq",
                    F.coalesce(F.col("kept").getField("i"), F.array().cast("array<int>")).alias("idx"),
                    value_ids.alias("fields"))
            .select("row_key", "family", "qualifier", "query_key", "freq",
                    F.concat_ws(",", F.col("fields")[0],
                                F.transform("idx", lambda i: F.element_at("fields", i + 2))
                                ).alias("value"),
                    F.size("idx").cast("int").alias("n_ids")))


def greedy_cover(pairs: DataFrame, work_path: str) -> DataFrame:
    """Greedy set cover of query keys by sentences: each step takes the sentence
    covering the most uncovered keys, ties by the smaller id. Returns ``step,
    sentence_id, n_new, n_covered``.

    A sentence's gain only shrinks as keys are covered. So a sentence that
    ranks first for each of its uncovered keys will be taken with just these
    keys, whatever is taken before it. Every round takes all such sentences at
    once; they share no key. Steps are numbered at the end, by gain and id.
    """
    spark = pairs.sparkSession
    work_root(spark)
    out = new_attempt(work_path, "greedy_cover")
    schema = "sentence_id bigint, n_new bigint"
    spark.createDataFrame([], schema).write.parquet(f"{out}/picks/round=0")
    remaining = pairs.select("query_key", "sentence_id").distinct().checkpoint()
    round_no = 0
    while not remaining.isEmpty():
        round_no += 1
        gains = remaining.groupBy("sentence_id").agg(F.count(F.lit(1)).alias("n_new"))
        first = remaining.join(gains, "sentence_id").groupBy("query_key").agg(
            F.max(F.struct("n_new", (-F.col("sentence_id")).alias("minus_id"))).alias("first"))
        (first.select((-F.col("first.minus_id")).alias("sentence_id"), "first.n_new")
         .groupBy("sentence_id", "n_new").agg(F.count(F.lit(1)).alias("leads")).where("leads = n_new")
         .select("sentence_id", "n_new").write.parquet(f"{out}/picks/round={round_no}"))
        picked = spark.read.schema(schema).parquet(f"{out}/picks/round={round_no}")
        covered = remaining.join(picked, "sentence_id", "left_semi").select("query_key")
        remaining = remaining.join(covered, "query_key", "left_anti").checkpoint()

    # Ranges of the final order are numbered side by side, each from where the ones before it end.
    order = [F.desc("n_new"), F.asc("sentence_id")]
    (spark.read.schema(schema).parquet(f"{out}/picks").repartitionByRange(*order)
     .select("sentence_id", "n_new", F.spark_partition_id().alias("part")).write.parquet(f"{out}/ranges"))
    picks = spark.read.parquet(f"{out}/ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = picks.groupBy("part").agg(F.count(F.lit(1)).alias("steps"), F.sum("n_new").alias("keys")).select(
        "part", F.coalesce(F.sum("steps").over(before), F.lit(0)).alias("steps_before"),
        F.coalesce(F.sum("keys").over(before), F.lit(0)).alias("keys_before"))
    in_part = Window.partitionBy("part").orderBy(*order)
    upto = in_part.rowsBetween(Window.unboundedPreceding, 0)
    return (picks.withColumn("no", F.row_number().over(in_part)).withColumn("keys", F.sum("n_new").over(upto))
            .join(starts, "part")
            .select((F.col("steps_before") + F.col("no")).cast("int").alias("step"), "sentence_id", "n_new",
                    (F.col("keys_before") + F.col("keys")).alias("n_covered")))
