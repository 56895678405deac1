"""Mixing sources to target weights with a low-discrepancy schedule.

The schedule has ``2 ** slot_bits`` slots. Slot i stands at the base-2 van der
Corput point of i, and the cumulative shares of the sources cut the unit
interval, so every stretch of the schedule holds each source close to its
share. A source's documents are put in a seeded random order and their words,
repeated where the target asks for it, are cut into as many blocks of equal
length as the source has slots; its n-th slot takes its n-th block.

Targets: sources in order of code points (null last) weigh 5, 2, 1, repeating,
and share all words; no target passes ``max_repeats`` times what its source
has, and the excess goes to the others by weight.

Defined cases: a null text has no words. A document without words is never
taken. A null id or source is a value like any other. Repeated rows are
separate documents. Extra columns are ignored. Reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasefill.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
# Stretches a source's shuffled documents are numbered in, so that no task has
# to hold a whole source.
STRETCHES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """Adds ``source_no`` and ``target`` to one row per source with ``source, source_size``.

    A source is full at the level ``max_repeats * size / weight``. In order of
    these levels, sharing what the full ones leave among the others gives the
    common level as the largest of the quotients.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    n = F.row_number().over(in_order)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(n - 1, F.lit(len(weights))) + 1)
    most = F.col("source_size") * max_repeats
    by_level = Window.orderBy(most / F.col("weight"), "source_no")
    before, after = (by_level.rowsBetween(Window.unboundedPreceding, -1),
                     by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    return (sizes.withColumn("source_no", n).withColumn("weight", weight)
            .withColumn("level", left / F.sum("weight").over(after))
            .withColumn("target", F.least(most.cast("double"),
                                          F.col("weight") * F.max("level").over(everything)))
            .drop("weight", "level"))


def schedule_slots(targets: DataFrame, slot_bits: int) -> DataFrame:
    """The slots of each source: ``source_no, block, slot``, with ``blocks`` per source.

    The points k / 2**slot_bits inside a source's interval are the van der
    Corput points of the slots whose number is k with its bits reversed.
    """
    n = 1 << slot_bits
    upto = F.sum("target").over(Window.orderBy("source_no"))
    total = F.sum("target").over(Window.orderBy(F.lit(0)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    first = F.ceil((upto - F.col("target")) / total * n).cast("long")
    last = F.greatest(F.ceil(upto / total * n).cast("long") - 1, first)
    reversed_bits = F.conv(F.reverse(F.lpad(F.bin("point"), slot_bits, "0")), 2, 10).cast("long")
    source = Window.partitionBy("source_no")
    return (targets.where(F.round("target") > 0).select("source_no", first.alias("first"), last.alias("last"))
            .select("source_no", F.explode(F.sequence("first", "last")).alias("point"))
            .select("source_no", reversed_bits.alias("slot"))
            .select("source_no", "slot", (F.row_number().over(source.orderBy("slot")) - 1).alias("block")))


def mix_pieces(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = 3,
               slot_bits: int = 17, seed: int = 1) -> DataFrame:
    """The pieces of documents that the slots take.

    A row has ``doc_id, size, source_size, target, slot, first_word, words``:
    slot ``slot`` takes ``words`` words of the document from word
    ``first_word`` on. A document the mix leaves out has one row with a null
    slot. ``place`` columns tell repeated rows apart.
    """
    sized = saved(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("shuffle")).withColumn(
        "stretch", F.pmod("shuffle", F.lit(STRETCHES))), "mix_sizes")
    stretches = saved(sized.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size")), "mix_stretches")
    targets = saved(source_targets(stretches.groupBy("source").agg(
        F.sum("stretch_size").alias("source_size")), weights, max_repeats), "mix_targets")
    slots = saved(schedule_slots(targets, slot_bits), "mix_slots")
    blocks = slots.groupBy("source_no").agg(F.count("*").alias("blocks"))

    per_source = targets.join(blocks, "source_no", "left").withColumnRenamed("source", "target_source")
    before = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stretches.join(per_source, F.col("source").eqNullSafe(F.col("target_source")))
              .withColumn("stretch_start", F.coalesce(F.sum("stretch_size").over(before), F.lit(0)))
              .select(F.col("source").alias("start_source"), F.col("stretch").alias("start_stretch"),
                      "source_no", "source_size", "target", "blocks", "stretch_start"))
    in_stretch = Window.partitionBy("source", "stretch").orderBy("shuffle", "doc_id")
    placed = (sized.withColumn("place", F.row_number().over(in_stretch))
              .withColumn("upto", F.sum("size").over(in_stretch.rowsBetween(Window.unboundedPreceding, 0)))
              .join(starts, (F.col("stretch") == F.col("start_stretch"))
                    & F.col("source").eqNullSafe(F.col("start_source")))
              .withColumn("start", F.col("stretch_start") + F.col("upto") - F.col("size")))

    # The source's words, repeated, up to its target; all in whole words.
    goal = F.round("target").cast("long")
    copies = placed.withColumn("goal", goal).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    begin = F.col("copy") * F.col("source_size") + F.col("start")
    copies = copies.withColumn("begin", begin).withColumn("end", F.least(begin + F.col("size"), "goal"))
    pieces = copies.withColumn("block", F.explode_outer(F.expr(
        "CASE WHEN begin < end THEN sequence(begin * blocks div goal, (end - 1) * blocks div goal) END")))
    block_start = F.expr("(block * goal + blocks - 1) div blocks")
    block_end = F.expr("((block + 1) * goal + blocks - 1) div blocks")
    taken_from = F.greatest("begin", block_start)
    return (pieces.join(slots, ["source_no", "block"], "left")
            .where(F.col("slot").isNotNull() | (F.col("copy") == 0))
            .select("doc_id", "source_no", "stretch", "place", "size", "source_size", "target", "slot",
                    (taken_from - F.col("begin")).alias("first_word"),
                    F.when(F.col("slot").isNotNull(), F.least("end", block_end) - taken_from)
                    .otherwise(0).alias("words")))


def mix_totals(pieces: DataFrame) -> DataFrame:
    """What the mix takes of every document: ``doc_id, size, source_size, target, taken, first_slot``."""
    return pieces.groupBy("source_no", "stretch", "place", "doc_id", "size", "source_size", "target").agg(
        F.sum("words").cast("long").alias("taken"), F.min("slot").alias("first_slot")).drop(
        "source_no", "stretch", "place")
