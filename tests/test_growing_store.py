"""Stores, sketches and files that grow batch by batch."""

import pytest
from pyspark.sql import functions as F
from phrasefill.plans import growth
from phrasefill.plans.counts import run_ngram_file_counts
from phrasefill.sources import sequence_files
from phrasefill.sources.ngram_files import read_ngram_counts, write_ngram_counts

CELL = ("query_key", "qualifier", "freq", "n_ids", "value")
# Made up: '_' words make several n-grams compete for a cell.
TOTALS = [("a b", 5), ("b c", 7), ("a _", 9), ("_ a", 9), ("_ _", 9), ("b _", 4), ("_ b", 6), ("a b c", 2), ("c a", 1)]
SENTENCES = ["a b c", "_ b", "a b", "b _ _", "a _", "c a b c", "_ a b", "b c a", "_ _ a"]


def cells(df):
    return {tuple(r) for r in df.select(*CELL).collect()}


def test_shard_sketches_grow_in_any_order(spark, tmp_path):
    """Invented records: shard s of 2-grams holds the words from 2000 s to 2000 s + 3000."""
    rows = [(f"s{s}", i, 2, f"a w{2000 * s + i}\t2000\t1\t1\t1") for s in range(3) for i in range(3000)]
    records = spark.createDataFrame(rows, "shard string, rec_key long, n int, value string")
    for shards in (["s2"], ["s0", "s2"], ["s1"]):
        growth.add_shards(spark, records.where(F.col("shard").isin(shards)), str(tmp_path))
    found = {r["shard"]: (r["est_ngrams"], r["est_total"]) for r in growth.shard_growth(spark, str(tmp_path)).collect()}
    for s, total in enumerate((3000, 5000, 7000)):
        assert found[f"s{s}"] == (pytest.approx(3000, rel=0.05), pytest.approx(total, rel=0.05))


# Made up: long and short texts of several scripts, totals on both sides of 32 bits.
COUNTS = [(2, "a b", 1), (2, "é 中文 😀", 2 ** 31 - 1), (3, "x" * 127, 2 ** 31), (3, "y" * 128, 2 ** 40),
          (3, "é" * 40_000, 0)]


def test_typed_sequence_files(spark, tmp_path):
    totals = spark.createDataFrame(COUNTS, "n int, ngram string, freq long")
    write_ngram_counts(totals.repartition(3), f"{tmp_path}/totals", "sequencefile")
    read = read_ngram_counts(spark, f"{tmp_path}/totals", "sequencefile")
    assert sorted(tuple(r) for r in read.collect()) == sorted(COUNTS)
    with pytest.raises(FileExistsError):
        write_ngram_counts(totals, f"{tmp_path}/totals", "sequencefile")


def test_long_sequence_files_can_be_split(spark, tmp_path):
    sequence_files.register(spark)
    df = spark.range(60_000).select("id", F.repeat(F.lit("x"), 20).alias("value")).coalesce(1)
    df.write.format(sequence_files.FORMAT).mode("append").save(f"{tmp_path}/long")
    rdd = spark.sparkContext.sequenceFile(f"{tmp_path}/long", "org.apache.hadoop.io.LongWritable",
                                          "org.apache.hadoop.io.Text", minSplits=7)
    assert rdd.getNumPartitions() >= 7
    assert sorted(rdd.keys().collect()) == list(range(60_000))


def test_file_counts_ignore_keys_and_refuse_bad_counts(spark, tmp_path):
    sequence_files.register(spark)

    def write(values, folder):
        records = spark.createDataFrame([(1, v) for v in values], "k long, v string").coalesce(1)
        records.write.format(sequence_files.FORMAT).mode("append").save(f"{tmp_path}/{folder}/n=2")

    write(["a b\t2000\t3", "a b\t2000\t3"], "good")
    write(["a b\t2000\t3"], "good")
    totals = run_ngram_file_counts(spark, f"{tmp_path}/good", f"{tmp_path}/out")
    assert [tuple(r) for r in totals.collect()] == [(2, "a b", 9)]
    write(["a b\t2000\tmany"], "bad")
    with pytest.raises(Exception, match="bad match count"):
        run_ngram_file_counts(spark, f"{tmp_path}/bad", f"{tmp_path}/none")
