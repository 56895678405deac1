"""File formats of raw records and totals round-trip."""

import pytest
from pyspark.sql import functions as F

from phrasefill.operators import counts
from phrasefill.sources.ngram_files import read_ngram_counts, read_raw_ngrams, write_ngram_counts
from phrasefill.sources.store import count_store_rows, scan_store
from phrasefill.functions import UNICODE_WORD_PATTERN, tokens
from tests import fixtures as fx


@pytest.mark.parametrize("fmt", ["parquet", "text", "sequencefile"])
def test_counts_round_trip(spark, tmp_path, fmt):
    totals = counts.ngram_totals(fx.records_df(spark, fx.RAW_VALUES + ["big one\t2000\t3000000000"]))
    write_ngram_counts(totals, f"{tmp_path}/c", fmt)
    back = read_ngram_counts(spark, f"{tmp_path}/c", fmt)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, totals.select("n", "ngram", "freq").collect()))


def test_raw_text_records(spark, tmp_path):
    p = f"{tmp_path}/raw"
    spark.createDataFrame([(v,) for v in fx.RAW_VALUES if v is not None], "value string").coalesce(1).write.text(p)
    recs = read_raw_ngrams(spark, p, "text", n=2)
    got = {r["ngram"]: r["freq"] for r in counts.ngram_totals(recs).collect()}
    assert got == fx.EXPECTED_TOTALS


def test_raw_sequence_file_records(spark, tmp_path):
    p = f"{tmp_path}/seq"
    values = [v for v in fx.RAW_VALUES if v is not None]
    spark.sparkContext.parallelize(list(enumerate(values)), 2).saveAsSequenceFile(p)
    recs = read_raw_ngrams(spark, p, "sequencefile", n=2)
    got = {r["ngram"]: r["freq"] for r in counts.ngram_totals(recs).collect()}
    assert got == fx.EXPECTED_TOTALS


def test_store_scan_and_count(spark):
    cells = spark.createDataFrame([("1:a", "a", "x"), ("1:a", "a", "y"), ("2:b", "a", "x")],
                                  "row_key string, family string, qualifier string")
    assert sorted(r["row_key"] for r in scan_store(cells).collect()) == ["1:a", "2:b"]
    row = count_store_rows(cells).first()
    assert (row["n_rows"], row["n_cells"]) == (2, 3)


def test_unicode_tokens(spark):
    df = spark.createDataFrame([("café don't",)], "s string")
    assert df.select(tokens(F.col("s"), UNICODE_WORD_PATTERN).alias("t")).first()["t"] == ["café", "don", "t"]


def test_plain_text_corpus(spark, tmp_path):
    from phrasefill.operators.sentences import sentence_table
    from phrasefill.sources.tables import read_corpus_text

    p = f"{tmp_path}/corpus"
    spark.createDataFrame([(t,) for _, t in fx.CORPUS[:1]], "value string").coalesce(1).write.text(p)
    corpus = read_corpus_text(spark, p)
    got = [r["sentence"] for r in sentence_table(corpus).collect()]
    assert got == ["We walked home in the bright sunshine and then sat in the bright sunshine"]


def test_sequence_files_of_a_folder_keep_their_records_apart(spark, tmp_path):
    """Two files that both hold the same record number with the same line count twice."""
    from phrasefill.operators.counts import ngram_totals
    from phrasefill.sources.ngram_files import read_raw_ngrams

    rdd = spark.sparkContext.parallelize([(1 << 40, "a b\t2000\t5")], 1)
    for name in ("one", "two"):
        rdd.saveAsNewAPIHadoopFile(
            str(tmp_path / name), "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
            "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    (tmp_path / "both").mkdir()
    for name in ("one", "two"):
        (part,) = (tmp_path / name).glob("part-*")
        (tmp_path / "both" / name).write_bytes(part.read_bytes())
    totals = ngram_totals(read_raw_ngrams(spark, str(tmp_path / "both"), "sequencefile", n=2)).collect()
    assert [(r["ngram"], r["freq"]) for r in totals] == [("a b", 10)]


def test_corpus_lines_are_numbered_without_gaps(spark, tmp_path):
    """Ids that left gaps between splits would soon be too large for sentence ids."""
    from phrasefill.sources.tables import read_corpus_text

    for i in range(30):
        (tmp_path / f"{i}.txt").write_text(f"line {i}\nother {i}\n\n")
    rows = read_corpus_text(spark, str(tmp_path)).collect()
    assert sorted(r["para_id"] for r in rows) == list(range(90))
    assert rows == read_corpus_text(spark, str(tmp_path)).collect()
