"""The stages of the corpus pipeline on small tables with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from phrasefill.llm import mixing
from tests.llm import brute

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "gone_id long, mixed long, taken_words long, pieces long, value string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: clean ones, insults, copies, near copies, benchmark leaks and odd rows."""
    rng = random.Random(12)
    body = lambda n: " ".join("".join(rng.choice("aeinrstlo") for _ in range(6)) for _ in range(n))
    item = body(30)
    long = body(300)
    texts = {i: body(40) for i in range(40)}
    texts |= {i: f"{body(20)} grumblefool {body(5)}" for i in range(40, 60)}
    texts |= {60: texts[0].replace(" ", "\n"), 61: long, 62: f"{long} more", 63: f"{body(50)} {item} {body(9)}",
              64: None, 65: "", 66: " \t", 67: body(20_000), 68: "word"}
    rows = [(i, t, None, rng.choice(["a", "b", None]), None, 1, 2, 3, 4, "x") for i, t in texts.items()]
    rows += [rows[5], (None, body(30), None, None, None, 1, 2, 3, 4, "x")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(40 <= i < 60), None) for i in range(60)] + [(900, 1, 1), (3, None, 0)],
                          "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, "a b c")], "item_id int, text string"
                          ).write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_each_stage_drops_only_its_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    everything = ids(docs)
    assert everything.count(5) == 2
    for name, gone in [("toxicity", set(range(40, 60))), ("exact dedup", {60, 65}), ("near dedup", {60, 62, 65, 66}),
                       ("decontamination", {63})]:
        kept = stages[name](spark, docs, folder)
        assert kept.columns == docs.columns
        assert ids(kept) == [i for i in everything if i not in gone], name


def test_mix_keeps_one_row_per_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert len(set(mixed.columns)) == len(mixed.columns)
    got = ids(mixed)
    assert got.count(5) <= 2 and len(got) == len(set(got)) + (got.count(5) == 2)
    assert not {64, 65, 66} & set(got)
    assert mixed.where("taken_words <= 0").count() == 0
    rows = mixed.select("source", "doc_id", F.explode("pieces").alias("p")).select("source", "doc_id", "p.*").distinct()
    assert rows.groupBy("slot").count().where("count < 1").count() == 0
    words = {r[0]: r[1] for r in rows.groupBy("source").sum("words").collect()}
    size = mixing.word_count(F.col("text"))
    sizes = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum(size)).collect()}
    for source, target in brute.targets(sizes).items():
        assert words[source] == pytest.approx(target, abs=1)


def test_whole_run_and_empty_tables(spark, folder, tmp_path):
    got = set(ids(corpus_pipeline.run(spark, folder)))
    assert not got & ({*range(40, 60), 60, 62, 63, 64, 65, 66})
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
