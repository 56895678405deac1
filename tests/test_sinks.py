"""Every writer's output reads back to its input."""

import glob
import os

import pytest

from pyspark.sql import functions as F

from phrasefill.plans.counts import run_ngram_count_ingestion
from phrasefill.plans.merge import merge_shards, read_merged_totals
from phrasefill.plans.upsert import newest_view, upsert_cells
from phrasefill.sources.kv import FileKeyValueStore, export_key_values, read_file_store
from phrasefill.sources.sentence_text import malformed_sentence_lines, read_sentence_text
from phrasefill.sources.store import lookup_salts, read_store
from phrasefill.sources.tables import STORE_CELLS
from tests import fixtures as fx


def test_malformed_lines_are_quarantined(spark):
    # Export lines made up for the test, most of them broken on purpose.
    lines = spark.createDataFrame([("f", "(16:42,Some text, with (commas))"), ("f", "(clelux)"),
                                   ("f", ""), ("f", "(23:32134062652"), ("f", "(1:2,x)")], fx.LINES_SCHEMA)
    good = read_sentence_text(lines).collect()
    assert [(r["sentence_id"], r["salt"], r["sentence"]) for r in good] == [(42, "16", "Some text, with (commas)")]
    assert malformed_sentence_lines(lines).count() == 4


def test_counts_output_partitioned_by_n_and_rerun_replaces(spark, tmp_path):
    out = f"{tmp_path}/totals"
    recs = fx.records_df(spark)
    first = sorted(map(tuple, run_ngram_count_ingestion(spark, recs, out).collect()))
    again = sorted(map(tuple, run_ngram_count_ingestion(spark, recs, out).collect()))
    assert first == again
    attempts = sorted(glob.glob(f"{out}/all/attempt=*"))
    assert len(attempts) == 2 and all(os.path.isdir(f"{a}/n=2") for a in attempts)
    # a run limited to one n replaces only that n
    only = fx.records_df(spark, ["bright sunshine\t2000\t1"], "2gram-z")
    got = {r["ngram"]: r["freq"] for r in run_ngram_count_ingestion(spark, only, out, n=2).collect()}
    assert got == {"bright sunshine": 1}
    extra = fx.records_df(spark, ["a b c\t2000\t5"], "3gram-z").withColumn("n", F.lit(3))
    run_ngram_count_ingestion(spark, extra, out, n=3)
    from phrasefill.plans.counts import read_totals
    assert {(r["n"], r["ngram"]) for r in read_totals(spark, out).collect()} == {(2, "bright sunshine"), (3, "a b c")}


def test_stopped_count_run_is_invisible(spark, tmp_path):
    from phrasefill.plans.counts import read_totals
    from phrasefill.sources.commits import new_attempt

    out = f"{tmp_path}/totals"
    run_ngram_count_ingestion(spark, fx.records_df(spark), out)
    # a later run that wrote its files but stopped before committing
    fx.records_df(spark).limit(1).write.parquet(new_attempt(out, "all"))
    got = {r["ngram"]: r["freq"] for r in read_totals(spark, out).collect()}
    assert got == fx.EXPECTED_TOTALS


def test_key_value_export_is_idempotent(spark, tmp_path):
    pairs = spark.createDataFrame([(f"k{i}", f"v{i}") for i in range(25)], "key string, value string")
    store = FileKeyValueStore(f"{tmp_path}/kv")
    export_key_values(pairs.repartition(3), store, batch_size=4)
    first = sorted(map(tuple, read_file_store(spark, f"{tmp_path}/kv").collect()))
    export_key_values(pairs.repartition(3), store, batch_size=4)
    assert sorted(map(tuple, read_file_store(spark, f"{tmp_path}/kv").collect())) == first
    assert first == sorted(map(tuple, pairs.collect()))


def test_flaky_client_is_retried(spark, tmp_path):
    pairs = spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string").coalesce(1)
    export_key_values(pairs, FlakyStore(f"{tmp_path}/kv"), backoff_s=0.01)
    assert sorted(map(tuple, read_file_store(spark, f"{tmp_path}/kv").collect())) == [("a", "1"), ("b", "2")]


class FlakyStore(FileKeyValueStore):
    """Fails the first call of each client, as a dropped connection would."""

    def __call__(self):
        client = super().__call__()
        real = client.set_many
        state = {"failed": False}

        def set_many(pairs):
            if not state["failed"]:
                state["failed"] = True
                raise ConnectionError("dropped")
            real(pairs)

        client.set_many = set_many
        return client


def test_merge_skips_loaded_shards(spark, tmp_path):
    root = f"{tmp_path}/merge"
    a = fx.records_df(spark, fx.RAW_VALUES[:5], "2gram-a")
    b = fx.records_df(spark, fx.RAW_VALUES[5:], "2gram-b")
    assert merge_shards(spark, a, root) == 1
    assert merge_shards(spark, a.unionByName(b), root) == 2
    assert merge_shards(spark, b, root) == 2
    got = {r["ngram"]: r["freq"] for r in read_merged_totals(spark, root).collect()}
    assert got == fx.EXPECTED_TOTALS


def test_upsert_adds_versions_once(spark, tmp_path):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    base = spark.createDataFrame([("1:a,_", "a", "x", "5,00:1", t0), ("1:a,_", "a", "y", "3,00:2", t0)], STORE_CELLS)
    new = spark.createDataFrame([("1:a,_", "a", "x", "6,00:1"), ("2:b,_", "a", "z", "1,00:3")],
                                "row_key string, family string, qualifier string, value string")
    root = f"{tmp_path}/versions"
    upsert_cells(spark, base, new, root, "b1")
    upsert_cells(spark, base, new, root, "b1")
    from phrasefill.plans.upsert import all_versions
    assert all_versions(spark, base, root).where("batch = 'b1'").count() == 2
    view = {(r["qualifier"]): (r["value"], r["source"]) for r in newest_view(spark, base, root, "b1").collect()}
    assert view == {"x": ("6,00:1", "new"), "y": ("3,00:2", "kept"), "z": ("1,00:3", "new")}


def test_store_lookup_prunes_to_one_bucket(spark, tmp_path):
    from phrasefill.plans.candidates import build_candidates
    from phrasefill.operators.counts import ngram_totals

    out = str(tmp_path)
    build_candidates(spark, fx.sentences_from(spark), ngram_totals(fx.records_df(spark)),
                     f"{out}/work", f"{out}/store", f"{out}/scores")
    st = read_store(spark, f"{out}/store")
    hit = lookup_salts(spark.read.parquet(f"{out}/store"), ["97"]).where(
        F.col("query_key") == "different,_,them")
    plan = hit._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(salt" in plan and "97" in plan
    assert sorted(r["qualifier"] for r in hit.collect()) == ["from", "to"]
    assert st.count() == 12
    lines = spark.read.text(f"{out}/scores/lines").collect()
    assert len(lines) == 4 and all(r["value"].startswith("(") for r in lines)


def test_store_write_tolerates_foreign_salts(spark, tmp_path):
    from phrasefill.sources.store import write_keyed_store

    df = spark.createDataFrame([("3", "3:a", "x"), ("97", "97:b", "y"), ("zz", "zz:c", "z")],
                               "salt string, row_key string, qualifier string")
    write_keyed_store(df, f"{tmp_path}/s", 4, "query_key", sort_by=("row_key", "qualifier"))
    back = read_store(spark, f"{tmp_path}/s")
    assert sorted((r["salt"], r["qualifier"]) for r in back.collect()) == [("3", "x"), ("97", "y"), ("zz", "z")]


def test_file_store_accepts_file_scheme(spark, tmp_path):
    pairs = spark.createDataFrame([("k", "v")], "key string, value string")
    export_key_values(pairs, FileKeyValueStore(f"file:{tmp_path}/kv"))
    assert [tuple(r) for r in read_file_store(spark, f"file:{tmp_path}/kv").collect()] == [("k", "v")]


def test_latest_value_sent_counts(spark, tmp_path):
    for value in ("9", "10", "9", "10"):
        pairs = spark.createDataFrame([("k", value)], "key string, value string")
        export_key_values(pairs, FileKeyValueStore(f"{tmp_path}/kv"))
        assert [tuple(r) for r in read_file_store(spark, f"{tmp_path}/kv").collect()] == [("k", value)]


def test_file_store_refuses_addresses_it_cannot_reach(tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    with pytest.raises(Exception, match="(?i)unrecognized"):
        FileKeyValueStore("unknown://host/kv")()
    assert os.listdir(tmp_path) == []


@pytest.mark.parametrize("name", ["candidate_kv_export", "sentence_kv_export"])
def test_exports_fill_the_store_with_their_rows(spark, data_root, monkeypatch, tmp_path, name):
    from phrasefill import queries

    monkeypatch.setattr(queries, "new_run_dir", lambda _, run: f"{tmp_path}/{run}")
    sent = sorted(map(tuple, getattr(queries, name)(spark, f"{data_root}/odd").collect()))
    (root,) = glob.glob(f"{tmp_path}/*/store")
    assert sent and sorted(map(tuple, read_file_store(spark, root).collect())) == sent


def test_point_lookup_reads_only_its_buckets(spark, tmp_path):
    from phrasefill.plans.candidates import build_candidates
    from phrasefill.plans.point_lookup import look_up_phrases, write_scored_sentence_store
    from phrasefill.operators import counts, sentences

    table = sentences.sentence_table(fx.paragraphs_df(spark))
    build_candidates(spark, table, counts.ngram_totals(fx.records_df(spark)), f"{tmp_path}/work",
                     f"{tmp_path}/store", f"{tmp_path}/scores")
    write_scored_sentence_store(table, spark.read.parquet(f"{tmp_path}/scores/table"), f"{tmp_path}/sentences")
    phrases = ["different _ them", "different _ them", "___ sunshine", "Different _ them", "no blank"]
    got = look_up_phrases(spark, phrases, f"{tmp_path}/store", f"{tmp_path}/sentences")
    rows = {(r["phrase"], r["rank"]): (r["candidate"], r["freq"], len(r["examples"])) for r in got.collect()}
    assert rows == {("different _ them", 1): ("from", 100, 2), ("different _ them", 2): ("to", 10, 1),
                    ("___ sunshine", 1): ("bright", 40, 2), ("___ sunshine", 2): ("warm", 20, 1),
                    ("___ sunshine", 3): ("Bright", 4, 1)}
    assert "PartitionFilters: [isnotnull(salt" in got._jdf.queryExecution().toString() or \
        "PartitionFilters: [salt" in got._jdf.queryExecution().toString()
