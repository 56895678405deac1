"""The small end-to-end fixture: counts, sentences, scores and candidate cells."""

import pytest
from pyspark.sql import functions as F

from phrasefill.functions import salt
from phrasefill.operators import candidates, counts, ngrams, sentences
from phrasefill.plans.candidates import joined_postings
from tests import fixtures as fx


def test_totals(spark):
    got = {r["ngram"]: r["freq"] for r in counts.ngram_totals(fx.records_df(spark)).collect()}
    assert got == fx.EXPECTED_TOTALS


def test_rejected_records(spark):
    got = {(r["rec_key"], r["reason"]) for r in counts.rejected_records(fx.records_df(spark)).collect()}
    assert got == {(8, "short"), (9, "short"), (10, "null")}


def test_duplicate_records_count_once(spark):
    doubled = fx.records_df(spark).unionByName(fx.records_df(spark))
    got = {r["ngram"]: r["freq"] for r in counts.ngram_totals(doubled).collect()}
    assert got == fx.EXPECTED_TOTALS


def test_bad_count_fails_or_drops(spark):
    bad = fx.records_df(spark, ["a b\t2000\tabc", "c d\t2000\t3"])
    with pytest.raises(Exception):
        counts.parse_ngram_records(bad).collect()
    kept = counts.parse_ngram_records(bad, on_error="drop").collect()
    assert [(r["ngram"], r["count"]) for r in kept] == [("c d", 3)]


def test_counts_above_int_range(spark):
    recs = fx.records_df(spark, ["a b\t2000\t3000000000", "a b\t2001\t3000000000"])
    assert counts.ngram_totals(recs).first()["freq"] == 6000000000


def test_postings_and_index_sizes(spark):
    toks = sentences.tokenize_sentences(fx.sentences_from(spark))
    occ = ngrams.explode_ngrams(toks)
    assert occ.count() == 160
    post = ngrams.distinct_postings(occ)
    assert post.count() == 154
    assert ngrams.build_ngram_index(post).count() == 148


def test_candidate_cells(spark):
    joined = joined_postings(fx.sentences_from(spark), counts.ngram_totals(fx.records_df(spark)))
    cells = candidates.candidate_cells(candidates.joined_ngrams(joined)).collect()
    got = {(r["query_key"], r["qualifier"]): r for r in cells}
    assert set(got) == set(fx.EXPECTED_CELLS)
    id_salts = {r["k"]: r["s"] for r in spark.createDataFrame(
        [(i,) for i in [1000000, 2000000, 2000001, 3000000]], "k bigint").select(
        "k", salt(F.col("k"), 70).alias("s")).collect()}
    for key, (freq, ids, s98) in fx.EXPECTED_CELLS.items():
        row = got[key]
        assert row["freq"] == freq
        assert row["row_key"] == f"{s98}:{key[0]}"
        assert row["value"] == ",".join([str(freq)] + [f"{id_salts[i]}:{i}" for i in ids])
        assert row["n_ids"] == len(ids)
    assert len({r["row_key"] for r in cells}) == 9


def test_values_written_in_place_equal_whole_cells(spark):
    joined = joined_postings(fx.sentences_from(spark), counts.ngram_totals(fx.records_df(spark)))
    moved = candidates.unwritten_cells(candidates.joined_ngrams(joined))
    whole = candidates.candidate_cells(candidates.joined_ngrams(joined))
    assert "value" not in moved.columns
    assert set(candidates.write_values(moved).select(whole.columns).collect()) == set(whole.collect())
