"""One case per text, id, salt and scoring rule."""

import math

import pytest
from pyspark.sql import functions as F

from phrasefill.functions import fragments, salt, salt_width, strip_ascii_controls, tokens
from phrasefill.operators import candidates, counts, lookup, ngrams, sentences
from tests import fixtures as fx


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_sentence_breaks(spark):
    frags = _one(spark, fragments, "Really? Yes! Dr. Lee")
    assert frags == ["Really? Yes! Dr", " Lee"]
    assert _one(spark, fragments, ".. a.b\r\nc...") == ["", " a", "b", "c"]
    assert _one(spark, fragments, "...\n") == []
    assert _one(spark, fragments, "") == []


def test_trim_keeps_other_spaces(spark):
    assert _one(spark, strip_ascii_controls, "﻿\t x  \t") == "﻿\t x  "
    assert _one(spark, strip_ascii_controls, "\t\x01 x \n") == "x"


def test_length_boundary(spark):
    df = fx.paragraphs_df(spark, [(1, "a" * 50 + "." + "b" * 51)])
    got = [r["sentence_id"] for r in sentences.sentence_table(df).collect()]
    assert got == [1000001]


def test_equal_sentences_get_two_ids(spark):
    text = "z" * 60
    df = fx.paragraphs_df(spark, [(1, text + "." + text)])
    assert sentences.sentence_table(df).select("sentence_id").distinct().count() == 2


def test_tokens(spark):
    assert _one(spark, tokens, "café don't a_b 42") == ["caf", "don", "t", "a_b", "42"]
    assert _one(spark, tokens, "... !!") == []


@pytest.mark.parametrize("t,expected", [(0, 0), (1, 0), (2, 1), (5, 10)])
def test_window_counts(spark, t, expected):
    df = spark.createDataFrame([(1, [f"w{i}" for i in range(t)])], "sentence_id bigint, tokens array<string>")
    assert ngrams.explode_ngrams(df).count() == expected


def test_alpha_filter(spark):
    df = spark.createDataFrame([("a_b c", 1), ("a1 b", 1), ("café x", 1), ("", 1), ("A [b]", 1)],
                               "ngram string, freq bigint")
    from phrasefill.operators.counts import filter_alpha_ngrams

    assert {r["ngram"] for r in filter_alpha_ngrams(df).collect()} == {"a_b c", "A [b]"}
    assert {r["ngram"] for r in filter_alpha_ngrams(df, strict=True).collect()} == set()


def test_blank_collision_keeps_higher_freq(spark):
    ng = spark.createDataFrame([("_ x", 3, ["00:1"]), ("x _", 5, ["00:2"])],
                               "ngram string, freq bigint, salted_ids array<string>")
    exp = candidates.expand_candidates(ng)
    assert exp.where("query_key = '_,_' AND candidate = 'x'").count() == 2
    cells = candidates.candidate_cells(ng).where("query_key = '_,_' AND qualifier = 'x'").collect()
    assert [(c["freq"], c["value"]) for c in cells] == [(5, "5,00:2")]
    col = candidates.blank_collisions(exp).collect()
    assert [(r["n_ngrams"], r["kept_ngram"], r["kept_freq"]) for r in col] == [(2, "x _", 5)]


@pytest.mark.parametrize("key", sorted(fx.SALT_VECTORS))
def test_salt_vectors(spark, key):
    _, m4, m70, m98 = fx.SALT_VECTORS[key]
    row = spark.createDataFrame([(key,)], "k string").select(
        salt(F.col("k"), 4).alias("a"), salt(F.col("k"), 70).alias("b"), salt(F.col("k"), 98).alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == (str(m4), f"{m70:02d}", f"{m98:02d}")


def test_long_keys_hash_as_decimal_text(spark):
    row = spark.createDataFrame([(42,)], "k bigint").select(salt(F.col("k"), 70).alias("s")).first()
    assert row["s"] == "16"


@pytest.mark.parametrize("buckets,width", [(1, 1), (10, 1), (11, 2), (100, 2), (101, 3)])
def test_salt_width(buckets, width):
    assert salt_width(buckets) == width


def test_salt_with_computed_bucket_count(spark):
    df = spark.createDataFrame([("different,_,them", 98), ("hear,_,you", 70)], "k string, b int")
    got = [r["s"] for r in df.select(salt(F.col("k"), F.col("b")).alias("s")).collect()]
    assert got == ["97", "20"]


# Phrases typed by users, made up for the test.
PHRASES = [
    (1, "the ___ of", None, "the,_,of", 3),
    (2, "  The\t\t__   of ", None, "The,_,of", 3),
    (3, "the　_____　of", None, "the,_,of", 3),
    (4, "___", "too_short", None, 1),
    (5, "a _ b _", "many_blanks", None, 4),
    (6, "", "no_blank", None, 0),
    (7, None, "null", None, 0),
    (8, "a b c d e _", "too_long", None, 6),
    (9, "café ___", None, "caf,_", 2),
    (10, "a_b _", None, "a_b,_", 2),
    (11, "no blank here", "no_blank", None, 3),
]


def test_phrase_validation(spark):
    df = spark.createDataFrame([(i, p) for i, p, *_ in PHRASES], "lookup_id bigint, phrase string")
    got = {r["lookup_id"]: (r["reason"], r["query_key"], r["n_tokens"], r["valid"])
           for r in lookup.validate_phrases(df).collect()}
    for i, _, reason, key, n in PHRASES:
        assert got[i] == (reason, key, n, reason is None)


@pytest.mark.parametrize("value", ["a b\t2000\t\t7", "\tx\t2000\t5", "a\t\t\t1999\t3\t\t", "\t\t", "",
                                   "only\t2000", "a b\t2000\t12\t\t\t"])
def test_field_split_matches_regex_rule(spark, value):
    import re

    body = re.sub(r"\t+\Z", "", value)
    want = re.split(r"\t+", body)
    from phrasefill.operators import counts as c

    df = spark.createDataFrame([("s", 0, 2, value)], "shard string, rec_key bigint, n int, value string")
    row = c.classify_records(df).first()
    if len(want) >= 3:
        assert row["reason"] is None and row["fields"] == want
    else:
        assert row["reason"] == "short" and len(row["fields"]) < 3


@pytest.mark.parametrize("read", [counts.alpha_totals, lambda r: counts.parse_ngram_records(r).select("ngram"),
                                  counts.ngram_totals])
def test_bad_count_stops_every_reader(spark, read):
    # A record broken on purpose: its n-gram has a digit and its count is not a number.
    bad = fx.records_df(spark, ["a 1\t2000\txx", "a b\t2000\t3"])
    with pytest.raises(Exception, match="bad match count"):
        read(bad).collect()
    assert counts.ngram_totals(bad, on_error="drop").count() == 1
