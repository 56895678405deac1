"""Laws that hold for any input, checked on generated rows."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from phrasefill.functions import fragments
from phrasefill.operators import candidates, counts, ngrams
from phrasefill.sources.tables import NGRAM_RECORDS

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
WORDS = st.sampled_from(["the", "of", "a", "_", "x1", "Bright", "sun", "to", "them"])
TOKEN_LISTS = st.lists(st.lists(WORDS, min_size=0, max_size=8), min_size=1, max_size=12)
TEXT = st.text(alphabet=st.sampled_from(list("ab .\r\n?!\t")), max_size=40)


@SETTINGS
@given(TOKEN_LISTS)
def test_window_count_law(spark, token_lists):
    df = spark.createDataFrame(list(enumerate(token_lists)), "sentence_id bigint, tokens array<string>")
    got = {(r["sentence_id"], r["n"]): r["c"] for r in
           ngrams.explode_ngrams(df).groupBy("sentence_id", "n").count().withColumnRenamed("count", "c").collect()}
    for sid, toks in enumerate(token_lists):
        for n in range(2, 6):
            assert got.get((sid, n), 0) == max(len(toks) - n + 1, 0)


@SETTINGS
@given(st.lists(st.lists(WORDS, min_size=2, max_size=5), min_size=1, max_size=10))
def test_blank_restores_ngram(spark, word_lists):
    rows = [(" ".join(w), i + 1, ["00:1"]) for i, w in enumerate(word_lists)]
    ng = spark.createDataFrame(rows, "ngram string, freq bigint, salted_ids array<string>").dropDuplicates(["ngram"])
    for r in candidates.expand_candidates(ng).collect():
        parts = r["query_key"].split(",")
        assert parts[r["blank_pos"]] == "_"
        parts[r["blank_pos"]] = r["candidate"]
        assert " ".join(parts) == r["ngram"]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=10))
def test_fragments_restore_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for text, row in zip(texts, df.select(fragments(F.col("v")).alias("f")).collect()):
        body = re.sub(r"[.\r\n]+\Z", "", text)
        seps = re.findall(r"[.\r\n]+", body)
        frags = row["f"]
        if body == "":
            assert frags == []
            continue
        rebuilt = frags[0] + "".join(s + f for s, f in zip(seps, frags[1:]))
        assert rebuilt == body and len(frags) == len(seps) + 1


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a b", "b c", "A b", "c d e"]), st.integers(0, 3000000000)),
                min_size=1, max_size=30), st.integers(1, 4))
def test_totals_do_not_depend_on_partitioning(spark, rows, parts):
    recs = spark.createDataFrame([("s", i, 2, f"{g}\t2000\t{c}") for i, (g, c) in enumerate(rows)], NGRAM_RECORDS)
    one = sorted(map(tuple, counts.ngram_totals(recs.coalesce(1)).collect()))
    many = sorted(map(tuple, counts.ngram_totals(recs.repartition(parts)).collect()))
    assert one == many
    assert sum(r[2] for r in one) == sum(c for _, c in rows)
