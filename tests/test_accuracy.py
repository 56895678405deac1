"""How often a store offers the hidden words of a text, and the filter before its join."""

from phrasefill.operators import accuracy
from phrasefill.operators.ngrams import explode_ngrams
from phrasefill.operators.prefilter import maybe_among


def test_filter_keeps_every_known_key_and_few_others(spark):
    rows = spark.range(40_000).selectExpr("id", "concat('key ', id) AS key")
    kept = {r["id"] for r in maybe_among(rows, "key", rows.where("id % 20 = 0")).select("id").collect()}
    assert kept >= set(range(0, 40_000, 20))
    assert len(kept) < 2_400
    assert maybe_among(rows, "key", rows.limit(0)).isEmpty()


def test_blanks_of_a_text(spark):
    """Sentences and store made up for the test."""
    text = spark.createDataFrame([(1, "a b a b".split()), (2, "c a".split()), (3, ["a"])],
                                 "sentence_id long, tokens array<string>")
    top = spark.createDataFrame([("_,b", 1, "x"), ("_,b", 2, "a"), ("a,_", 1, "b"), ("a,_,a", 1, "B")],
                                "query_key string, rank int, candidate string")
    found = {tuple(r) for r in accuracy.blank_accuracy(text, top).collect()}
    assert found == {(2, 0, 4, 2, 0, 2), (2, 1, 4, 2, 2, 2), (3, 0, 2, 0, 0, 0), (3, 1, 2, 1, 0, 0), (3, 2, 2, 0, 0, 0),
                     *((4, i, 1, 0, 0, 0) for i in range(4))}


def test_words_a_store_does_not_offer_are_counted_together(spark):
    """Sentences and store made up for the test."""
    text = spark.createDataFrame([(i, ["the", f"w{i}"]) for i in range(200)], "sentence_id long, tokens array<string>")
    top = spark.createDataFrame([("the,_", 1, "w7"), ("the,_", 2, "w8")], "query_key string, rank int, candidate string")
    blanks = accuracy.answered_blanks(explode_ngrams(text), top).collect()
    assert len(blanks) < 10
    assert sum(r["blanks"] for r in blanks) == 200
    assert {(r["candidate"], r["blanks"]) for r in blanks} >= {("w7", 1), ("w8", 1)}
