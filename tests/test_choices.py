"""Smoothed, varied and corrected candidates against plain Python versions."""

import re
from collections import defaultdict

import pytest

from phrasefill import queries
from phrasefill.functions import WORD_PATTERN
from phrasefill.operators import contexts, sketches, smoothing, spelling, variety


def shorter(key):
    words = list(key)
    blank = words.index("_")
    words.pop(0 if blank >= len(words) - 1 - blank else -1)
    return tuple(words)


def smoothed(totals):
    """Probability of each (key, word) straight from the definition, and a function for any pair."""
    counted = defaultdict(dict)
    for ngram, freq in totals.items():
        words = ngram.split(" ")
        for i, w in enumerate(words):
            counted[(*words[:i], "_", *words[i + 1:])][w] = freq
    held = defaultdict(lambda: defaultdict(int))
    for key, words in counted.items():
        for w in words:
            held[shorter(key)][w] += 1

    def share(table, key, word):
        row = table[key]
        return (max(row.get(word, 0) - 0.75, 0) + 0.75 * len(row) * lower(shorter(key), word)) / sum(row.values())

    def lower(key, word):
        if key == ("_",):
            return held[key][word] / sum(held[key].values()) if held.get(key) and sum(held[key].values()) else 0.0
        return share(held, key, word) if held.get(key) else lower(shorter(key), word)

    return counted, lambda key, word: share(counted, key, word)


def check_smoothing(got, totals):
    counted, probability = smoothed(totals)
    assert {(r["query_key"], r["candidate"]): r["freq"] for r in got} == {
        (",".join(k), w): f for k, row in counted.items() for w, f in row.items()}
    for r in got:
        assert r["probability"] == pytest.approx(probability(tuple(r["query_key"].split(",")), r["candidate"]))
    return probability, counted


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_smoothed_candidates(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    usable = smoothing.plain_ngrams(queries.filter_alpha_ngrams(spark, folder))
    totals = {r["ngram"]: r["freq"] for r in usable.collect()}
    check_smoothing(queries.smoothed_candidates(spark, folder).collect(), totals)


def test_probabilities_of_a_phrase_add_up_to_one(spark, tmp_path):
    """Invented totals: a 4-gram without its 3-grams, single words in many phrases, unusable n-grams."""
    totals = {"a b": 3, "b a": 1, "c a": 9, "a c": 2, "a b c": 2, "b b c": 1, "a b c a": 5, "c c a b a": 1}
    odd = [("a  b", 4), ("a _", 4), ("a", 4), ("b b", 0), ("a b c a b c", 4), (" a b", 1)]
    table = spark.createDataFrame([*totals.items(), *odd], "ngram string, freq long")
    got = smoothing.smoothed_candidates(smoothing.plain_ngrams(table), f"{tmp_path}/a").collect()
    probability, counted = check_smoothing(got, totals)
    for key in counted:
        assert sum(probability(key, w) for w in "abc") == pytest.approx(1)
    alone = smoothing.smoothed_candidates(table.where("ngram = 'a b c'"), f"{tmp_path}/b")
    check_smoothing(alone.collect(), {"a b c": 2})


def chosen(examples, m=3):
    """Sequential choice from ``{sentence_id: (words, score)}``."""
    order, picked = [], []
    while len(order) < min(m, len(examples)):
        def worth(i):
            words, score = examples[i]
            overlap = max([len(words & w) / len(words | w) if words | w else 1.0 for w in picked], default=0.0)
            return -float(score) * (1 - overlap), overlap, i
        best = min(set(examples) - set(order), key=worth)
        order.append(best)
        picked.append(examples[best][0])
    return order


def test_varied_examples(spark, tmp_path):
    """Invented sentences: copies, reordered copies, equal and missing scores, no words at all."""
    texts = ["the red fox ran", "the red fox ran", "ran fox red the", "the red fox sat", "a blue bird",
             "a blue bird sang", "...", "!?", "the fox", "one more text"]
    scores = [9, 9, 8, 7, 5, 5, 3, None, None, 10 ** 18 * 5]
    sentences = spark.createDataFrame(list(zip(range(10), texts, scores)),
                                      "sentence_id long, sentence string, score_e12 long")
    cells = [("k", 1, [0, 1, 2, 3, 4, 5, 5]), ("k", 2, [6, 7]), ("k", 3, [8, 99, 7]), ("l", 1, list(range(10))),
             ("l", 2, [77])]
    top = spark.createDataFrame([(k, r, f"{k}{r}", ids) for k, r, ids in cells],
                                "query_key string, rank int, candidate string, example_ids array<long>")
    known = {i: (set(re.findall(WORD_PATTERN, t)), min(s or 0, 10 ** 18))
             for i, (t, s) in enumerate(zip(texts, scores))}
    want = {(k, r, i + 1, f"{k}{r}", s, texts[s]) for k, r, ids in cells
            for i, s in enumerate(chosen({s: known[s] for s in ids if s in known}))}
    assert {tuple(r) for r in variety.varied_examples(top, sentences, str(tmp_path / "a")).collect()} == want


def test_close_keys(spark):
    """Invented keys: each kind of error, two errors, other places and lengths, characters above U+FFFF."""
    missed = ["the,_,of", "teh,_", "_,café", "a,_", "😀x,_", "The,_,of", "_,aa"]
    stored = ["the,_,off", "the,_", "teh,_,x", "_,cafe", "b,_", "_,a", "😀,_", "he,_,of", "tha,_,if", "_,_", "ab,_",
              "_,aaa"]
    table = lambda keys: spark.createDataFrame([(k,) for k in keys], "query_key string")
    got = {tuple(r) for r in spelling.close_keys(table(missed), table(stored)).collect()}
    assert got == {("the,_,of", "the,_,off"), ("the,_,of", "he,_,of"), ("_,café", "_,cafe"), ("a,_", "b,_"),
                   ("a,_", "ab,_"),
                   ("The,_,of", "he,_,of"), ("a,_", "😀,_"), ("😀x,_", "😀,_"), ("_,aa", "_,a"), ("_,aa", "_,aaa")}


def test_frequent_items_with_few_counters(spark):
    """Invented weights: two heavy items among many light ones, in several tasks."""
    weights = {f"w{i}": 1 + i % 7 for i in range(5000)} | {"heavy": 4000, "large": 900}
    rows = [(w, 1) for w, n in weights.items() for _ in range(n)]
    table = spark.createDataFrame(rows, "item string, weight long").repartition(4)
    found = sketches.frequent_items(table, counters=100).groupBy("item").sum("weight").collect()
    total = sum(weights.values())
    sums = {r[0]: r[1] for r in found}
    assert sums.pop(None) == total
    assert all(0 < n <= weights[w] for w, n in sums.items())
    assert all(weights[w] - sums.get(w, 0) <= total / 100 for w in weights)


def test_context_index_rows_stay_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(contexts, "BLOCK", 16)
    tokens = spark.createDataFrame([(i, ["the", "end"]) for i in range(100)], "sentence_id long, tokens array<string>")
    tokens.write.parquet(f"{tmp_path}/tokens")
    blocks = contexts.sentence_blocks(spark.read.parquet(f"{tmp_path}/tokens")).where("ngram = 'the end'").collect()
    assert max(len(r["places"]) for r in blocks) <= 16 and sum(len(r["places"]) for r in blocks) == 100
    pairs = spark.createDataFrame([("the __", "end"), ("the __", "end"), ("the __", "!"), ("the", "end")],
                                  "phrase string, context string")
    assert [tuple(r) for r in contexts.valid_pairs(pairs).collect()] == [("the __", "end", "the,_", "end")]
