"""Greedy sentence cover against a plain sequential replay, and the pick model."""

import pytest

from phrasefill import queries
from phrasefill.operators import coverage, ranking


def brute_force_cover(pairs):
    sets = {}
    for key, sid in pairs:
        sets.setdefault(sid, set()).add(key)
    universe = set().union(*sets.values()) if sets else set()
    covered, steps = set(), []
    while covered != universe:
        best = max(sets, key=lambda s: (len(sets[s] - covered), -s))
        gain = len(sets[best] - covered)
        covered |= sets[best]
        steps.append((len(steps) + 1, best, gain, len(covered)))
    return steps


# (query_key, sentence_id) pairs with ties and overlaps.
PAIRS = [("a", 5), ("b", 5), ("c", 5), ("a", 1), ("b", 1), ("d", 1), ("e", 2), ("f", 2),
         ("g", 3), ("e", 3), ("h", 4), ("i", 6), ("h", 6), ("j", 7), ("k", 8), ("c", 9)]


def test_greedy_cover_matches_sequential(spark, tmp_path):
    df = spark.createDataFrame(PAIRS, "query_key string, sentence_id bigint")
    got = [tuple(r) for r in coverage.greedy_cover(df, str(tmp_path)).orderBy("step").collect()]
    assert got == brute_force_cover(PAIRS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_greedy_cover_on_store(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    pairs = [(r["query_key"], r["sentence_id"]) for r in coverage.coverage_pairs(
        queries._parsed_cells(spark, d), queries._sentences(spark, d)).collect()]
    got = [tuple(r) for r in queries.greedy_sentence_cover(spark, d).orderBy("step").collect()]
    assert got == brute_force_cover(pairs)
    gains = [g for _, _, g, _ in got]
    assert gains == sorted(gains, reverse=True)


def test_pick_model_beats_frequency_on_held_out_days(spark, data_root):
    d = f"{data_root}/sf0.01"
    valid = queries._valid(spark, d)
    cells = queries._parsed_cells(spark, d)
    train, test = ranking.split_by_day(valid)
    assert train.count() > 0 and test.count() > 0
    scores = ranking.evaluate(cells, train, test).collect()
    assert len(scores) == len(ranking.ALPHAS)
    later = ranking.held_out_gain(cells, valid).first()
    assert later["n_test"] > 0 and later["model_top1"] > later["freq_top1"]
    ranked = queries.picked_word_model(spark, d)
    assert ranked.where("model_rank = 1").count() == cells.select("query_key").distinct().count()


def test_pruned_example_lists_keep_every_candidate(spark):
    import datetime as dt

    from phrasefill.operators import store
    from phrasefill.sources.tables import STORE_CELLS

    t = dt.datetime(2026, 1, 1)
    cells = spark.createDataFrame([("01:a,_", "a", "x", "5,10:1,11:2,12:3", t),
                                   ("02:b,_", "a", "y", "7,10:1,13:4", t),
                                   ("03:c,_", "a", "z", "2,13:4", t),
                                   ("04:d,_", "a", "w", "9,14:5", t)], STORE_CELLS)
    parsed = store.parse_cells(store.latest_cells(cells))
    sentences = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "sentence_id bigint")
    keep = coverage.select_covering_sentences(coverage.coverage_pairs(parsed, sentences))
    assert sorted(map(tuple, keep.collect())) == [(1, 2), (4, 2)]
    pruned = {r["qualifier"]: (r["freq"], r["value"], r["n_ids"])
              for r in coverage.prune_example_lists(parsed, keep).collect()}
    assert pruned == {"x": (5, "5,10:1", 1), "y": (7, "7,10:1,13:4", 2), "z": (2, "2,13:4", 1),
                      "w": (9, "9", 0)}
    only_top = coverage.select_covering_sentences(coverage.coverage_pairs(parsed, sentences), top=1)
    assert [tuple(r) for r in only_top.collect()] == [(1, 2)]


def test_cover_of_no_pairs_is_empty(spark, tmp_path):
    df = spark.createDataFrame([], "query_key string, sentence_id bigint")
    assert coverage.greedy_cover(df, str(tmp_path)).collect() == []
