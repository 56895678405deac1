"""Estimates stay within their error bounds of the exact answers."""

import math

import pytest

from phrasefill import queries
from phrasefill.sql import REFERENCE_SQL
from phrasefill.sql.statements import RECORDS_CTE, REQUESTS_CTE, _with
from tests.compare import duck_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_ngrams_within_5_percent(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    exact = dict(duck_rows(d, _with(RECORDS_CTE) + "SELECT n, count(DISTINCT ngram) FROM kept GROUP BY n"))
    got = {r["n"]: r["est_ngrams"] for r in queries.approx_distinct_ngrams(spark, d).collect()}
    assert set(got) == set(exact)
    for n, c in exact.items():
        assert abs(got[n] - c) <= 0.05 * c


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_query_keys_within_3_percent(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    exact = dict(duck_rows(d, _with(REQUESTS_CTE) + "SELECT day, count(DISTINCT query_key) FROM valid GROUP BY day"))
    got = {r["day"]: r["est_keys"] for r in queries.approx_distinct_query_keys(spark, d).collect()}
    assert set(got) == set(exact)
    for day, c in exact.items():
        assert abs(got[day] - c) <= 0.03 * c


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_ngrams_bounds(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    totals = {}
    for _, g, f in duck_rows(d, REFERENCE_SQL["ngram_count_ingestion"]):
        totals[g] = totals.get(g, 0) + f
    t = sum(totals.values())
    got = {r["ngram"]: (r["est_freq"], r["share"]) for r in queries.approx_heavy_ngrams(spark, d).collect()}
    assert {g for g, f in totals.items() if f >= 0.001 * t} <= set(got)
    for g, (est, share) in got.items():
        assert totals[g] >= 0.0005 * t
        assert abs(est - totals[g]) <= 0.0005 * t
        assert math.isclose(share, est / t)


@pytest.mark.parametrize("scale", SCALES)
def test_popular_query_keys_bounds(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    counts = dict(duck_rows(d, _with(REQUESTS_CTE) + "SELECT query_key, count(*) FROM valid GROUP BY query_key"))
    r_total = sum(counts.values())
    got = queries.approx_popular_query_keys(spark, d).orderBy("rank").collect()
    assert len(got) == min(20, len(counts))
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    ests = [r["est_requests"] for r in got]
    assert ests == sorted(ests, reverse=True)
    for r in got:
        assert abs(r["est_requests"] - counts[r["query_key"]]) <= 0.001 * r_total
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    must = {k for k, c in counts.items() if c > twentieth + 0.002 * r_total}
    assert must <= {r["query_key"] for r in got}
