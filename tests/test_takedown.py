"""Taking sentences out of a growing store."""

import pytest

from phrasefill.operators import candidates
from phrasefill.plans import takedown
from phrasefill.plans.candidates import joined_postings
from tests.test_growing_store import SENTENCES, TOTALS, cells

ROWS = list(enumerate(SENTENCES))


@pytest.fixture
def totals(spark):
    return spark.createDataFrame(TOTALS, "ngram string, freq long")


def table(spark, rows):
    return spark.createDataFrame(rows, "sentence_id long, sentence string")


def one_build(spark, totals, rows):
    postings = joined_postings(table(spark, rows), totals)
    return cells(candidates.candidate_cells(candidates.joined_ngrams(postings), counted=postings))


def test_hosts(spark):
    """Addresses made up for the test."""
    urls = ["http://B.example/x", "https://b.example", "http://a.example/://c/", "x://a.example", "b.example", None, None]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in pages.select(takedown.page_host("url")).collect()] == [
        "b.example", "b.example", "a.example", "a.example", None, None, None]
    assert takedown.largest_host(pages) == "a.example"
    assert takedown.largest_host(pages.where("url IS NULL")) is None
