"""Hard negatives against a search over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from phrasefill.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, team int, bound string"


def search(rows, anchors, positives=5, keep=10):
    """The same result from the full matrix of scores; ``rows`` are usable and distinct."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    dims = max(len(r[2]) for r in rows)
    whole = lambda x: int(np.floor(256 * np.float64(np.float32(x))))
    numbers = np.array([[*map(whole, r[2]), *[0] * (dims - len(r[2]))] for r in rows], object)
    found = set()
    for a in np.flatnonzero([i in anchors for i in ids]):
        score = numbers @ numbers[a]
        order = sorted(range(len(ids)), key=lambda j: (-score[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:positives]:
            fit = [j for j in order if labels[j] != labels[a] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            found |= {(ids[a], ids[p], k + 1, ids[j], score[p], score[j]) for k, j in enumerate(fit[:keep])}
    return found


def mined(spark, rows):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = [tuple(r) for r in negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, stripes=3).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def rows():
    """Invented vectors in a few tight bundles, some of them equal, of different lengths."""
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), (middles[i % 6] + 0.2 * rng.normal(size=8)).tolist()) for i in range(400)]
    rows += [(400 + i, 1, rows[7][2]) for i in range(30)] + [(430, 2, [0.0] * 8), (440, 2, [1.0]), (441, 0, [])]
    # Too long for exact sums in floating point.
    return rows + [(450, 1, [9e4] * 8), (451, 1, [5e4] * 8), (452, 0, [3e4] * 8)]


def test_hard_negatives(spark, rows, monkeypatch):
    monkeypatch.setattr(negatives, "TEAM", 5)
    monkeypatch.setattr(negatives, "PAIRS", 1000)
    assert mined(spark, rows) == search(rows, set(range(0, 1000, 10)))


def test_rows_that_take_no_part(spark, rows):
    odd = [(None, 1, [1.0]), (1000, None, [1.0]), (1010, 1, None), (1020, 1, [1.0, None]), (1030, 1, [float("nan")]),
           (1040, 1, [float("inf")]), (1050, 1, [3e38]), (10, 9, [7.0]), rows[20]]
    assert mined(spark, rows[:100] + odd) == mined(spark, rows[:100])
    assert mined(spark, []) == mined(spark, [(5, 1, [1.0])]) == mined(spark, odd[:3]) == set()


def test_walks_end_early():
    """Members stop reading once the bound is below what they still need."""
    import pyarrow as pa

    wishes = pa.array([[{"positive_id": -1, "low": -(1 << 63), "high": (1 << 63) - 1}]])
    anchor = pa.RecordBatch.from_arrays([pa.array([0]), pa.array([1]), pa.array([[1.0, 0.0]]), wishes],
                                        names=["vec_id", "label", "vector", "wishes"])
    walk = negatives.Walk(anchor, 2, True, 1)
    rows = pa.array([[1.0, 0.0]] * 64 + [[0.1, 0.0]] * 64)
    bounds = np.repeat([256.0, 25.0], 64)
    negatives.PAIRS, before = 64, negatives.PAIRS
    walk.read(bounds, rows, np.arange(1, 129), np.ones(128))
    negatives.PAIRS = before
    assert not len(walk.open) and walk.found.tolist() == [[0, 256 * 256, 1]]
