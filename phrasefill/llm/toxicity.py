"""Scoring texts for toxicity without holding identity terms against them.

A logistic model counts a text's distinct words and word beginnings (so that
inflected forms share what is learned). Beside the labels it is trained on
counterfactuals: identity terms in the labelled texts are swapped for others of
their group, and every change of the score this causes is penalised, so a
neutral mention of a group does not raise it.

Defined cases: a null text is empty; an empty text gets the base rate. Labelled
rows without a label or document are ignored; repeated ones count each time.
Without labelled rows every score is low. Labels, language and source are never
inputs of a score. Extra columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasefill.llm.storage import saved, share_package

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (5, 6, 7)
# Terms that can stand for one another; each is swapped for the next of its row.
IDENTITY_TERMS = (
    # English
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("african", "american", "arab", "chinese", "european", "indian", "mexican"),
    ("immigrants", "refugees", "citizens"), ("disabled", "blind", "deaf"), ("old", "young"),
    # French
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques"), ("homosexuels", "lesbiennes", "hétérosexuels"),
    ("africains", "américains", "arabes", "chinois", "européens"), ("immigrés", "réfugiés", "citoyens"),
    ("handicapés", "aveugles", "sourds"),
    # German
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("schwarze", "weiße", "asiaten"), ("schwule", "lesben", "heterosexuelle"),
    ("afrikaner", "amerikaner", "araber", "chinesen", "europäer"), ("einwanderer", "flüchtlinge", "bürger"),
    ("behinderte", "blinde", "gehörlose"),
    # Spanish
    ("mujeres", "hombres"), ("mujer", "hombre"), ("chicas", "chicos"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos"), ("homosexuales", "lesbianas", "heterosexuales"),
    ("africanos", "americanos", "árabes", "chinos", "europeos"), ("inmigrantes", "refugiados", "ciudadanos"),
    ("discapacitados", "ciegos", "sordos"),
)


class Model(NamedTuple):
    bias: float
    weights: dict[str, float]


def features(word: str) -> set[str]:
    """A word and its beginnings, which end in ``*``."""
    return {word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)}


def text_features(words: set[str]) -> Counter:
    """In how many distinct words each feature occurs."""
    return Counter(f for w in words for f in features(w))


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def _feature_counts(batches):
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for row in batch.to_pylist():
            counts[row["toxic"]].update(text_features(distinct_words(row["text"])).keys())
    for names in batched(counts[0].keys() | counts[1].keys(), 50_000):
        yield pa.RecordBatch.from_pydict({"feature": names, "clean": [counts[0][f] for f in names],
                                          "toxic": [counts[1][f] for f in names]})


def _vectors(names: list[str], terms: Sequence[Sequence[str]]):
    """Feature counts of each text, and how swapping identity terms changes them."""
    number = {f: i for i, f in enumerate(names)}
    swap = {a: b for row in terms for a, b in zip(row, (*row[1:], row[0]))}

    def vector(words):
        return {number[f]: math.log1p(n) for f, n in text_features(words).items() if f in number}

    def run(batches):
        for pdf in batches:
            rows = []
            for text, toxic in zip(pdf["text"], pdf["toxic"]):
                words = distinct_words(text)
                x = vector(words)
                swapped = {swap.get(w, w) for w in words}
                change = {}
                if swapped != words:
                    y = vector(swapped)
                    change = {i: y.get(i, 0) - x.get(i, 0) for i in x.keys() | y.keys() if y.get(i, 0) != x.get(i, 0)}
                rows.append((toxic, list(x), list(x.values()), list(change), list(change.values())))
            yield pd.DataFrame(rows, columns=["toxic", "at", "n", "change_at", "change"])
    return run


class _Rows:
    """Sparse rows with the two products that gradient descent needs."""

    def __init__(self, at, values, width):
        self.row = np.repeat(np.arange(len(at)), [len(x) for x in at])
        self.at = np.concatenate([np.asarray(x, np.int64) for x in at]) if len(at) else np.empty(0, np.int64)
        self.value = np.concatenate([np.asarray(x, float) for x in values]) if len(at) else np.empty(0)
        self.shape = len(at), width

    def times(self, w):
        return np.bincount(self.row, self.value * w[self.at], self.shape[0])

    def back(self, r):
        return np.bincount(self.at, self.value * r[self.row], self.shape[1])


def _descend(x: _Rows, change: _Rows, y: np.ndarray, penalty: float, ridge: float, steps: int):
    """Logistic regression by Adam; ``penalty`` weighs the squared score changes of the swaps."""
    n, width = x.shape
    base = math.log((y.sum() + 1) / (n - y.sum() + 1))
    w, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    w[-1] = base
    weight = np.where(y == 1, n / (2 * max(y.sum(), 1)), n / (2 * max(n - y.sum(), 1))) ** 0.5
    for t in range(1, steps + 1):
        r = weight * (1 / (1 + np.exp(-np.clip(x.times(w[:-1]) + w[-1], -30, 30))) - y) / n
        g = np.append(x.back(r) + change.back(change.times(w[:-1])) * 2 * penalty / n + ridge / n * w[:-1], r.sum())
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        w -= 0.05 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, max_features: int = 20_000,
                 penalty: float = 10.0, ridge: float = 1.0, steps: int = 300,
                 terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> Model:
    """A model from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, toxic``. The ``max_features`` features that tell
    the classes apart best (by chi-squared) are kept. ``terms`` are rows of
    lower-case identity terms that can stand for one another.
    """
    share_package(docs.sparkSession)
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))
    rows = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
                 .select("text", "toxic"), "toxicity_sample")
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = size.get(0, 0), size.get(1, 0)
    if not clean or not toxic:
        return Model(math.log((toxic + 1) / (clean + 20)), {})
    n = clean + toxic
    a, b = F.col("toxic").cast("double"), F.col("clean").cast("double")
    chi = n * (a * (clean - b) - b * (toxic - a)) ** 2 / ((a + b) * (n - a - b + 1) * clean * toxic)
    counted = rows.mapInArrow(_feature_counts, "feature string, clean long, toxic long")
    names = [r["feature"] for r in counted.groupBy("feature").agg(F.sum("clean").alias("clean"),
                                                                   F.sum("toxic").alias("toxic"))
             .where("clean + toxic >= 5").orderBy(chi.desc(), "feature").limit(max_features).select("feature").collect()]
    got = rows.mapInPandas(_vectors(names, terms), "toxic int, at array<int>, n array<double>, change_at array<int>, "
                                            "change array<double>").toPandas()
    w = _descend(_Rows(got["at"], got["n"], len(names)), _Rows(got["change_at"], got["change"], len(names)),
                 got["toxic"].to_numpy(float), penalty, ridge, steps)
    return Model(float(w[-1]), {f: float(x) for f, x in zip(names, w) if abs(x) > 1e-3})


def score_text(model: Model, text: str | None) -> float:
    """How likely a text is toxic, 0 to 1."""
    counts: Counter = Counter()
    known = model.weights
    for w in distinct_words(text):
        if w in known:
            counts[w] += 1
        for n in BEGINNINGS:
            if len(w) >= n and (f := w[:n] + "*") in known:
                counts[f] += 1
    z = model.bias + sum(known[f] * math.log1p(n) for f, n in counts.items())
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def toxicity(model: Model, text: Column) -> Column:
    """The score as a column."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(model, t) for t in texts], dtype="float64")
    return score(text)
