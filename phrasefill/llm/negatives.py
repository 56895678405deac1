"""Mining hard negatives with lists that clusters of anchors share.

Anchors are clustered by angle. For a cluster with centre c and radius r, no
member a can have a larger inner product with a row x than
``|a| |x| cos(max(0, angle(c, x) - r))``. So each cluster sorts the rows once
by the part of this bound that is the same for all members, and every member
walks down the list until the bound falls below what it still needs: its list
is then complete, and certified so. The first walk finds each anchor's
positives, the second the negatives of each positive.

Spark sorts the lists. A list is dealt over ``stripes`` tasks that are walked
apart and merged by anchor, and a large cluster into teams of ``TEAM`` anchors,
so no task grows with a cluster, a label or the table: it streams through its
rows and keeps the best few per anchor. Centres come from a sample of at most
``SAMPLE`` anchors; results do not depend on them.

Components are rounded down to multiples of 1/256, so scores are exact integers.

Defined cases: rows with a null id, label or vector, with a null or non-finite
component, or so long that scores would not fit 64 bits take no part. A shorter
vector counts as filled up with zeros. Rows that repeat an id count once, the
one with the smallest label, then vector. Extra columns are ignored. Without
rows or anchors the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasefill.llm.storage import saved, share_package

CLUSTERS, TEAM, SAMPLE = 8, 8192, 4096
PAIRS = 1 << 22  # scores held at a time
LONGEST = 3.0e9  # two vectors of this length have an inner product below 2 ** 63
EXACT = 1 << 53  # below this, floating-point sums of integers are exact
SLACK = 1e-6  # for rounding in angles
WISH = "struct<positive_id:long,low:long,high:long>"


def quantised(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows of whole numbers ``floor(256 * x)``, filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    found = np.zeros((len(vectors), dims))
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found[row, place] = np.floor(256 * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    return found


def _angles(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.arccos(np.clip(rows @ centres.T / np.where(norms > 0, norms, 1), -1, 1))


def fit_centres(sample: np.ndarray, clusters: int, steps: int = 10) -> np.ndarray:
    """Unit vectors in the middle of the sample's clusters (spherical k-means)."""
    unit = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1)
    centres = unit[:clusters]
    for _ in range(steps if len(unit) else 0):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.stack([unit[nearest == c].sum(axis=0) for c in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


class Walk:
    """The best rows for the wishes of one team, as far as its list has been read.

    A wish asks for the ``keep`` best rows with a score from ``low`` to
    ``high`` whose label equals the anchor's, or differs from it.
    """

    def __init__(self, anchors: pa.RecordBatch, dims: int, same_label: bool, keep: int):
        wishes = anchors.column("wishes")
        self.same_label, self.keep = same_label, keep
        self.rows = quantised(anchors.column("vector"), dims)
        self.norms = np.linalg.norm(self.rows, axis=1)
        self.ids, self.labels = (anchors.column(c).to_numpy() for c in ("vec_id", "label"))
        self.anchor = np.repeat(np.arange(len(anchors)), np.diff(wishes.offsets.to_numpy()))
        self.positive, self.low, self.high = (
            wishes.flatten().field(c).to_numpy() for c in ("positive_id", "low", "high"))
        self.need = self.low.copy()  # the least score that still counts
        self.open = np.arange(len(self.anchor))
        self.found = np.empty((0, 3), np.int64)  # wish, score, id

    def read(self, bounds: np.ndarray, vectors: pa.Array, ids: np.ndarray, labels: np.ndarray) -> None:
        rows = quantised(vectors, self.rows.shape[1])
        step = max(64, PAIRS // max(1, len(self.anchor)))
        for i in range(0, len(ids), step):
            reach = self.norms[self.anchor[self.open]] * bounds[i] * (1 + SLACK)
            self.open = self.open[reach >= self.need[self.open]]
            if not len(self.open):
                return
            self._compare(rows[i:i + step], ids[i:i + step], labels[i:i + step])

    def _compare(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        members, place = np.unique(self.anchor[self.open], return_inverse=True)
        anchors = self.rows[members]
        if self.norms.max() * np.linalg.norm(rows, axis=1).max() >= EXACT:
            anchors, rows = anchors.astype(np.int64), rows.astype(np.int64)
        scores = anchors @ rows.T
        fits = ((self.labels[members, None] == labels) == self.same_label) & (self.ids[members, None] != ids)
        scores, need, high = scores[place], self.need[self.open, None], self.high[self.open, None]
        wish, row = np.nonzero(fits[place] & (scores >= need) & (scores <= high))
        new = np.stack([self.open[wish], scores[wish, row].astype(np.int64), ids[row]], axis=1)
        found = np.concatenate([self.found, new])
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        first = np.searchsorted(found[:, 0], found[:, 0])
        rank = np.arange(len(found)) - first
        self.found = found[rank < self.keep]
        last = found[rank == self.keep - 1]
        self.need[last[:, 0]] = last[:, 1]

    def result(self) -> pa.RecordBatch:
        wish, score, row = self.found.T
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (self.ids[self.anchor[wish]], self.positive[wish], score, row)],
            names=["anchor_id", "positive_id", "score", "found_id"])


def _best(found: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best rows of each wish over all stripes, with their rank."""
    wish = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(wish)).where(F.col("rank") <= keep)


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    squares = F.transform("embedding", lambda x: F.pow(F.floor(x.cast("double") * 256).cast("double"), F.lit(2.0)))
    length = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda n, x: n + x))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .where(length < LONGEST).groupBy("vec_id")
            .agg(F.min(F.struct("label", F.col("embedding").alias("vector"))).alias("row"))
            .select("vec_id", F.col("row.label").cast("long").alias("label"), "row.vector"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: str = "0.3", high: str = "0.9", stripes: int = 32) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, label, embedding``; anchors are those for which
    ``is_anchor`` holds. An anchor's positives are the ``positives`` other rows
    of its label with the highest inner product. For each, the ``negatives``
    best rows of other labels follow whose score is at least ``low`` and at most
    ``high`` times the positive's. Ties go to the smaller id.
    """
    share_package(rows.sparkSession)
    rows = saved(usable(rows), "vectors")
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    anchors = rows.where(is_anchor)
    sample = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    sampled = [quantised(c, dims) for c in sample.column(0).chunks]
    centres = fit_centres(np.concatenate([np.empty((0, dims)), *sampled]), CLUSTERS)

    def join_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(quantised(batch.column("vector"), dims), centres)
            yield batch.append_column("cluster", pa.array(angles.argmin(axis=1))).append_column(
                "angle", pa.array(angles.min(axis=1)))

    members = saved(anchors.mapInArrow(join_clusters, "vec_id long, label long, vector " + _type(rows)
                                       + ", cluster long, angle double"), "anchors")
    parts = F.ceil(F.count("*") / TEAM).alias("parts")
    clusters = members.groupBy("cluster").agg(F.max("angle").alias("radius"), parts).withColumn(
        "first", F.sum("parts").over(Window.orderBy("cluster")) - F.col("parts"))
    # One row for each of at most CLUSTERS clusters.
    teams = [(c["cluster"], c["radius"] + SLACK)
             for c in clusters.orderBy("cluster").collect() for _ in range(c["parts"])]
    members = members.join(clusters, "cluster").select(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).alias("team"), "vec_id", "label", "vector")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every row once per team, with its bound for vectors of length 1."""
        for batch in batches:
            numbers = quantised(batch.column("vector"), dims)
            angles, norms = _angles(numbers, centres), np.linalg.norm(numbers, axis=1)
            for team, (cluster, radius) in enumerate(teams):
                bound = norms * np.cos(np.maximum(0, angles[:, cluster] - radius))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), team)), pa.array(bound), *batch.columns],
                    names=["team", "bound", *batch.schema.names])

    columns = "team long, bound double, vec_id long, label long, vector " + _type(rows)
    lists = rows.mapInArrow(listed, columns).select(
        "*", F.lit(None).cast(f"array<{WISH}>").alias("wishes"),
        F.pmod(F.xxhash64("vec_id"), F.lit(stripes)).cast("int").alias("stripe"))

    def walked(wishes: DataFrame, same_label: bool, keep: int) -> DataFrame:
        """The best rows for each wish in each stripe; the members of a team come before its list."""
        asking = wishes.select("team", F.lit(float("inf")).alias("bound"), "vec_id", "label", "vector", "wishes",
                               F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            walk, at, asked = None, None, []
            for batch in batches:
                keys = np.stack([batch.column(c).to_numpy() for c in ("team", "stripe")], axis=1)
                asks = batch.column("wishes").is_valid().to_numpy(zero_copy_only=False)
                change = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1) | (asks[1:] != asks[:-1])) + 1
                for a, b in zip([0, *change], [*change, len(batch)]):
                    part = batch.slice(a, b - a)
                    if tuple(keys[a]) != at:
                        if walk:
                            yield walk.result()
                        walk, at, asked = None, tuple(keys[a]), []
                    if asks[a]:
                        asked.append(part)
                        continue
                    if asked:
                        whole = pa.Table.from_batches(asked).combine_chunks().to_batches()[0]
                        walk, asked = Walk(whole, dims, same_label, keep), []
                    if walk:
                        walk.read(part.column("bound").to_numpy(), part.column("vector"),
                                  part.column("vec_id").to_numpy(), part.column("label").to_numpy())
            if walk:
                yield walk.result()

        return _best(lists.unionByName(asking).repartition("team", "stripe")
                     .sortWithinPartitions("team", "stripe", F.desc("bound"))
                     .mapInArrow(run, "anchor_id long, positive_id long, score long, found_id long"), keep)

    whole_range = F.array(F.struct(F.lit(-1), F.lit(-(1 << 63)), F.lit((1 << 63) - 1))).cast(f"array<{WISH}>")
    pairs = saved(walked(members.withColumn("wishes", whole_range), True, positives), "positives")
    least = F.ceil(F.col("score") * F.lit(Decimal(low))).cast("long")
    most = F.floor(F.col("score") * F.lit(Decimal(high))).cast("long")
    wishes = pairs.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("found_id", least, most)).cast(f"array<{WISH}>").alias("wishes"))
    found = walked(members.join(wishes, "vec_id"), False, negatives)
    scores = pairs.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _type(rows: DataFrame) -> str:
    return rows.schema["vector"].dataType.simpleString()
