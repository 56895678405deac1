"""Near-duplicates by 64-bit similarity fingerprints.

Each bit of a fingerprint says whether more than half of the hashes of a text's
word shingles have it. Documents are linked when their fingerprints differ in
at most ``radius`` bits, directly or through others.

The search cuts a fingerprint into ``radius + 2`` blocks. Two fingerprints
within the radius agree on at least two whole blocks, so only those that share
a pair of blocks are compared. Comparison is bit-sliced: bit i of all rows of a
task lies in one vector, differences of 64 pairs at a time go into carry-save
counters, and words whose pairs have all passed the radius are dropped early.
Equal fingerprints are compared once. A large bucket is dealt out as pairs of
parts, so that no task holds all of it, and each task returns only links
that join something new.

Defined cases: a null text is empty and has fingerprint zero, which links like
any other. A text with fewer words than a shingle is one shingle. A null id is
never a component's id while another is there. Rows that repeat an id are each
returned. Extra columns are ignored.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasefill.llm.components import connected_components
from phrasefill.llm.rows import text_hash, without_rows
from phrasefill.llm.storage import saved, share_package

SEED = 42


def fingerprint_of(text: str | None, shingle_words: int = 4) -> int:
    """The fingerprint as a signed 64-bit number. Only A-Z are lower-cased, and
    only ASCII white space parts words, as ``bytes`` methods do."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 14):
        part = hashes[start:start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")
    return run(text)


def block_masks(radius: int) -> list[int]:
    """A mask, as a signed number, for every pair of the ``radius + 2`` blocks."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def _pack(bits: np.ndarray) -> np.ndarray:
    """Booleans as 64-bit words, with one spare word at the end."""
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(np.uint64)


def _ahead(plane: np.ndarray, words: np.ndarray, shift: int) -> np.ndarray:
    """The given words of ``plane`` moved so that row i holds the bit of row i + shift."""
    at, bits = words + (shift >> 6), np.uint64(shift & 63)
    last = len(plane) - 1
    low = plane[np.minimum(at, last)] >> bits
    return low | (plane[np.minimum(at + 1, last)] << (np.uint64(64) - bits)) if bits else low


def _past(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Which counts are greater than ``radius``."""
    greater, equal = over.copy(), ~over
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            greater |= equal & counters[k]
            equal = equal & ~counters[k]
    return greater


def _within(planes: np.ndarray, shift: int, pairs: np.ndarray, radius: int) -> np.ndarray:
    """Rows i, among the bits set in ``pairs``, that differ from row i + shift in at most ``radius`` bits."""
    words = np.flatnonzero(pairs)
    open_pairs = pairs[words]
    counters = [np.zeros(len(words), np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(len(words), np.uint64)
    for i, plane in enumerate(planes):
        carry = plane[words] ^ _ahead(plane, words, shift)
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over |= carry
        if i % 8 == 7:
            open_pairs = open_pairs & ~_past(counters, over, radius)
            alive = open_pairs != 0
            if not alive.all():
                words, open_pairs, over = words[alive], open_pairs[alive], over[alive]
                counters = [c[alive] for c in counters]
            if not len(words):
                return words
    rows = np.flatnonzero(np.unpackbits(open_pairs.view(np.uint8), bitorder="little"))
    return words[rows >> 6] * 64 + (rows & 63)


def links_in_groups(groups: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``radius`` between rows of the same group, which stand together.

    Row i is compared with row i + 1, then i + 2, and so on, for all rows at
    once. Links between rows that earlier ones connect are left out.
    """
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if len(groups) else np.empty(0, int)
    sizes = np.diff(np.append(starts, len(groups)))
    size = np.repeat(sizes, sizes)
    left = np.repeat(starts, sizes) + size - np.arange(len(groups))  # rows from here to the group's end
    values, left, size = (x[size > 1] for x in (values, left, size))
    root = np.arange(len(values))
    found: list[np.ndarray] = []
    rows, shift, planes = root.copy(), 1, None
    while len(rows):
        if planes is None:
            own = values[rows].view(np.uint64)
            planes = np.stack([_pack((own >> np.uint64(b) & np.uint64(1)).astype(bool)) for b in range(64)])
        i = _within(planes, shift, _pack(left[rows] > shift), radius)
        a, b = rows[i], rows[i + shift]
        new = root[a] != root[b]
        if new.any():
            a, b, kept = a[new], b[new], []
            for x, y in zip(a.tolist(), b.tolist()):
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                if x != y:
                    root[max(x, y)] = min(x, y)
                    kept.append(True)
                else:
                    kept.append(False)
            found.append(np.stack([a[kept], b[kept]]))
            while (root != (up := root[root])).any():
                root = up
        shift += 1
        still = size[rows] > shift
        if still.sum() <= len(rows) // 2:
            rows, planes = rows[still], None
    a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    return values[a], values[b]


def _linker(radius: int):
    def run(batches):
        waiting = None
        for pdf in batches:
            pdf = pdf if waiting is None else pd.concat([waiting, pdf])
            keys = pdf[["mask", "bucket", "low", "high"]].to_numpy()
            change = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            cut = change[-1] if len(change) else 0  # the last group may go on
            waiting = pdf.iloc[cut:]
            if cut:
                group = np.searchsorted(change, np.arange(cut), "right")
                yield pd.DataFrame(dict(zip("ab", links_in_groups(group, pdf["value"].to_numpy()[:cut], radius))))
        if waiting is not None and len(waiting):
            yield pd.DataFrame(dict(zip("ab", links_in_groups(np.zeros(len(waiting), int),
                                                              waiting["value"].to_numpy(), radius))))
    return run


def fingerprint_links(values: DataFrame, radius: int = 4, part_rows: int = 16_384) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints in ``value`` within ``radius``.

    Not every close pair is listed, but enough to connect all that are.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("value").bitwiseAND(F.lit(m)).alias("bucket"))
                      for i, m in enumerate(block_masks(radius))])
    bucket = Window.partitionBy("mask", "bucket")
    shared = (values.select("value", F.explode(masks).alias("m")).select("value", "m.mask", "m.bucket")
              .withColumn("n", F.count("*").over(bucket)).where("n > 1"))
    parts = F.ceil(F.col("n") / part_rows).cast("int")
    own = F.pmod(F.xxhash64("value"), parts).cast("int")
    dealt = (shared.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("mask", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "value"))
    keys = ["mask", "bucket", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_linker(radius), "a long, b long")


def fingerprint_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``near_duplicates`` with the ``text_hash`` of each row."""
    share_package(docs.sparkSession)
    marked = saved(docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("value")), "fingerprints")
    values = saved(marked.groupBy("value").agg(F.min("doc_id").alias("least_id")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(values.select("value"), radius))
    rooted = values.join(roots, F.col("value") == F.col("node"), "left").select(
        "value", "least_id", F.coalesce("root", "value").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    component = rooted.join(ids, "root").select(F.col("value").alias("known"), "component_id")
    return marked.join(component, F.col("value") == F.col("known")).select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest id that links lead to."""
    return fingerprint_groups(docs, shingle_words, radius).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with the smallest id of every component only."""
    others = fingerprint_groups(docs, shingle_words, radius).where("NOT doc_id <=> component_id")
    return without_rows(docs, others.select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")))
