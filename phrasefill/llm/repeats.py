"""Removing long byte strings that occur more than once, in any document.

A full suffix array of a large corpus does not fit the job, so only anchors get
into one. In every stretch of ``LENGTH`` bytes the ``GRAM`` bytes with the
smallest hash are its anchor, so two equal stretches share their anchor. The
anchors of equal grams form a suffix array of what follows them, with the
lengths of common prefixes. A scan with a stack finds its tree of common-prefix
intervals: the occurrences that share the next n bytes. Within an interval the
occurrences are compared by what stands before them. Where that differs, the
repeat cannot be extended for all, and each occurrence keeps the longest
extension it shares with any other. Every occurrence gets its own spans.

A phrase that many documents embed would make a group that grows with the
corpus. Common grams are therefore listed from a sample of documents, and one
of them is an anchor only where a stretch holds no other gram. Around a short
phrase the anchors then lie in the text that differs. Inside a long passage an
anchor's surroundings, the bytes that its own stretches cover, are the same in
every copy, and a task passes equal surroundings on twice at most. The list
only balances the work: which gram is a stretch's anchor depends on the stretch
alone, so any list gives the same result.

Defined cases: a null text is empty. Matches never cross documents. Rows that
repeat id and text count as further occurrences, so long texts among them are
removed from each. Texts shorter than ``LENGTH`` stay as they are. Extra
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasefill.llm.storage import saved, share_package

LENGTH = 200
GRAM = 32
BEFORE = LENGTH - GRAM  # bytes before and after a gram that a stretch around it can reach
# Bits of the filter that keeps anchors whose gram occurs once out of the
# shuffle. Its size is fixed; once it fills up, more rows pass and none is lost.
FILTER_BITS = 27
SEGMENT = 1 << 22
# One document in SAMPLED lists common grams: those found COMMON times in the sample.
SAMPLED, COMMON = 64, 16

_FACTOR = 0x9E3779B97F4A7C15
_BYTE_HASH = np.frombuffer(b"".join(hashlib.blake2b(bytes([b]), digest_size=8).digest() for b in range(256)), np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from every position on, by doubling."""
    h, width, factor = _BYTE_HASH[data], 1, _FACTOR
    while width < GRAM:
        h = h[:-width] * np.uint64(factor) + h[width:]
        width, factor = width * 2, factor * factor % (1 << 64)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def anchors(text: bytes, common: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The anchors of all stretches of a text: places, hashes, and the bytes from ``starts``
    to ``ends`` that the stretches of each cover. ``common`` is the filter of common grams."""
    places, hashes, firsts = [], [], []
    for start in range(0, max(0, len(text) - LENGTH + 1), SEGMENT):
        h = gram_hashes(np.frombuffer(text[start:start + SEGMENT + LENGTH - 1], np.uint8))
        # Common grams come last; the position in the low bits makes the first of equal hashes the smallest.
        order = (h >> np.uint64(1)) | (_listed(h, common).astype(np.uint64) << np.uint64(63))
        least = (order & np.uint64(~0xFFFFFF & (1 << 64) - 1)) | np.arange(len(h), dtype=np.uint64)
        width, window = 1, BEFORE + 1
        while width * 2 <= window:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if window > width:
            least = np.minimum(least[:width - window], least[window - width:])
        at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        new = np.append(True, at[1:] != at[:-1])
        # Stretches on both sides of a segment's border may share their anchor.
        new[0] = not places or at[0] + start != places[-1][-1]
        at = at[new]
        if len(at):
            places.append(at + start)
            hashes.append(h[at].view(np.int64))
            firsts.append(np.flatnonzero(new) + start)
    if not places:
        return (np.empty(0, np.int64),) * 4
    starts = np.concatenate(firsts)
    ends = np.append(starts[1:], len(text) - LENGTH + 1) + LENGTH - 1
    return np.concatenate(places), np.concatenate(hashes), starts, ends


def _grams(common):
    def run(batches):
        for pdf in batches:
            found = [anchors((t or "").encode(), common.value)[1] for t in pdf["text"]]
            yield pd.DataFrame({"gram": np.concatenate(found) if found else np.empty(0, np.int64)})
    return run


def _all_grams(batches):
    """Every gram of the texts, with how often it occurs in a batch."""
    for pdf in batches:
        data = [np.frombuffer((t or "").encode(), np.uint8) for t in pdf["text"]]
        found = [gram_hashes(d) for d in data if len(d) >= GRAM]
        grams, times = np.unique(np.concatenate(found) if found else np.empty(0, np.uint64), return_counts=True)
        yield pd.DataFrame({"gram": grams.view(np.int64), "times": times})


def context_id(before: bytes, after: bytes) -> int:
    """A signed 64-bit hash of an anchor's surroundings."""
    return xxhash.xxh64_intdigest(before + after, len(before)) - (1 << 63)


def _listed(hashes: np.ndarray, bits: np.ndarray | None) -> np.ndarray:
    """Which hashes pass a filter; none passes a missing one."""
    if bits is None:
        return np.zeros(len(hashes), bool)
    slot = hashes.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)) != 0


def _passing_anchors(data: bytes, common: np.ndarray | None, passing: np.ndarray):
    """``place, gram, before, after`` of the anchors of a text that pass the filter: the bytes
    before the anchor (backwards) and those from it on, as far as its stretches reach."""
    places, grams, starts, ends = anchors(data, common)
    kept = _listed(grams, passing)
    for place, gram, start, end in zip(*(x[kept].tolist() for x in (places, grams, starts, ends))):
        yield place, gram, data[start:place][::-1], data[place:end]


def _surroundings(filters):
    """The surroundings of repeated grams. A task passes equal ones on twice at most,
    which is enough to tell that they occur more than once."""
    def run(batches):
        times: dict[int, int] = {}
        for pdf in batches:
            rows = []
            for text in pdf["text"]:
                for _, gram, before, after in _passing_anchors((text or "").encode(), *filters.value):
                    context = context_id(before, after)
                    times[context] = n = times.get(context, 0) + 1
                    if n < 3:
                        rows.append((gram, before, after))
                if len(times) > 1_000_000:
                    times.clear()
            yield pd.DataFrame(rows, columns=["gram", "before", "after"])
    return run


def _occurrences(filters):
    """Where each of the surroundings occurs."""
    def run(batches):
        for pdf in batches:
            rows = []
            for doc_id, text_hash, text in zip(pdf["doc_id"], pdf["text_hash"], pdf["text"]):
                key = None if pd.isna(doc_id) else int(doc_id), text_hash
                rows += [(*key, place, gram, context_id(before, after)) for place, gram, before, after
                         in _passing_anchors((text or "").encode(), *filters.value)]
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "place", "gram", "context"])
    return run


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def prefix_intervals(common: list[int]) -> list[tuple[int, int, int]]:
    """The intervals ``(length, first, last)`` of the tree over sorted strings, of which
    ``common[i]`` bytes of string i and i + 1 agree: maximal runs that share ``length`` bytes."""
    found, stack = [], []
    for i, length in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][0] > length:
            shared, first = stack.pop()
            found.append((shared, first, i))
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    return found


def repeat_spans(group: list[tuple[bytes, bytes, int]]) -> list[tuple[int, int]]:
    """For surroundings ``(before, after, occurrences)`` of one gram: how many bytes before
    and from the gram on lie in strings of ``LENGTH`` bytes that another occurrence has too.

    All these strings hold the gram, so together they are one span.
    """
    spans = [(len(before), len(after)) if n > 1 and len(before) + len(after) >= LENGTH else (0, 0)
             for before, after, n in group]
    order = sorted(range(len(group)), key=lambda i: group[i][1])
    common = [common_prefix(group[i][1], group[j][1]) for i, j in zip(order, order[1:])]
    rank = {i: r for r, i in enumerate(sorted(range(len(group)), key=lambda i: group[i][0]))}
    for length, first, last in prefix_intervals(common):
        if length + BEFORE < LENGTH:
            continue
        members = sorted(order[first:last + 1], key=rank.__getitem__)
        shared = [common_prefix(group[i][0], group[j][0]) for i, j in zip(members, members[1:])]
        for i, left, right in zip(members, [0, *shared], [*shared, 0]):
            if (most := max(left, right)) + length >= LENGTH:
                spans[i] = max(spans[i][0], most), max(spans[i][1], length)
    return spans


def _spans(batches):
    """``repeat_spans`` over rows sorted by gram."""
    rows = (row for pdf in batches for row in zip(pdf["gram"], pdf["before"], pdf["after"]))
    found = []
    for gram, members in groupby(rows, key=lambda r: r[0]):
        times = Counter((before, after) for _, before, after in members)
        if times.total() > 1:
            group = [(*around, n) for around, n in times.items()]
            found += [(gram, context_id(*g[:2]), *span) for g, span in zip(group, repeat_spans(group)) if any(span)]
        if len(found) > 20_000:
            yield pd.DataFrame(found, columns=["gram", "context", "bytes_before", "bytes_after"])
            found = []
    yield pd.DataFrame(found, columns=["gram", "context", "bytes_before", "bytes_after"])


def _pages(batches):
    """The filter's pages of 2**16 bits that a task's grams fall into."""
    pages: dict[int, np.ndarray] = {}
    for pdf in batches:
        low = pdf["gram"].to_numpy(np.int64) & ((1 << FILTER_BITS) - 1)
        for page in np.unique(low >> 16).tolist():
            bits = np.unique(low[low >> 16 == page] & 0xFFFF)
            np.bitwise_or.at(pages.setdefault(page, np.zeros(1024, np.uint64)), bits >> 6,
                             np.uint64(1) << (bits & 63).astype(np.uint64))
    yield pd.DataFrame({"page": list(pages), "bits": [p.tobytes() for p in pages.values()]})


def _filter_of(grams: DataFrame) -> np.ndarray:
    """A bit set of fixed size that has the low bits of every gram."""
    page = F.shiftright(F.col("gram").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)), 16)
    bits = np.zeros((1 << (FILTER_BITS - 16), 1024), np.uint64)
    for row in grams.select("gram").repartition(page).mapInPandas(_pages, "page long, bits binary").collect():
        bits[row["page"]] |= np.frombuffer(row["bits"], np.uint64)
    return bits.reshape(-1)


def _common_grams(texts: DataFrame) -> np.ndarray | None:
    """A filter of the grams that are common in a sample of documents, if there are any."""
    sample = texts.where(F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SAMPLED)) == 0).select("text")
    found = sample.mapInPandas(_all_grams, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    common = _filter_of(found.where(F.col("times") >= COMMON))
    return common if common.any() else None


def find_repeats(docs: DataFrame) -> DataFrame:
    """All occurrences of repeated strings: ``doc_id, text_hash, gram, start, end`` in bytes.

    Rows with the same ``gram`` belong to one group of repeats. Spans of a
    document may overlap; together they cover each byte that lies in a string
    of ``LENGTH`` bytes found elsewhere too.
    """
    spark = docs.sparkSession
    share_package(spark)
    share = spark.sparkContext.broadcast
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    common = _common_grams(texts)
    grams = saved(texts.select("text").mapInPandas(_grams(share(common)), "gram long")
                  .groupBy("gram").count().where("count > 1"), "repeated_grams")
    filters = share((common, _filter_of(grams)))
    spans = saved(texts.select("text").mapInPandas(_surroundings(filters), "gram long, before binary, after binary")
                  .repartition("gram").sortWithinPartitions("gram")
                  .mapInPandas(_spans, "gram long, context long, bytes_before int, bytes_after int"), "repeat_spans")
    filters.destroy()  # spans are saved, nothing reads it again
    return (texts.mapInPandas(_occurrences(share((common, _filter_of(spans)))),
                              "doc_id long, text_hash long, place long, gram long, context long")
            .join(spans, ["gram", "context"])
            .select("doc_id", "text_hash", "gram", (F.col("place") - F.col("bytes_before")).alias("start"),
                    (F.col("place") + F.col("bytes_after")).alias("end")))


def cut(data: bytes, starts, ends) -> tuple[bytes, int]:
    """``data`` without the spans, and the number of runs that were removed."""
    kept, upto, runs = [], 0, 0
    for start, end in sorted(zip(starts, ends)):
        if start > upto or not runs:
            kept.append(data[upto:start])
            runs += 1
        upto = max(upto, end)
    kept.append(data[upto:])
    return b"".join(kept), runs


def _cut_all(batches):
    for pdf in batches:
        rows = []
        for doc_id, text, spans in zip(pdf["doc_id"], pdf["text"], pdf["spans"]):
            data = (text or "").encode()
            spans = [] if spans is None else spans
            kept, runs = cut(data, [s["start"] for s in spans], [s["end"] for s in spans])
            rows.append((None if pd.isna(doc_id) else int(doc_id), len(data), len(data) - len(kept), runs, kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: the bytes left of every document."""
    spans = (find_repeats(docs).groupBy(F.col("doc_id").alias("span_id"), F.col("text_hash").alias("span_hash"))
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return (texts.join(spans, F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("text_hash") == F.col("span_hash")),
                       "left").select("doc_id", "text", "spans")
            .mapInPandas(_cut_all, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
