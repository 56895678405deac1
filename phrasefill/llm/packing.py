"""Packing documents into training sequences by minimum bin slack.

Every document's token ids, ended by ``end_id``, are laid into sequences of at
most ``capacity`` tokens. Full stretches of a long document are sequences of
their own; what remains of each document is a piece. For the largest remaining
piece, subset sums kept as bits of one integer tell which multiset of other
lengths comes closest to filling its window, and are traced back to how often
each length is used. A found filling is repeated while its lengths last.

Pieces only get fewer, so a length that no others can fill up now never will
be. Such pieces are laid end to end and cut where windows end, and what is left
of them at last is cut into powers of two, lengths that need no padding. So no
sequence is padded.

Each task packs its documents in groups of about ``GROUP_TOKENS`` tokens, which
bounds its memory; nothing is shuffled. Sequence ids hold the task's number and
are the same again for the same input files.

Defined cases: a null or empty text is its end token alone. Null ids and
repeated rows are documents like any other. Extra columns are ignored. An empty
table gives an empty result.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from phrasefill.llm.storage import share_package
from phrasefill.llm.tokens import byte_letters

GROUP_TOKENS = 1 << 24
TEXT_BYTES = 1 << 23
CACHE_BYTES = 1 << 27
SPACE, LETTER, DIGIT, MARK, OTHER = range(5)
# Neither in special tokens nor in contractions.
MARKS = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def _kind(byte: int) -> int:
    char = chr(byte)
    if char in " \t\n\r\v\f":
        return SPACE
    if char in MARKS:
        return MARK
    if char in "0123456789":
        return DIGIT
    return LETTER if char.isascii() and char.isalpha() or 0x80 <= byte < 0xC0 or 0xC3 <= byte < 0xCA else OTHER


# Of several bytes, the first tells: C3 to C9 begin Latin letters, but for the three in NO_LETTERS
# (the lower case of the last has a combining dot).
KINDS = bytes(map(_kind, range(256)))
NO_LETTERS = [tuple(c.encode()) for c in "×÷İ"]


def cut_pieces(text: bytes, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The pieces that a tokenizer encodes by themselves, and how many lie before each bound.

    ``text`` holds texts end to end with ``bounds`` around them, and a space
    behind the last. Words of Latin letters, digits and common marks are cut into
    runs of letters, runs of marks and single digits, with A-Z lowered. Any other
    word is one piece as it stands.
    """
    plain, lower = np.frombuffer(text, np.uint8), np.frombuffer(text.lower(), np.uint8)
    kinds = np.frombuffer(bytearray(text.translate(KINDS)), np.uint8)
    for first, second in NO_LETTERS:
        kinds[:-1][(plain[:-1] == first) & (plain[1:] == second)] = OTHER
    solid, other = kinds != SPACE, kinds == OTHER
    words = solid.copy()
    words[1:] &= ~solid[:-1]
    words[bounds] = solid[bounds]
    begins = kinds == DIGIT
    begins[1:] |= kinds[1:] != kinds[:-1]
    begins = begins & solid | words
    if other.any():
        at = np.append(0, np.flatnonzero(words[1:]) + 1)
        whole = np.repeat(np.logical_or.reduceat(other, at), np.diff(at, append=len(text)))
        begins, lower = np.where(whole, words, begins), np.where(whole, plain, lower)
    letters = lower[solid]
    offsets = np.append(np.flatnonzero(begins[solid]), len(letters))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                   [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return pieces, np.searchsorted(np.flatnonzero(begins), bounds)


class TokenIds:
    """The token ids of texts as little-endian 32-bit numbers.

    For lower-case tokenizers that encode runs of letters, runs of marks and
    single digits by themselves. Texts are cut into such pieces together; each
    different piece is encoded once and remembered.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.pieces: dict[bytes, bytes] = {}
        self.size = 0

    def _encode(self, piece: bytes) -> bytes:
        text = piece.decode()
        lower = text.lower()
        # Latin letters need no search for special tokens or pieces.
        if lower.isalpha() and (lower.isascii() or max(lower) < "ɐ"):
            letters = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        if self.size > CACHE_BYTES:
            self.pieces.clear()
            self.size = 0
        known = self.pieces
        for piece in pieces:
            if piece not in known:
                known[piece] = ids = self._encode(piece)
                self.size += len(piece) + len(ids) + 150
        return [known[piece] for piece in pieces]

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null is empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy())
        start = 0
        while start < len(texts):
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + TEXT_BYTES, "right")))
            text = b"".join([*texts[start:stop].to_pylist(), b" "])
            pieces, before = cut_pieces(text, np.append(0, sizes[start:stop] - done))
            coded = pieces.dictionary_encode()
            known = self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
            ids = pa.array(known, pa.large_binary()).take(coded.indices)
            ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy()))[before]
            data = memoryview(ids.buffers()[2] or b"")
            for a, b in zip(ends, ends[1:]):
                yield bytes(data[a:b])
            start = stop


def closest_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to use each length so that the sum comes closest to ``capacity``.

    Bit n of ``reach`` tells whether some of the lengths so far add up to n. A
    length that is there c times enters in groups of 1, 2, 4, ... copies.
    """
    reach, within, steps = 1, (1 << capacity + 1) - 1, []
    for length in sorted((n for n in counts if 0 < n <= capacity), reverse=True):
        left, copies = min(counts[length], capacity // length), 1
        while left:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= reach << length * copies & within
            left, copies = left - copies, copies * 2
        if reach >> capacity:
            break
    total, used = reach.bit_length() - 1, defaultdict(int)
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            used[length] += copies
            total -= length * copies
    return dict(used)


def fill_windows(counts: dict[int, int], capacity: int) -> tuple[list[tuple[dict[int, int], int]], dict[int, int]]:
    """Fillings of whole pieces that leave no slack, each with its number of windows, and the
    pieces that no such filling can hold."""
    counts, windows, rest = {n: c for n, c in counts.items() if c}, [], {}
    while counts:
        largest = max(counts)
        others = counts | {largest: counts[largest] - 1}
        used = closest_filling(others, capacity - largest)
        used[largest] = used.get(largest, 0) + 1
        if sum(n * c for n, c in used.items()) < capacity:
            rest[largest] = counts.pop(largest)
            continue
        times = min(counts[n] // c for n, c in used.items())
        windows.append((used, times))
        for n, c in used.items():
            counts[n] -= c * times
            if not counts[n]:
                del counts[n]
    return windows, rest


def lay_out(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of documents of these lengths."""
    sequence, tails = 0, defaultdict(list)
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            yield doc, start, capacity, sequence, 0
            sequence += 1
        if n % capacity:
            tails[n % capacity].append(doc)
    windows, rest = fill_windows({n: len(docs) for n, docs in tails.items()}, capacity)
    for used, times in windows:
        for _ in range(times):
            offset = 0
            for n, copies in used.items():
                for _ in range(copies):
                    doc = tails[n].pop()
                    yield doc, lengths[doc] - n, n, sequence, offset
                    offset += n
            sequence += 1
    # Whole windows first, then the largest power of two that the remaining tokens fill.
    left = sum(n * c for n, c in rest.items())
    offset, window = 0, 0
    for n in rest:
        for doc in tails[n]:
            start = lengths[doc] - n
            while start < lengths[doc]:
                window = window or (capacity if left >= capacity else 1 << left.bit_length() - 1)
                length = min(lengths[doc] - start, window - offset)
                yield doc, start, length, sequence, offset
                start, offset = start + length, offset + length
                if offset == window:
                    left, offset, window, sequence = left - window, 0, 0, sequence + 1


_encoders: dict[int, TokenIds] = {}


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    A piece is ``length`` of the document's ids from the ``start``-th on and lies
    at ``offset`` of its sequence. ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit numbers. ``doc_tokens`` counts the document's ids with
    the end token. ``tokenizer_file`` is read where the job is started.
    """
    share_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def pack(doc_ids: list, ids: list[bytes], first: int) -> pa.RecordBatch:
        lengths = [len(x) // 4 for x in ids]
        doc, start, length, sequence, offset = np.array(list(lay_out(lengths, capacity)), np.int64).reshape(-1, 5).T
        crc = [zlib.crc32(memoryview(ids[d])[4 * s:4 * (s + n)]) for d, s, n in zip(doc, start, length)]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()).take(pa.array(doc)), pa.array(start), pa.array(length),
             pa.array(crc, pa.int64()), pa.array(np.array(lengths, np.int64)[doc]), pa.array(sequence + first),
             pa.array(offset)], names=[c.split()[0] for c in PIECES.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = TokenIds(definition.value)
        encode, first = _encoders[key], TaskContext.get().partitionId() << 40
        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for doc_id, text_ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                doc_ids.append(doc_id)
                ids.append(text_ids + end)
                size += len(ids[-1]) // 4
                if size >= GROUP_TOKENS:
                    packed = pack(doc_ids, ids, first)
                    yield packed
                    first = packed.column("sequence_id")[-1].as_py() + 1
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield pack(doc_ids, ids, first)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
