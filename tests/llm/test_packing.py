"""Packing against the tokenizer library and against the rules of a packing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from phrasefill.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Made up for the test: marks, special tokens, combining and unusual letters, odd white space.
ODD_TEXTS = [None, "", " \t", "It's 3.14, isn't it?", "<|endoftext|>a b<|startoftext|> <|end", "ÉtÉ éé. été! ́a",
             "İx ΑΣ Σ ŉ ǅ ﬁ ª º", "a\x85b\x1fc d e\x00f", "中文。😀 ... .,. ?!", "Aa " * 9000, "x" * 5000]


def test_fillings_come_closest():
    rng = random.Random(1)
    for _ in range(300):
        counts = {rng.randint(1, 40): rng.randint(1, 3) for _ in range(rng.randint(0, 6))}
        capacity = rng.randint(1, 90)
        sums = {0}
        for n, c in counts.items():
            sums |= {s + n * k for s in sums for k in range(c + 1)}
        used = packing.closest_filling(counts, capacity)
        assert all(0 < c <= counts[n] for n, c in used.items())
        assert sum(n * c for n, c in used.items()) == max(s for s in sums if s <= capacity)


@pytest.mark.parametrize("lengths", [[], [1], [64], [63] * 7, [48] * 100, [200, 7, 64, 128, 1], list(range(1, 300)),
                                     [random.Random(2).randint(1, 90) for _ in range(500)]])
def test_pieces_cover_everything_without_padding(lengths):
    pieces = list(packing.lay_out(lengths, 64))
    documents, sequences = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in pieces:
        documents[doc].append((start, length))
        sequences[sequence].append((offset, length))
    for parts, whole in [(documents[d], n) for d, n in enumerate(lengths)] + [(p, None) for p in sequences.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == whole if whole is not None else end == 64 or end.bit_count() == 1 and end < 64
    short = [s for s, p in sequences.items() if sum(n for _, n in p) < 64]
    assert len(short) == (sum(lengths) % 64).bit_count()


def ids_of(texts, tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        encode = packing.TokenIds(f.read())
    return [np.frombuffer(x, "<u4").tolist() for x in encode(pa.array(texts, pa.string()))], encode


def test_ids_equal_the_library(tokenizer_file, monkeypatch):
    # Made up for the test: every sign beside letters, marks and digits, and random mixes of unusual ones.
    rng = random.Random(3)
    signs = [chr(i) for i in [*range(0x600), *range(0x2000, 0x2100)]]
    parts = [*"aAbZ ÉßÿŸ×÷İıłŁ'<|>.,!?-_09 \t\n\x1c\x85\xa0’中\u0301", "<|endoftext|>", "'s", "'LL", " ", " "]
    texts = [f"{c} a{c} {c}b A{c}B, {c}. .{c} {c}{c}1" for c in signs] + [
        "".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    library = Tokenizer.from_file(tokenizer_file)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids_of(texts, tokenizer_file)[0] == expected
    monkeypatch.setattr(packing, "TEXT_BYTES", 100)
    assert ids_of(texts, tokenizer_file)[0] == expected


def test_words_with_the_same_letters_are_encoded_once(tokenizer_file):
    ids, encode = ids_of(["Word word. (WORD), word7", None, "7word!?"], tokenizer_file)
    assert set(encode.pieces) == {b"word", b".", b"(", b"),", b"7", b"!?"}
    assert ids[1] == []


def test_packed_documents(spark, tokenizer_file):
    texts = [*ODD_TEXTS, *ODD_TEXTS[3:5]]
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, length int")
    rows = packing.pack_documents(docs.repartition(2), tokenizer_file).collect()
    library = Tokenizer.from_file(tokenizer_file)
    ids = {i if i else None: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for r in rows:
        part = np.array(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]], "<u4")
        assert r["doc_tokens"] == len(ids[r["doc_id"]]) and len(part) == r["length"]
        assert r["ids_crc32"] == zlib.crc32(part.tobytes())
    total = Counter()
    for r in rows:
        total[r["doc_id"]] += r["length"]
    assert total == {i: len(x) for i, x in ids.items()}
    assert packing.pack_documents(docs.limit(0), tokenizer_file).count() == 0


def test_groups_of_one_task_keep_their_sequences_apart(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 50)
    docs = spark.createDataFrame([(i, "one two three " * i) for i in range(40)], "doc_id long, text string").coalesce(1)
    packed = packing.pack_documents(docs, tokenizer_file, capacity=32)
    assert packed.groupBy("sequence_id", "offset").count().where("count > 1").count() == 0
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 32").count() == 0
