"""Counting tokens with a finite-state transducer compiled from a BPE tokenizer.

Byte-pair encoding is deterministic on word level: a sequence of tokens is the
encoding of a word exactly if every two neighbours would also be the encoding
of their own joined text. So a state only needs, for every position a token
under way may have started at, the place in the vocabulary's tree, the token
before it and its count. Reading a byte moves on to another state and emits
how many tokens the text so far has gained. States are built when first met.

White space never lies inside a token. A long text is cut into chunks anywhere;
outside its first and last word a chunk's effect does not depend on the state
before it, so its state map is those two words and the count between them. The
maps compose associatively and are joined pairwise.

Counts equal those of the ``tokenizers`` library without added begin or end
tokens; a special token's string inside a text counts as that one token.
Defined cases: a null text is empty and has no tokens; repeated rows and null
ids are returned like others; extra columns are ignored.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phrasefill.llm.storage import share_package

CHUNK = 1 << 16
MAX_STATES, MAX_WORDS = 200_000, 400_000
END = "</w>"
SPACE = " \t\n\r\x0b\x0c"
# The word pattern of lower-case BPE tokenizers; ASCII texts take the second form.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^ \p{L}\p{N}]+")
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\r0-9a-z]+")


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 stands for itself, the rest follows from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


class Transducer:
    """Counts the tokens of a word; compiled from the JSON of a BPE tokenizer with word ends."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END:
            raise ValueError("needs a BPE tokenizer with word ends")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(p): i for i, p in enumerate(pairs)}
        byte = {c: i for i, c in enumerate(byte_letters())}
        # The vocabulary as a tree: per node its children, and the tokens that end there
        # within a word and at its end.
        self.children: list[dict[int, int]] = [{}]
        self.tokens: list[list[str | None]] = [[None, None]]
        for token in model["vocab"]:
            text = token.removesuffix(END)
            if not text or any(c not in byte for c in text):
                continue
            node = 0
            for c in text:
                if byte[c] not in self.children[node]:
                    self.children[node][byte[c]] = len(self.children)
                    self.children.append({})
                    self.tokens.append([None, None])
                node = self.children[node][byte[c]]
            self.tokens[node][token != text] = token
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: list[dict[int, tuple[int, int]]] = []
        self.ends: list[dict[int, int]] = []
        self.words: dict[str, int] = {}
        self._state(((0, "", 0),))

    def _state(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            self.ends.append({})
        return self.numbers[state]

    def _symbols(self, token: str) -> list[str]:
        text = token.removesuffix(END)
        return [*text[:-1], text[-1] + token[len(text):]] if text else []

    def _encodes(self, before: str, token: str) -> bool:
        """Whether the joined text of both tokens is encoded as just these two."""
        if (before, token) not in self.neighbours:
            parts = self._symbols(before) + self._symbols(token)
            while len(parts) > 1:
                rank, i = min((self.ranks.get(p, 1 << 60), i) for i, p in enumerate(zip(parts, parts[1:])))
                if rank == 1 << 60:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.neighbours[before, token] = parts == [t for t in (before, token) if t]
        return self.neighbours[before, token]

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the tokens gained when ``byte`` is not a word's last."""
        under_way, last, gained = [], "", 0
        for node, before, count in self.states[state]:
            if (child := self.children[node].get(byte)) is not None:
                under_way.append((child, before, count))
                token = self.tokens[child][0]
                if token and self._encodes(before, token):
                    last, gained = token, count + 1
        kept = [(n, before, count - gained) for n, before, count in under_way if self.children[n]
                or self.tokens[n][1]]
        self.moves[state][byte] = found = self._state((*kept, (0, last, 0))), gained
        return found

    def _end(self, state: int, byte: int) -> int:
        """The tokens gained when ``byte`` ends the word."""
        for node, before, count in self.states[state]:
            if (child := self.children[node].get(byte)) is not None:
                token = self.tokens[child][1]
                if token and self._encodes(before, token):
                    self.ends[state][byte] = count + 1
                    return count + 1
        raise ValueError("the vocabulary lacks a byte")

    def count(self, word: str) -> int:
        """The number of tokens of one word."""
        n = self.words.get(word)
        if n is None:
            if len(self.states) > MAX_STATES or len(self.words) > MAX_WORDS:
                self.reset()
            state = n = 0
            *body, last = word.encode()
            for byte in body:
                move = self.moves[state].get(byte) or self._move(state, byte)
                state = move[0]
                n += move[1]
            n += self.ends[state].get(last) or self._end(state, last)
            if len(word) < 40:
                self.words[word] = n
        return n


class ChunkMap(NamedTuple):
    """What a chunk adds: its first and last word are open, ``count`` lies between.
    A chunk without white space is all ``first``, and ``last`` is null."""

    first: str
    count: int = 0
    last: str | None = None


class TokenCounter:
    """Token counts of whole texts for one tokenizer."""

    def __init__(self, definition: str):
        self.transducer = Transducer(definition)
        self.normalize = Tokenizer.from_str(definition).normalizer.normalize_str
        special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def _plain(self, text: str) -> int:
        pieces = (ASCII_PIECES.findall(text.lower()) if text.isascii()
                  else PIECES.findall(self.normalize(text)))
        known, count, n = self.transducer.words.get, self.transducer.count, 0
        for piece in pieces:
            n += known(piece) or count(piece)
        return n

    def closed(self, text: str) -> int:
        """Tokens of a text whose ends are no cuts."""
        if "<|" not in text:
            return self._plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))

    def chunk(self, text: str) -> ChunkMap:
        start = next((i for i, c in enumerate(text) if c in SPACE), None)
        if start is None:
            return ChunkMap(text)
        end = max(text.rfind(c) for c in SPACE)
        return ChunkMap(text[:start], self.closed(text[start:end + 1]), text[end + 1:])

    def join(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.last is None:
            return ChunkMap(a.first + b.first, b.count, b.last)
        if b.last is None:
            return ChunkMap(a.first, a.count, a.last + b.first)
        return ChunkMap(a.first, a.count + self.closed(a.last + b.first) + b.count, b.last)

    def count(self, text: str | None, chunk: int = CHUNK) -> int:
        text = text or ""
        if len(text) <= chunk:
            return self.closed(text)
        maps = [self.chunk(text[i:i + chunk]) for i in range(0, len(text), chunk)]
        while len(maps) > 1:
            maps = [self.join(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.closed(maps[0].first) + maps[0].count + self.closed(maps[0].last or "")


_compiled: dict[int, TokenCounter] = {}


def counter(definition: str) -> TokenCounter:
    """The counter of a tokenizer, compiled once in each Python worker."""
    if hash(definition) not in _compiled:
        _compiled.clear()
        _compiled[hash(definition)] = TokenCounter(definition)
    return _compiled[hash(definition)]


def token_count(text: Column, definition) -> Column:
    """The number of tokens as a column; ``definition`` is a broadcast tokenizer JSON."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        count = counter(definition.value).count
        return pd.Series([count(t) for t in texts], dtype="int64")
    return run(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    ``tokenizer_file`` is read where the job is started and sent to the workers (a few MB).
    """
    share_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), definition).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
