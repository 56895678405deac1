"""Text rules: sentence breaks, trimming, tokens and the letters-only test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word token: a maximal run of ASCII letters, digits and underscore, case
# kept. Everything else (spaces, punctuation, accented letters) separates.
WORD_PATTERN = r"[A-Za-z0-9_]+"

# Sentences break on runs of full stops, carriage returns and line feeds only;
# '?', '!' and tabs do not break.
SENTENCE_BREAKS = r"[.\r\n]+"

# A counted n-gram is usable when it is non-empty and every character lies in
# U+0041..U+007A (A-Z, '[', '\', ']', '^', '_', '`', a-z) or is white space.
ALPHA_NGRAM = r"\A[A-z\s]+\z"

# The blank in a query key.
BLANK_TOKEN = "_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fragments(text) -> Column:
    """Split text into raw sentence fragments.

    A leading separator yields an empty fragment 0; trailing separators yield
    nothing, so a text made only of separators (or empty) has no fragments.
    """
    text = _col(text)
    body = F.regexp_replace(text, r"[.\r\n]+\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, SENTENCE_BREAKS, -1))


def strip_ascii_controls(c) -> Column:
    """Remove characters U+0000..U+0020 from both ends (other spaces stay)."""
    return F.regexp_replace(_col(c), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


# Unicode-aware alternative: letters and digits of any script.
UNICODE_WORD_PATTERN = r"[\p{L}\p{N}_]+"


def tokens(c, pattern: str = WORD_PATTERN) -> Column:
    """Word tokens of a text, in order; an empty array when there are none.
    ``pattern`` selects what a token is (ASCII words by default)."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), 0)


def is_alpha_ngram(c, strict: bool = False) -> Column:
    """True when an n-gram holds only characters A..z (or A-Z, a-z) and white space."""
    pattern = r"\A[A-Za-z\s]+\z" if strict else ALPHA_NGRAM
    return _col(c).rlike(pattern)


def word_count(c) -> Column:
    """Number of white-space separated words."""
    return F.size(F.regexp_extract_all(_col(c), F.lit(r"\S+"), 0))
