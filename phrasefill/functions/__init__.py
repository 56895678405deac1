"""Column expressions shared by the jobs; all are Spark built-ins."""

from phrasefill.functions.text import (
    BLANK_TOKEN,
    SENTENCE_BREAKS,
    WORD_PATTERN,
    UNICODE_WORD_PATTERN,
    fragments,
    is_alpha_ngram,
    strip_ascii_controls,
    tokens,
    word_count,
)
from phrasefill.functions.salt import salt, salt_width, salted_key
from phrasefill.functions.time import utc_day, micros_between
