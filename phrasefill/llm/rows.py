"""Leaving rows of a document table out by what they say, not by their id alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_hash(text: Column) -> Column:
    """A 64-bit hash that tells rows with the same id apart."""
    return F.xxhash64(text)


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text hash are listed in ``gone`` (``gone_id,
    gone_hash``); null ids count as equal. Another text under the same id stays."""
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]) & (text_hash(docs["text"]) == gone["gone_hash"]),
                     "left_anti")
