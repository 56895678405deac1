"""Salt buckets for store row keys.

salt(k, b) is the integer value of the first 7 hex digits of the MD5 of k's
UTF-8 text, modulo b, written in decimal and left-padded with zeros to the
digit count of b - 1. Equal keys always get equal salts, so the salt spreads
key ranges over buckets but never splits one key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def salt_width(buckets: int) -> int:
    """Digits needed to write bucket numbers 0..buckets-1."""
    return len(str(max(buckets - 1, 0)))


def salt_number(key) -> Column:
    """First 7 hex digits of the MD5 of the key's text, as a number."""
    digest = F.md5(_col(key).cast("string"))
    return F.conv(F.substring(digest, 1, 7), 16, 10).cast("bigint")


def salt(key, buckets) -> Column:
    """Zero-padded salt of a string or integer key for ``buckets`` buckets.

    ``buckets`` is a Python int or an integer column (for a bucket count that
    is itself computed from the data).
    """
    if isinstance(buckets, int):
        if buckets < 1:
            raise ValueError("buckets must be at least 1")
        bucket = salt_number(key) % F.lit(buckets)
        return F.lpad(bucket.cast("string"), salt_width(buckets), "0")
    b = _col(buckets).cast("bigint")
    width = F.length((F.greatest(b, F.lit(1)) - 1).cast("string"))
    return F.lpad((salt_number(key) % b).cast("string"), width, F.lit("0"))


def salted_key(key, buckets) -> Column:
    """Row key ``salt:key``."""
    return F.concat(salt(key, buckets), F.lit(":"), _col(key).cast("string"))
