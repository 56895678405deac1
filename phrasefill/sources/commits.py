"""Write-once outputs with commit markers.

Outputs that a rerun must replace are never deleted or overwritten. Each run
writes a fresh attempt folder ``<root>/<tag>/attempt=<utc time>-<id>/`` and,
once everything in it is written, a ``_COMMITTED`` marker file inside it. Readers
take the newest committed attempt of each tag, so a stopped run (no marker)
is invisible and a rerun replaces the output for every reader. Superseded
attempts stay on storage until an operator's retention job removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import SparkSession

from phrasefill.sources.fs import glob, write_text_file


def new_attempt(root: str, tag: str) -> str:
    """A fresh attempt folder for ``tag`` under ``root`` (not yet created)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{root.rstrip('/')}/{tag}/attempt={stamp}-{uuid.uuid4().hex[:8]}"


MARKER = "_COMMITTED"


def mark_committed(spark: SparkSession, attempt: str) -> None:
    """Record that every output inside ``attempt`` is complete: a small marker
    file, created last, that can only be created once."""
    stamp = dt.datetime.now(dt.timezone.utc).isoformat()
    write_text_file(spark, f"{attempt}/{MARKER}", json.dumps({"committed_at": stamp}))


def committed(spark: SparkSession, root: str, tag: str = "*") -> list[tuple[str, str]]:
    """``(tag, attempt)`` of every committed attempt under ``root``, oldest first."""
    found = []
    for marker in glob(spark, f"{root.rstrip('/')}/{tag}/attempt=*/{MARKER}"):
        attempt = marker.rsplit("/", 1)[0]
        found.append((attempt.rsplit("/", 2)[-2], attempt))
    return sorted(found, key=lambda t: t[1].rsplit("/", 1)[-1])


def newest(spark: SparkSession, root: str, tag: str) -> str | None:
    """The newest committed attempt of ``tag``, or None."""
    found = committed(spark, root, tag)
    return found[-1][1] if found else None


def newest_per_tag(spark: SparkSession, root: str) -> dict[str, str]:
    """The newest committed attempt of every tag."""
    return {tag: attempt for tag, attempt in committed(spark, root)}
