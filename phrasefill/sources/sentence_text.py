"""The sentence table's text export: lines ``(SS:ID,sentence)``.

``SS`` is the salt of the id for the sentence store's bucket count, ``ID`` the
sentence id, and the sentence is everything after the first comma up to the
closing parenthesis, kept as is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasefill.session import shuffle_partitions

# A well-formed export line: '(' two digits ':' digits ',' any text ')'.
LINE_PATTERN = r"(?s)\A\((\d{2}):(\d+),(.*)\)\z"


def parse_sentence_lines(lines: DataFrame) -> DataFrame:
    """Parse every line; adds ``salt``, ``sentence_id``, ``sentence`` and a
    ``reason`` that is null for well-formed lines."""
    line = F.col("line")
    ok = line.rlike(LINE_PATTERN)
    sid = F.regexp_extract(line, LINE_PATTERN, 2).try_cast("bigint")
    reason = (F.when(line.isNull(), F.lit("null"))
              .when(~ok, F.lit("malformed"))
              .when(sid.isNull(), F.lit("id_out_of_range")))
    return lines.select(
        "file", "line",
        F.when(ok, F.regexp_extract(line, LINE_PATTERN, 1)).alias("salt"),
        F.when(ok, sid).alias("sentence_id"),
        F.when(ok, F.regexp_extract(line, LINE_PATTERN, 3)).alias("sentence"),
        reason.alias("reason"))


def read_sentence_text(lines: DataFrame) -> DataFrame:
    """Well-formed sentences: one row per sentence id (a line delivered twice
    counts once; well-formed lines with one id are copies). Columns
    ``sentence_id, salt, sentence``.

    Hash-partitioning on the id spreads the sentences evenly over tasks, which
    also readies them for the n-gram fan-out that follows; copies are dropped
    after that shuffle.
    """
    parsed = (parse_sentence_lines(lines).where(F.col("reason").isNull())
              .select("sentence_id", "salt", "sentence"))
    # An explicit count keeps AQE from merging this shuffle's small output:
    # the tasks after it fan each sentence out into dozens of n-grams.
    parts = shuffle_partitions(lines.sparkSession)
    return parsed.repartition(parts, "sentence_id").dropDuplicates(["sentence_id"])


def malformed_sentence_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not well formed, with their file and a reason."""
    return (parse_sentence_lines(lines).where(F.col("reason").isNotNull())
            .select("file", "line", "reason"))


def format_sentence_line(row_key, sentence) -> F.Column:
    return F.format_string("(%s,%s)", row_key, sentence)


def write_sentence_text(sentences: DataFrame, path: str, buckets: int,
                        mode: str = "errorifexists") -> None:
    """Write ``(row_key, sentence)`` lines, one file per salt bucket, sorted by
    row key. ``sentences`` must have ``salt``, ``row_key`` and ``sentence``."""
    from phrasefill.sources.store import cluster_by_salt

    lines = sentences.select("salt", "row_key",
                             format_sentence_line(F.col("row_key"), F.col("sentence")).alias("value"))
    (cluster_by_salt(lines, buckets, "salt", ("row_key",))
     .select("salt", "value").write.mode(mode).partitionBy("salt").text(path))
