"""Book n-gram counts: parse raw yearly records and total them.

A raw record's value is tab-separated: n-gram, year, match count, page count,
volume count. Runs of tabs collapse, trailing tabs are removed, and records of
fewer than three fields are unusable. Rows equal in ``(shard, rec_key)`` are
one record delivered twice and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from phrasefill.functions import is_alpha_ngram


def _fields():
    """The value's fields: trailing tabs dropped, runs of tabs collapsed.

    Splitting on a single tab takes Java's fast path (no regular expression
    per row); dropping the empty strings collapses runs and removes trailing
    tabs, and a leading tab keeps its empty first field.
    """
    value = F.col("value")
    parts = F.array_remove(F.split(value, "\t"), "")
    return F.when(value.startswith("\t"), F.concat(F.array(F.lit("")), parts)).otherwise(parts)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity ``(shard, rec_key)``.

    Rows are first hash-partitioned on the record identity, which spreads
    evenly even when one n-gram holds a large share of the records; the
    de-duplication then runs after that shuffle, as a hash aggregate over the
    whole row (a record delivered twice arrives as identical rows). Copies are
    rarely in the same input split, so de-duplicating before the shuffle would
    only add work.
    """
    return records.select("shard", "rec_key", "n", "value").repartition("shard", "rec_key").distinct()


def classify_records(records: DataFrame) -> DataFrame:
    """Adds ``fields`` and ``reason`` ('null', 'short', or null when usable)."""
    # A generated column is computed once per record; a projected one would be
    # copied into every later filter and column that reads it.
    split = records.select("*", F.inline(F.array(F.struct(_fields().alias("fields")))))
    return split.withColumn("reason", F.when(F.col("value").isNull(), F.lit("null"))
                            .when(F.size("fields") < 3, F.lit("short")))


def _checked_count(text, on_error: str):
    """The count field as bigint; a non-integer fails the job (``"fail"``) or
    becomes null (``"drop"``)."""
    parsed = F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
    if on_error == "drop":
        return parsed
    return F.when(parsed.isNull(), F.raise_error(F.concat(
        F.lit("bad match count in record "), F.col("shard"), F.lit("/"),
        F.col("rec_key").cast("string"), F.lit(": "), F.coalesce(text, F.lit(""))))
    ).otherwise(parsed)


def parse_ngram_records(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """Usable records as ``shard, rec_key, n, ngram, year, count``.

    The count must be a base-10 integer. With ``on_error="fail"`` (the default)
    any other count text stops the job with an error naming the record; with
    ``on_error="drop"`` such records are left out.
    Duplicated records are not removed here; see ``distinct_records``.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    kept = classify_records(records).where(F.col("reason").isNull())
    count = _checked_count(F.get(F.col("fields"), 2), on_error)
    # Reading the n-gram checks the count as well, so a filter on the n-gram or
    # an unused count column cannot let a bad record pass.
    ngram = F.when(count.isNotNull(), F.get(F.col("fields"), 0))
    out = kept.select("shard", "rec_key", "n", ngram.alias("ngram"),
                      F.get(F.col("fields"), 1).try_cast("int").alias("year"), count.alias("count"))
    return out.where(F.col("count").isNotNull()) if on_error == "drop" else out


def rejected_records(records: DataFrame) -> DataFrame:
    """Records the count job cannot use: ``shard, rec_key, value, reason``.

    Rejects are few, so they are filtered from the raw input first and only
    they are de-duplicated.
    """
    rejected = (classify_records(records).where(F.col("reason").isNotNull())
                .select("shard", "rec_key", "value", "reason"))
    return rejected.dropDuplicates(["shard", "rec_key"])


def sum_ngram_counts(parsed: DataFrame, by_n: bool = True) -> DataFrame:
    """Total match counts per n-gram (and per n when ``by_n``).

    Partial aggregation runs before the shuffle, so even an n-gram that holds a
    tenth of all records sends only one row per map task.
    """
    keys = ["n", "ngram"] if by_n else ["ngram"]
    return parsed.groupBy(*keys).agg(F.sum("count").alias("freq"))


def distinct_counts(parsed: DataFrame) -> DataFrame:
    """Parsed records once per ``(shard, rec_key)``. Only the short parsed
    columns are shuffled, not the raw values."""
    return (parsed.select("shard", "rec_key", "n", "ngram", "count")
            .repartition("shard", "rec_key").distinct())


def ngram_totals(records: DataFrame, by_n: bool = True, on_error: str = "fail") -> DataFrame:
    """Raw records to totals: parse, de-duplicate, sum."""
    return sum_ngram_counts(distinct_counts(parse_ngram_records(records, on_error)), by_n)


def filter_alpha_ngrams(totals: DataFrame, strict: bool = False) -> DataFrame:
    """Keep n-grams made only of letters (the A..z range) and white space."""
    return totals.where(is_alpha_ngram(F.col("ngram"), strict))


def alpha_totals(records: DataFrame, strict: bool = False) -> DataFrame:
    """Letters-only totals summed over all n: ``ngram, freq``.

    The letters-only test is a property of the n-gram text, so it runs before
    the first shuffle and drops unusable n-grams early.
    """
    parsed = parse_ngram_records(records).where(is_alpha_ngram(F.col("ngram"), strict))
    return sum_ngram_counts(distinct_counts(parsed), by_n=False)


def per_n_summary(records: DataFrame) -> DataFrame:
    """Per value of n: distinct records, rejected ones, distinct n-grams among
    kept records and their total count, in one pass over the records.

    Rejected records group under a null n-gram, so counting the non-null
    n-gram groups gives the distinct kept n-grams."""
    classified = classify_records(distinct_records(records))
    kept = F.col("reason").isNull()
    rows = classified.select(
        "n", "reason",
        F.when(kept, F.get(F.col("fields"), 0)).alias("ngram"),
        F.when(kept, _checked_count(F.get(F.col("fields"), 2), "fail")).alias("count"))
    per_ngram = rows.groupBy("n", "ngram").agg(
        F.count(F.lit(1)).alias("recs"), F.count("reason").alias("rej"), F.sum("count").alias("freq"))
    return per_ngram.groupBy("n").agg(
        F.sum("recs").cast("bigint").alias("n_records"),
        F.sum("rej").cast("bigint").alias("n_rejected"),
        F.count("ngram").cast("bigint").alias("n_ngrams"),
        F.sum("freq").cast("bigint").alias("total_freq")).select(
        F.col("n").cast("int"), "n_records", "n_rejected", "n_ngrams", "total_freq")


def usage_years(records: DataFrame) -> DataFrame:
    """When books used each letters-only n-gram: ``ngram, freq, first_year,
    last_year, median_year``.

    ``median_year`` is the first year by which at least half of all occurrences
    had appeared. Records are summed per year before the window, so even a
    common n-gram reaches it as one row per year.
    """
    parsed = parse_ngram_records(records).where(is_alpha_ngram(F.col("ngram")))
    yearly = (parsed.repartition("shard", "rec_key").distinct()
              .groupBy("ngram", "year").agg(F.sum("count").alias("count")))
    ngram = Window.partitionBy("ngram")
    upto = F.sum("count").over(ngram.orderBy("year"))
    total = F.sum("count").over(ngram)
    return (yearly.select("*", upto.alias("upto"), total.alias("freq")).groupBy("ngram").agg(
        F.first("freq").alias("freq"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min(F.when(F.col("upto") >= F.col("freq") - F.col("upto"), F.col("year"))).alias("median_year")))
