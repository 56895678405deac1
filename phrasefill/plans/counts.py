"""Count ingestion: raw yearly n-gram records to totals per (n, ngram)."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasefill.operators.counts import ngram_totals, parse_ngram_records, rejected_records, sum_ngram_counts
from phrasefill.sources.commits import committed, mark_committed, new_attempt
from phrasefill.sources.fs import glob
from phrasefill.sources.ngram_files import read_ngram_counts, read_raw_ngrams, write_ngram_counts
from phrasefill.sources.tables import NGRAM_RECORDS

ALL = "all"


def load_records(spark: SparkSession, records) -> DataFrame:
    if isinstance(records, DataFrame):
        return records
    return spark.read.schema(NGRAM_RECORDS).parquet(records)


def run_ngram_count_ingestion(spark: SparkSession, records, out_path: str, n: int | None = None,
                              quarantine_path: str | None = None) -> DataFrame:
    """Total the records of every shard (or of size ``n`` only) into a new
    committed attempt under ``out_path``, partitioned by n.

    Nothing is overwritten: a rerun writes a new attempt, and readers
    (``read_totals``) see the newest committed totals for each n, so a rerun
    replaces the output whole and a stopped run is never half-visible.
    Unusable records go to ``quarantine_path`` when given.
    """
    df = load_records(spark, records)
    if n is not None:
        df = df.where(F.col("n") == n)
    tag = ALL if n is None else f"n={n}"
    attempt = new_attempt(out_path, tag)
    ngram_totals(df).write.partitionBy("n").parquet(attempt)
    if quarantine_path:
        q_attempt = new_attempt(quarantine_path, tag)
        rejected_records(df).write.parquet(q_attempt)
        mark_committed(spark, q_attempt)
    mark_committed(spark, attempt)
    return read_totals(spark, out_path)


def run_ngram_file_counts(spark: SparkSession, in_path: str, out_path: str) -> DataFrame:
    """Total raw n-gram SequenceFiles and save the totals as SequenceFiles.

    ``in_path`` has a folder ``n=<size>`` of raw files per n-gram size. Every
    record counts, whatever its key. ``out_path`` must be new and gets a folder
    ``n=<size>`` of n-gram and total per size. Returns what was saved, read back.
    """
    folders = glob(spark, f"{in_path.rstrip('/')}/n=*")
    if not folders:
        raise FileNotFoundError(f"no folders of raw files under {in_path}")
    raw = [read_raw_ngrams(spark, f, "sequencefile", int(f.rsplit("=", 1)[-1])) for f in folders]
    records = raw[0]
    for more in raw[1:]:
        records = records.unionByName(more)
    # Saved once: the sink runs one job per size.
    attempt = new_attempt(f"{out_path.rstrip('/')}_work", "totals")
    sum_ngram_counts(parse_ngram_records(records)).write.partitionBy("n").parquet(attempt)
    write_ngram_counts(spark.read.parquet(attempt), out_path, "sequencefile")
    return read_ngram_counts(spark, out_path, "sequencefile")


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The current totals: the newest full run, with any newer single-n runs
    replacing their n."""
    base, single = None, {}
    for tag, attempt in committed(spark, path):
        if tag == ALL:
            base, single = attempt, {}
        else:
            single[int(tag.split("=", 1)[1])] = attempt
    parts = []
    if base is not None:
        full = spark.read.parquet(base)
        parts.append(full.where(~F.col("n").isin(list(single))) if single else full)
    parts.extend(spark.read.parquet(a) for a in single.values())
    if not parts:
        raise FileNotFoundError(f"no committed totals under {path}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("n").cast("int"), "ngram", "freq")


def main(argv=None):
    p = argparse.ArgumentParser(description="Total book n-gram counts per n-gram")
    p.add_argument("--records", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--n", type=int)
    p.add_argument("--quarantine")
    a = p.parse_args(argv)
    from phrasefill.session import build_session
    spark = build_session()
    run_ngram_count_ingestion(spark, a.records, a.out, a.n, a.quarantine)


if __name__ == "__main__":
    main()
