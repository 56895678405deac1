"""Raw n-gram records and n-gram totals in their file formats.

Raw records come as tab-separated lines, either in Hadoop SequenceFiles
(``LongWritable`` record number, ``Text`` line), in plain or gzip/bzip2 text,
or already as a Parquet table. Totals are saved as Parquet partitioned by n,
as tab-separated text, or as SequenceFiles of ``Text`` n-gram and
``LongWritable`` count, one folder per n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasefill.sources import fs, sequence_files
from phrasefill.sources.tables import NGRAM_RECORDS

FORMATS = ("parquet", "text", "sequencefile")


def read_raw_ngrams(spark: SparkSession, path: str, fmt: str = "parquet", n: int | None = None,
                    shard: str | None = None) -> DataFrame:
    """Raw records as ``shard, rec_key, n, value``.

    Parquet tables carry all four columns. Text and SequenceFile inputs carry
    only the line, so ``n`` (the n-gram size of the folder) and ``shard`` are
    taken from the arguments or, for the shard, from the file name; the record
    number is the SequenceFile key or, for text, the line's position.
    """
    if fmt == "parquet":
        return spark.read.schema(NGRAM_RECORDS).parquet(path)
    if fmt == "text":
        lines = spark.read.text(path).select(
            F.coalesce(F.lit(shard), F.element_at(F.split(F.input_file_name(), "/"), -1)).alias("shard"),
            F.monotonically_increasing_id().alias("rec_key"), F.col("value"))
    elif fmt == "sequencefile":
        # SequenceFiles have no DataFrame source; the RDD reader decodes them. Record numbers
        # start anew in each file, so each file is a shard of its own.
        files = [f for f in fs.glob(spark, f"{path.rstrip('/')}/*") if f.rsplit("/", 1)[-1][0] not in "._"] or [path]
        rdd = spark.sparkContext.union([
            spark.sparkContext.sequenceFile(f, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
            .map(lambda r, name=f.rsplit("/", 1)[-1]: (name, *r)) for f in files])
        # The Writable classes fix the types, so rows need no check one by one.
        lines = spark.createDataFrame(rdd, "shard string, rec_key bigint, value string", verifySchema=False)
        if shard:
            lines = lines.withColumn("shard", F.concat(F.lit(f"{shard}/"), "shard"))
    else:
        raise ValueError(f"format must be one of {FORMATS}")
    return lines.select("shard", "rec_key", F.lit(n).cast("int").alias("n"), "value")


def write_ngram_counts(totals: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save totals (``n, ngram, freq``); ``path`` must be new."""
    if fmt == "parquet":
        totals.write.partitionBy("n").parquet(path)
    elif fmt == "text":
        (totals.select("n", F.concat_ws("\t", "ngram", F.col("freq").cast("string")).alias("value"))
         .write.partitionBy("n").text(path))
    elif fmt == "sequencefile":
        fs.require_absent(totals.sparkSession, path)
        sequence_files.register(totals.sparkSession)
        for size in sorted(r["n"] for r in totals.select("n").distinct().collect()):
            (totals.where(F.col("n") == size).select("ngram", F.col("freq").cast("bigint"))
             .write.format(sequence_files.FORMAT).mode("append").save(f"{path.rstrip('/')}/n={size}"))
    else:
        raise ValueError(f"format must be one of {FORMATS}")


def read_ngram_counts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load totals saved by ``write_ngram_counts`` as ``n, ngram, freq``."""
    if fmt == "parquet":
        return spark.read.parquet(path).select(F.col("n").cast("int"), "ngram", "freq")
    if fmt == "text":
        raw = spark.read.text(path)
        return raw.select(F.col("n").cast("int"),
                          F.regexp_extract("value", r"\A(.*)\t([^\t]*)\z", 1).alias("ngram"),
                          F.regexp_extract("value", r"\A(.*)\t([^\t]*)\z", 2).cast("bigint").alias("freq"))
    if fmt == "sequencefile":
        parts = []
        for folder in fs.glob(spark, f"{path.rstrip('/')}/n=*"):
            size = int(folder.rstrip("/").rsplit("=", 1)[-1])
            rdd = spark.sparkContext.sequenceFile(folder, "org.apache.hadoop.io.Text",
                                                  "org.apache.hadoop.io.LongWritable")
            parts.append(spark.createDataFrame(rdd, "ngram string, freq bigint", verifySchema=False).select(
                F.lit(size).alias("n"), "ngram", "freq"))
        if not parts:
            raise FileNotFoundError(f"no counts under {path}")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    raise ValueError(f"format must be one of {FORMATS}")
