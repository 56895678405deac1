"""Small file-system operations through the session's Hadoop configuration, so
they work for any store the cluster mounts (HDFS, object stores, local disk):
existence checks, globbing, and writing or reading a small metadata file
without launching a Spark job."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail before any work if an output path already exists."""
    for p in paths:
        if exists(spark, p):
            raise FileExistsError(f"output path already exists: {p}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (an empty list when none)."""
    fs, hpath = _fs_and_path(spark, pattern)
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return []
    return sorted(str(st.getPath().toString()) for st in statuses)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file holding ``text``; fails if the file exists."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
