"""Writing Hadoop SequenceFiles with exact key and value types.

Spark's Python writer picks a value's type by its size, so a total of 5 becomes
an IntWritable and one of 5,000,000,000 a LongWritable, which other jobs can't
read as one file. ``SequenceFileSink`` is a data source that goes by the column
types instead: text columns become Text, bigint columns LongWritable and int
columns IntWritable.

    df.select("ngram", "freq").write.format("typed_sequencefile").mode("append").save(folder)

Each task writes one file under a hidden name, which the driver makes visible
once all tasks have succeeded, so tasks may be repeated. Files are read with
``SparkContext.sequenceFile``.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow.fs import FileSystem
from pyspark.sql import Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

FORMAT = "typed_sequencefile"
SYNC_BYTES = 100_000  # a mark at which readers can start stands about this far apart
WRITABLES = {"string": "Text", "bigint": "LongWritable", "int": "IntWritable"}


def variable_length(n: int) -> bytes:
    """A length as Hadoop writes it: one byte up to 127, else the number of bytes, then these."""
    if n <= 127:
        return bytes([n])
    size = (n.bit_length() + 7) // 8
    return bytes([256 - 112 - size]) + n.to_bytes(size)


def text(value: str) -> bytes:
    data = value.encode()
    return variable_length(len(data)) + data


ENCODERS = {"string": text, "bigint": struct.Struct(">q").pack, "int": struct.Struct(">i").pack}


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str


class SequenceFileWriter(DataSourceWriter):
    def __init__(self, folder: str, types: list[str]):
        self.folder, self.types = folder, types

    def _target(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.folder)

    def write(self, rows: Iterator[Row]) -> WrittenFile:
        encode_key, encode_value = (ENCODERS[t] for t in self.types)
        files, folder = self._target()
        files.create_dir(folder, recursive=True)
        name, mark = f"part-{uuid.uuid4().hex}", uuid.uuid4().bytes
        with files.open_output_stream(f"{folder}/_{name}") as out:
            classes = b"".join(text(f"org.apache.hadoop.io.{WRITABLES[t]}") for t in self.types)
            # Version 6, neither records nor blocks compressed, no metadata.
            out.write(b"SEQ\x06" + classes + b"\0\0" + struct.pack(">i", 0) + mark)
            held, size = [], 0
            for key, value in rows:
                key, value = encode_key(key), encode_value(value)
                held += struct.pack(">ii", len(key) + len(value), len(key)), key, value
                size += len(key) + len(value) + 8
                if size >= SYNC_BYTES:
                    out.write(b"".join(held) + struct.pack(">i", -1) + mark)
                    held, size = [], 0
            out.write(b"".join(held))
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        files, folder = self._target()
        for written in filter(None, messages):
            files.move(f"{folder}/_{written.name}", f"{folder}/{written.name}")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Files of a failed job keep their hidden names, which readers skip."""


class SequenceFileSink(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> SequenceFileWriter:
        types = [f.dataType.simpleString() for f in schema]
        if overwrite or len(types) != 2 or not set(types) <= set(WRITABLES):
            raise ValueError(f"needs mode append and two columns of {', '.join(WRITABLES)}, not {types}")
        return SequenceFileWriter(self.options["path"], types)


def register(spark: SparkSession) -> None:
    """Make the format known to a session."""
    spark.dataSource.register(SequenceFileSink)
