"""Helpers for small files on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

import json
import uuid
from bisect import bisect_left
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. The path must exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def modified_at(spark: SparkSession, uri: str) -> int:
    """Return the modification time, in epoch milliseconds, for a file URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getModificationTime()


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file or a non-empty directory. The path must exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.listStatusIterator(hadoop_path).hasNext()


class Journal:
    """An append-only directory of JSON entries, numbered from 1. Entries are written atomically and are immutable.

    Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if there is none. Binary search avoids listing a long journal."""

        def is_unused(number: int) -> bool:
            return not exists(self._spark, self._file(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def read(self, number: int | None = None) -> dict | None:
        """Read entry `number`, defaulting to the latest. Returns None for an empty journal."""
        number = self.last_number() if number is None else number
        if number == 0:
            return None
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._file(number))
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, entry: dict, number: int | None = None) -> None:
        """Append an entry. With an explicit `number`, the call fails if another writer has already used it."""
        entry_path = self._file(number or self.last_number() + 1)
        fs, hadoop_path = resolve_hadoop_path(self._spark, entry_path)
        _, temp_path = resolve_hadoop_path(
            self._spark, f"{self.path}/{uuid.uuid4().hex}.draft"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(entry, indent=1).encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"{entry_path} was written by someone else")

    def _file(self, number: int) -> str:
        return f"{self.path}/{number:010d}.json"
