"""Versioned output tables that remain readable during writes.

Overwriting a Parquet directory deletes it first, so an interrupted job loses the table. Here each write goes to its
own Parquet partition, `_write=N`, and becomes visible only once a small version manifest is committed. The manifest
does not grow with the table's history, and no files are ever deleted.
"""

import dataclasses
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    size,
    struct,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from hexcast.functions.keys import any_null
from hexcast.sources import files
from hexcast.sources.files import Journal
from hexcast.sources.schemas import create_empty_df

_ROWS, _UPSERTS = "rows", "upserts"
_WRITE = "_write"
_DELETED = "_deleted"
_RANK = "_rank"
_WRITE_OPTIONS = {"json": {"ignoreNullFields": "false"}}

# Up to this many partitions are read directly by path; above that, the whole table is listed.
_MAX_NAMED_PARTITIONS = 1_000


class KeyViolation(ValueError):
    """Raised when rows written to a keyed table have a null or duplicate key."""


@dataclass(frozen=True)
class Version:
    """A table snapshot: the writes in `folder` up to `last_write`, excluding the `abandoned` ranges of write IDs.

    `upserts` is the number of writes merged into the base rows by key on read, and `upserted_rows` is their row count.
    """

    number: int
    schema: dict
    key: list[str] = field(default_factory=list)
    description: str = ""
    file_format: str = "parquet"
    partition_by: str | None = None
    properties: dict = field(default_factory=dict)
    folder: str = field(default_factory=lambda: uuid.uuid4().hex)
    last_write: int = 0
    abandoned: list[list[int]] = field(default_factory=list)
    base_rows: int = 0
    upserts: int = 0
    upserted_rows: int = 0


def require_unique_key(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise `KeyViolation` if `rows` contains a null or duplicate key."""
    nulls, duplicates = (
        rows.groupBy(*key)
        .count()
        .agg(count_if(any_null(key)), count_if(col("count") > 1))
        .first()
    )
    if nulls or duplicates:
        raise KeyViolation(
            f"key ({', '.join(key)}) has {nulls} null and {duplicates} repeated values"
        )


def in_few_files(rows: DataFrame) -> DataFrame:
    """Rebalance partitions before a write to avoid producing one small file per task."""
    return rows.hint("rebalance")


def range_partition_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition and sort by key, so files hold disjoint key ranges and a point lookup reads one page."""
    return rows.repartitionByRange(*key).sortWithinPartitions(*key)


class Table:
    """A versioned table stored in a directory. Only one writer at a time is supported.

    Keyword `properties` passed to a write are committed in the same manifest as its rows. This lets a job record
    its progress, such as a streaming batch ID, atomically with the data.

    A keyed table rejects null and duplicate keys. Set `grouped` for rows already grouped by the key to skip the
    duplicate check and its shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, max_upserts: int = 16):
        self.spark = spark
        self.path = path
        self._max_upserts = max_upserts
        self._versions = Journal(spark, f"{path}/_versions")

    def version(self, number: int | None = None) -> Version | None:
        """Return the given version, defaulting to the current one, or None if the table was never written."""
        manifest = self._versions.read(number)
        return Version(**manifest) if manifest else None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions.last_number() > 0

    def get_property(self, name: str, default=None):
        """Return the current value of the table property `name`, or `default` if it is not set."""
        current = self.version()
        return current.properties.get(name, default) if current else default

    def read(self, number: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one. Later writes do not affect the result."""
        return self._rows_of(self._existing(number))

    def read_partitions(self, batch_df: DataFrame) -> DataFrame:
        """Read the current rows of the partitions present in `batch_df`, without listing or opening the others.

        Falls back to a full scan if the batch spans more than `_MAX_NAMED_PARTITIONS` partitions.
        """
        version = self._existing()
        partitions = [
            value
            for (value,) in batch_df.select(version.partition_by)
            .distinct()
            .take(_MAX_NAMED_PARTITIONS + 1)
        ]
        return self._rows_of(
            version, partitions if len(partitions) <= _MAX_NAMED_PARTITIONS else None
        )

    def create_if_absent(
        self,
        schema: StructType,
        key: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> "Table":
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._commit(
                Version(1, schema.jsonValue(), list(key), partition_by=partition_by)
            )
        return self

    def replace(
        self,
        rows: DataFrame,
        key: Sequence[str] = (),
        description: str = "",
        file_format: str = "parquet",
        partition_by: str | None = None,
        grouped: bool = False,
        **properties,
    ) -> "Table":
        """Replace the table's data and schema. `partition_by` is a non-null integer column derived from the key."""
        number = self._versions.last_number() + 1
        schema = rows.schema.jsonValue()
        version = Version(
            number,
            schema,
            list(key),
            description,
            file_format,
            partition_by,
            properties,
        )
        version = dataclasses.replace(
            version, base_rows=self._write(rows, version, _ROWS)
        )
        if key and not grouped:
            require_unique_key(self._rows_of(version), key)
        return self._commit(version)

    def append(self, rows: DataFrame, **properties) -> "Table":
        """Append rows. In a keyed table, their keys must not already exist."""
        version = self._successor(properties)
        if version.upserts:
            raise ValueError(
                f"{self.path} has taken upserts, so new keys must be upserted too"
            )
        row_count = self._write(
            rows.select(StructType.fromJson(version.schema).names), version, _ROWS
        )
        if version.key:
            require_unique_key(self._rows_of(version), version.key)
        return self._commit(
            dataclasses.replace(version, base_rows=version.base_rows + row_count)
        )

    def upsert(
        self,
        rows: DataFrame,
        delete_where: Column | None = None,
        rank_by: Sequence[str] = (),
        grouped: bool = False,
        **properties,
    ) -> "Table":
        """Upsert `rows` by key, and delete the keys of rows that match `delete_where`.

        The latest upsert for each key wins or, with `rank_by`, the one with the highest values in these integer
        columns, regardless of write order. Only the given rows are read and written. Compaction waits until the upserts
        contain as many rows as the base data, so it never rewrites more than twice the number of upserted rows.
        """
        version = self._successor(properties)
        if not version.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        is_deleted = (
            lit(False) if delete_where is None else coalesce(delete_where, lit(False))
        )
        meta_cols = is_deleted.alias(_DELETED), array(*rank_by).cast(
            "array<long>"
        ).alias(_RANK)
        row_count = self._write(
            rows.select(*StructType.fromJson(version.schema).names, *meta_cols),
            version,
            _UPSERTS,
        )
        if not row_count and not properties:
            return self
        if not grouped:
            require_unique_key(
                self._scan(version, _UPSERTS, last_only=True), version.key
            )
        version = dataclasses.replace(
            version,
            upserts=version.upserts + 1,
            upserted_rows=version.upserted_rows + row_count,
        )
        needs_compaction = (
            version.upserts > self._max_upserts
            and version.upserted_rows >= version.base_rows
        )
        return self._commit(self._compacted(version) if needs_compaction else version)

    def compact(self) -> "Table":
        """Rewrite the current rows as a single write. A keyed table is range-partitioned by key."""
        current = self._existing()
        return self._commit(
            self._compacted(dataclasses.replace(current, number=current.number + 1))
        )

    def restore(self, number: int) -> "Table":
        """Restore the table to an earlier version."""
        latest_number = self._versions.last_number()
        if number == latest_number:
            return self
        return self._commit(
            dataclasses.replace(self._existing(number), number=latest_number + 1)
        )

    def _existing(self, number: int | None = None) -> Version:
        version = self.version(number)
        if version is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return version

    def _successor(self, properties: dict) -> Version:
        """Build the next version, reserving a write ID no earlier attempt used. Skipped IDs are marked abandoned."""
        current = self._existing()
        attempts = Journal(self.spark, f"{self.path}/{current.folder}/_attempts")
        write_id = attempts.last_number() + 1
        attempts.add({}, write_id)
        skipped_ranges = (
            [[current.last_write + 1, write_id - 1]]
            if write_id > current.last_write + 1
            else []
        )
        return dataclasses.replace(
            current,
            number=current.number + 1,
            last_write=write_id,
            abandoned=current.abandoned + skipped_ranges,
            properties=current.properties | properties,
        )

    def _compacted(self, old: Version) -> Version:
        metadata = (
            old.schema,
            old.key,
            old.description,
            old.file_format,
            old.partition_by,
            old.properties,
        )
        new = Version(old.number, *metadata)
        df = (
            range_partition_by_key(self._rows_of(old), old.key)
            if old.key and not old.partition_by
            else self._rows_of(old)
        )
        # Retain ranked upserts, including tombstones, so a late-arriving upsert with a lower rank is still ignored.
        ranked_count = old.upserts and self._write(
            self._winners(old).filter(size(_RANK) > 0).drop(_WRITE), new, _UPSERTS
        )
        return dataclasses.replace(
            new,
            base_rows=self._write(df, new, _ROWS) + ranked_count,
            upserts=min(ranked_count, 1),
        )

    def _commit(self, version: Version) -> "Table":
        self._versions.add(dataclasses.asdict(version), version.number)
        return self

    def _location(self, version: Version, subdir: str = _ROWS) -> str:
        """Return the path of the last write to an unpartitioned table."""
        return f"{self.path}/{version.folder}/{subdir}/{_WRITE}={version.last_write}"

    def _write(self, rows: DataFrame, version: Version, subdir: str) -> int:
        """Save `rows` as the last write of `version` and return the row count."""
        if version.partition_by:
            rows = rows.hint("rebalance", version.partition_by).withColumn(
                _WRITE, lit(version.last_write)
            )
        metrics = Observation()
        has_null_key = any_null(version.key) if version.key else lit(False)
        writer = rows.observe(
            metrics, count("*").alias("rows"), count_if(has_null_key).alias("null")
        ).write
        writer = writer.format(version.file_format).options(
            **_WRITE_OPTIONS.get(version.file_format, {})
        )
        if version.partition_by:
            writer.mode("append").partitionBy(version.partition_by, _WRITE).save(
                f"{self.path}/{version.folder}/{subdir}"
            )
        else:
            writer.save(self._location(version, subdir))
        if metrics.get["null"]:
            raise KeyViolation(
                f"key ({', '.join(version.key)}) is null in {metrics.get['null']} rows"
            )
        return metrics.get["rows"]

    def _scan(
        self,
        version: Version,
        subdir: str,
        partitions: list | None = None,
        last_only: bool = False,
    ) -> DataFrame:
        root = f"{self.path}/{version.folder}/{subdir}"
        schema = StructType.fromJson(version.schema)
        if subdir == _UPSERTS:
            schema = schema.add(_DELETED, "boolean").add(_RANK, ArrayType(LongType()))
        schema = schema.add(_WRITE, "long")
        paths = (
            [root]
            if partitions is None
            else [f"{root}/{version.partition_by}={value}" for value in partitions]
        )
        if last_only and not version.partition_by:
            paths = [self._location(version, subdir)]
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return create_empty_df(self.spark, schema)
        is_visible = col(_WRITE).between(
            version.last_write if last_only else 0, version.last_write
        )
        for first, last in version.abandoned:
            is_visible &= ~col(_WRITE).between(first, last)
        df = self.spark.read.load(paths, version.file_format, schema, basePath=root)
        return df.filter(is_visible).select(schema.names)

    def _winners(self, version: Version, partitions: list | None = None) -> DataFrame:
        """Return the highest-ranked upsert for each key, breaking ties by the latest write."""
        upserts_df = self._scan(version, _UPSERTS, partitions)
        if version.upserts == 1:
            return upserts_df
        values = struct(
            *(name for name in upserts_df.columns if name not in version.key)
        )
        deduped_df = upserts_df.groupBy(*version.key).agg(
            max_by(values, struct(_RANK, _WRITE)).alias("values")
        )
        return deduped_df.select(*version.key, "values.*")

    def _rows_of(self, version: Version, partitions: list | None = None) -> DataFrame:
        base_df = self._scan(version, _ROWS, partitions).drop(_WRITE)
        if not version.upserts:
            return base_df
        upserts_df = self._winners(version, partitions)
        unchanged_df = base_df.join(
            upserts_df.select(*version.key), version.key, "left_anti"
        )
        return (
            upserts_df.filter(~col(_DELETED))
            .select(base_df.columns)
            .unionByName(unchanged_df)
        )
