"""A namespace is a directory or catalog schema of tables. A job's source and output namespaces may be the same."""

import hashlib
import json
import logging
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from hexcast.domain import CELL_KEY
from hexcast.session import get_external_key
from hexcast.sources import files, schemas
from hexcast.sources.catalog import CatalogTable
from hexcast.sources.files import Journal
from hexcast.sources.scratch import scratch_path
from hexcast.sources.table import Table

CATALOG_PREFIX = "catalog:"

log = logging.getLogger("hexcast")


class Namespace:
    """A collection of tables under `path`.

    A table name resolves to the versioned `Table` that jobs write at `<path>/<name>`, falling back to plain Parquet:
    `<path>/<name>.feed` for feeds that jobs append to, or `<path>/<name>.parquet` for external data. A path such as
    `catalog:prod.radio` refers to the tables in that schema of the session catalog.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._schema = (
            self.path.removeprefix(CATALOG_PREFIX)
            if self.path.startswith(CATALOG_PREFIX)
            else None
        )
        # List each plain Parquet table once, so all steps of a job see the same files even as new ones arrive.
        self._scan = cache(lambda name: spark.read.parquet(self._parquet_path(name)))

    @classmethod
    def for_output(cls, spark: SparkSession, path: str | None) -> "Namespace":
        """Return the output namespace at `path`, defaulting to a new, empty one in the shared scratch directory."""
        namespace = cls(spark, path or scratch_path(spark, "output"))
        if namespace._schema:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace._schema}")
        log.info("writing to %s", namespace.path)
        return namespace

    def table(self, name: str) -> Table:
        """Return the versioned table with this name, whether or not it has been written yet."""
        if self._schema:
            return CatalogTable(
                self.spark, f"{self._folder}/{name}", f"{self._schema}.{name}"
            )
        return self.working_table(name)

    def working_table(self, name: str) -> Table:
        """Return a table for a job's internal state. It is not registered in the catalog."""
        return Table(self.spark, f"{self._folder}/{name}")

    def append_to_feed(self, name: str, df: DataFrame) -> None:
        """Append rows to a table that can be read as a stream. An interrupted write may leave partial data."""
        if self._schema:
            df.write.saveAsTable(f"{self._schema}.{name}", mode="append")
        else:
            df.write.parquet(f"{self.path}/{name}.feed", mode="append")
            self._scan.cache_clear()

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        if self._schema:
            return self.spark.catalog.tableExists(f"{self._schema}.{name}")
        return self.table(name).exists() or files.exists(
            self.spark, self._parquet_path(name)
        )

    def get_property(self, table_name: str, property_name: str):
        """Return a property set by the job that wrote the table, or None for an externally written table."""
        return self.table(table_name).get_property(property_name)

    def state_of(self, name: str) -> str | None:
        """Return a fingerprint that changes on every write to the table, or None if the table does not exist."""
        if version := self.table(name).version():
            return f"{version.folder}:{version.last_write}"
        if not self.has(name):
            return None
        paths = sorted(self.read(name).inputFiles())
        # Include the modification time because a single-file table is overwritten under the same file name.
        mtimes = [str(files.modified_at(self.spark, path)) for path in paths[:1]]
        return hashlib.sha256("\n".join(paths + mtimes).encode()).hexdigest()

    def read(self, name: str) -> DataFrame:
        """Read a table and enforce its declared schema, if any. Fails immediately if a column is missing."""
        if self._schema:
            df = self.spark.table(f"{self._schema}.{name}")
        elif self.table(name).exists():
            df = self.table(name).read()
        else:
            df = self._scan(name)
        return self._conformed(df, name)

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a plain Parquet table or a feed as a file stream, using its declared schema."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._schema:
            return self._conformed(reader.table(f"{self._schema}.{name}"), name)
        path = self._parquet_path(name)
        key = get_external_key(self.spark)
        if files.has_content(self.spark, path):
            # Validate up front: with an explicit schema, Spark would read a missing column as nulls.
            self._conformed(self._scan(name), name)
            key = CELL_KEY if CELL_KEY in self._scan(name).columns else key
        if not files.is_folder(self.spark, path):
            # A file stream requires a directory or a glob, so pass a single file as a glob.
            path = f"{self.path}/{{{name}.parquet}}"
        return (
            reader.schema(schemas.get_declared_schema(name, key))
            .parquet(path)
            .withColumnRenamed(key, CELL_KEY)
        )

    def journal(self, name: str) -> Journal:
        """Return the journal with this name, stored alongside the tables."""
        return Journal(self.spark, f"{self._folder}/_journals/{name}")

    def report(self, job_name: str, metrics: dict) -> None:
        """Log a job's metrics and append them to the journal named after the job."""
        log.info("%s: %s", job_name, json.dumps(metrics))
        self.journal(job_name).add(metrics)

    @cached_property
    def _folder(self) -> str:
        return (
            f"{self.spark.catalog.getDatabase(self._schema).locationUri}/hexcast"
            if self._schema
            else self.path
        )

    def _conformed(self, df: DataFrame, name: str) -> DataFrame:
        if CELL_KEY not in df.columns:
            df = df.withColumnRenamed(get_external_key(self.spark), CELL_KEY)
        return (
            schemas.conform_to_schema(df, name) if name in schemas.TABLE_SCHEMAS else df
        )

    def _parquet_path(self, name: str) -> str:
        feed_path = f"{self.path}/{name}.feed"
        return (
            feed_path
            if files.exists(self.spark, feed_path)
            else f"{self.path}/{name}.parquet"
        )
