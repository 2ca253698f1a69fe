"""Shared streaming utilities: message deduplication, query execution and idempotent batch writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from hexcast.session import is_local_mode
from hexcast.sources import Table
from hexcast.sources.schemas import create_empty_df
from hexcast.sources.scratch import temporary_steps

# State grows unbounded without a watermark, so store it on disk. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark batch IDs start at 0.
_INITIAL_BATCH_ID = -1


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and batch size options for a streaming job.

    By default the job processes all available data and returns. If `every` is set to an interval such as
    "1 minute", it runs until stopped. `files_per_batch` limits the size of a micro-batch.
    """

    files_per_batch: int | None = None
    every: str | None = None


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a restart, Spark may replay the last batch with the same `id`."""

    rows: DataFrame
    id: int

    def append(
        self, table: Table, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append `rows` to `table`, unless this batch has already been committed to it."""
        if self._is_new_to(
            table.create_if_absent(rows.schema, partition_by=partition_by)
        ):
            table.append(rows, batch_id=self.id)

    def upsert(self, table: Table, rows: DataFrame, key: list[str]) -> None:
        """Upsert `rows` (one per key) into `table`, unless this batch has already been committed to it."""
        if self._is_new_to(table.create_if_absent(rows.schema, key)):
            table.upsert(rows, grouped=True, batch_id=self.id)

    @contextmanager
    def cached(self) -> Iterator[DataFrame]:
        """Cache the batch's rows for repeated reads and unpersist them on exit."""
        try:
            self.rows.persist().count()
            yield self.rows
        finally:
            self.rows.unpersist()

    def _is_new_to(self, table: Table) -> bool:
        if self.id > table.get_property("batch_id", _INITIAL_BATCH_ID):
            return True
        # Spark only commits state as a batch is read, so even a replayed batch must be fully consumed.
        self.rows.write.format("noop").mode("append").save()
        return False


def dedupe_messages(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate messages by ID, regardless of how often or how late they are redelivered."""

    @arrow_udf("boolean")
    def is_first_in_arrow_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    # Pre-filter to limit skew: streaming `dropDuplicates` would shuffle every copy of an ID to the same task.
    return stream.filter(
        is_first_in_arrow_batch.asNondeterministic()(id_col)
    ).dropDuplicates([id_col])


def run_foreach_batch(
    table: Table,
    stream: DataFrame,
    handler: Callable[[Batch], None],
    trigger: TriggerOptions,
    mode: str = "append",
) -> DataFrame:
    """Pass each micro-batch of `stream` to `handler`, which writes it to `table`, and return the table's rows.

    The checkpoint (offsets and state) is stored in the table's directory, so they are moved or dropped together.
    """
    spark = stream.sparkSession

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with temporary_steps(spark):
            handler(Batch(rows, batch_id))

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    with _state_settings(spark):
        query = writer.start(checkpointLocation=f"{table.path}/_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        # No data has arrived yet, so create an empty table.
        process_batch(create_empty_df(spark, stream.schema), _INITIAL_BATCH_ID)
    return table.read()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings, so that a query can copy them at startup."""
    settings = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each partition opens its own state store, and Spark's default of 200 is excessive on a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
