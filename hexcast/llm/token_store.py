"""Parquet storage for token ids as list columns, laid out for selective and metadata-only reads.

`<path>/tokens` has one file per *shard*, an ascending range of `doc_id`. `<path>/manifest` has one row per shard, with
its offset in the global token stream. The manifest is written last, so a store without one is incomplete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    substring,
)

from hexcast.llm.frames import text_or_empty
from hexcast.llm.tokenizer import SharedTokenizer

_TOKEN_SCHEMA = "doc_id long, shard_start long, n_tokens long, token_ids array<int>"
_MAX_BROADCAST_SHARDS = 2_000_000
_RANGE_BORDER_CHARS = 32


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet encoding settings. Smaller row groups and pages make reads more selective but files slightly larger."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "snappy"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options.

        Format version 2 delta-encodes every integer column without a dictionary. Page indexes are always written.
        """
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding is 'dictionary' or 'delta', not {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


class TokenStore:
    """A tokenized corpus stored at `path`, on any filesystem accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def write(
        self,
        docs: DataFrame,
        tokenizer: SharedTokenizer,
        *,
        end_id: int,
        shards: int | None = None,
        layout: ParquetLayout = ParquetLayout(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> None:
        """Tokenize each full text, append `end_id`, and write the documents in ascending order of their integer id.

        Texts are shuffled once into `shards` range partitions (sized by Spark by default) and tokenized once. A null
        or empty text produces only `end_id`. Null ids sort first, and rows with duplicate ids are all written, ordered
        by text. Empty input produces an empty store. An existing store is never overwritten.
        """

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in batches:
                for rows, token_ids, offsets in tokenizer.encoder().ids(
                    batch["text"], end_id
                ):
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][rows],
                            "shard_start": tokens_written + offsets[:-1],
                            "n_tokens": offsets[1:] - offsets[:-1],
                            "token_ids": pa.ListArray.from_arrays(offsets, token_ids),
                        }
                    )
                    tokens_written += len(token_ids)

        texts_df = docs.select(
            col(id_col).cast("long").alias("doc_id"),
            text_or_empty(text_col).alias("text"),
        )
        # Include a text prefix in the range key so that a skewed id, such as null, is spread across shards.
        range_keys = "doc_id", substring("text", 1, _RANGE_BORDER_CHARS)
        partitioned_df = (
            texts_df.repartitionByRange(shards, *range_keys)
            if shards
            else texts_df.repartitionByRange(*range_keys)
        )
        encoded_df = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
            encode_shard, _TOKEN_SCHEMA
        )
        writer = encoded_df.withColumn("shard", spark_partition_id()).write.options(
            **layout.writer_options()
        )
        writer.parquet(f"{self.path}/tokens")
        self._write_manifest(tokenizer.name, end_id)

    def manifest(self) -> DataFrame:
        """Return one row per shard with its id range, document and token counts, `start`, tokenizer and end id."""
        return self._spark.read.parquet(f"{self.path}/manifest")

    def read(self) -> DataFrame:
        """Return `doc_id`, `start` (the global token offset), `n_tokens` and `token_ids` for each document.

        Filters on `doc_id` skip row groups and pages, and no token data is read unless `token_ids` is selected.
        """
        return self._placed(self._tokens())

    def read_range(self, start: int, end: int) -> DataFrame:
        """Return the documents overlapping the global token range `[start, end)`, trimmed to that range.

        The schema matches that of `read`.
        """
        overlaps = (
            (col("start") < end)
            & (col("start") + col("n_tokens") > start)
            & lit(start < end)
        )
        min_shard, max_shard = (
            self.manifest().filter(overlaps).agg(F.min("shard"), F.max("shard")).first()
        )
        overlapping_df = self._placed(
            self._tokens().filter(col("shard").between(min_shard, max_shard))
        ).filter(overlaps)
        slice_start = greatest("start", lit(start))
        n_tokens = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        token_ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            n_tokens.cast("int"),
        )
        return overlapping_df.select(
            "doc_id",
            slice_start.alias("start"),
            n_tokens.alias("n_tokens"),
            token_ids.alias("token_ids"),
        )

    def _tokens(self) -> DataFrame:
        return self._spark.read.schema(f"{_TOKEN_SCHEMA}, shard int").parquet(
            f"{self.path}/tokens"
        )

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        shard_offsets_df = self.manifest().select("shard", "start")
        if shard_offsets_df.count() <= _MAX_BROADCAST_SHARDS:
            shard_offsets_df = broadcast(shard_offsets_df)
        start = (col("start") + col("shard_start")).alias("start")
        return tokens_df.join(shard_offsets_df, "shard").select(
            "doc_id", start, "n_tokens", "token_ids"
        )

    def _write_manifest(self, tokenizer_name: str, end_id: int) -> None:
        shard_stats_df = (
            self._tokens()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                count("*").alias("n_docs"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
        # The unpartitioned window runs in a single task, but only processes one row per shard.
        start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        manifest_df = shard_stats_df.withColumns(
            {"start": start, "tokenizer": lit(tokenizer_name), "end_id": lit(end_id)}
        )
        manifest_df.write.parquet(f"{self.path}/manifest")
