"""Packing of tokenised documents into fixed-length training sequences, with little padding and few document splits.

Each document fills as many full sequences as possible; the remainder is its *tail*. The histogram of tail sizes defines
a cutting-stock problem whose patterns have slots of given sizes. The n-th tail of a size is assigned the n-th such slot.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from hexcast.llm.cutting_stock import PlacementRun, plan_runs
from hexcast.llm.frames import text_or_empty, checkpoint_to_scratch
from hexcast.llm.text import concat_ranges
from hexcast.llm.tokenizer import SharedTokenizer

_PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens")


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    *,
    sequence_length: int = 1024,
    end_id: int = 0,
    max_waste: float = 0.03,
    size_classes: int = 256,
    rank_buckets: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text without truncation, append `end_id`, and pack the token ids. Returns one row per sequence:

    - `sequence_id`: unique, but not consecutive;
    - `token_ids`: `sequence_length` little-endian unsigned ids of `id_bytes` bytes each, padded with `end_id`;
    - `n_tokens`: the token count, excluding padding;
    - `pieces`: the contiguous document segments in order, each with its `doc_id`, `start` in the document, `length`,
      the document's total `doc_tokens` and its `offset` in the sequence.

    Tail lengths are rounded up into `size_classes` classes. Tails that fit no pattern wasting at most `max_waste` of a
    sequence are concatenated and may be split once more. Only tails are shuffled. Each size is ranked in `rank_buckets`
    hash buckets to avoid skew on common sizes, and the plan is built from at most `size_classes` x `rank_buckets` counts.

    A null or empty text is encoded as just `end_id`. Duplicate rows and rows with a null id are packed like any other.
    Empty input produces no sequences.
    """
    id_dtype = np.dtype(
        "<u2"
        if max(tokenizer.encoder().vocabulary_size - 1, end_id) < 1 << 16
        else "<u4"
    )
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    pieces = _chunk_documents(texts, tokenizer, sequence_length, end_id, id_dtype)
    pieces = checkpoint_to_scratch(
        pieces.withColumn("serial", monotonically_increasing_id())
    )

    capacity = min(size_classes, sequence_length)
    tails = (
        pieces.filter(col("length") < sequence_length)
        .drop("serial")
        .withColumns(
            {
                "size": ceil(col("length") * capacity / sequence_length),
                "bucket": pmod(xxhash64("doc_id", "ids"), lit(rank_buckets)),
            }
        )
    )
    placements, n_tail_sequences = _place(tails, capacity, rank_buckets, max_waste)
    tail_sequences = _assemble_sequences(
        _split_at_sequence_boundaries(
            placements, capacity, sequence_length, id_dtype.itemsize
        )
    )
    full_sequences = pieces.filter(col("length") == sequence_length).select(
        (col("serial") + n_tail_sequences).alias("sequence_id"),
        "ids",
        array(struct(*_PIECE_COLUMNS, lit(0).cast("long").alias("offset"))).alias(
            "pieces"
        ),
    )
    padding = lit(np.array([end_id], id_dtype).tobytes())
    return tail_sequences.unionByName(full_sequences).select(
        "sequence_id",
        rpad("ids", sequence_length * id_dtype.itemsize, padding).alias("token_ids"),
        lit(id_dtype.itemsize).alias("id_bytes"),
        (F.length("ids") / id_dtype.itemsize).cast("long").alias("n_tokens"),
        "pieces",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_documents` to one row per piece, with its `token_ids` sliced from the sequence.

    `ids_crc32` is the checksum of those ids as little-endian unsigned 32-bit integers.
    """

    @arrow_udf("long")
    def checksum(token_bytes: pa.Array, widths: pa.Array) -> pa.Array:
        ids = (
            np.frombuffer(raw.as_buffer(), f"<u{width}")
            for raw, width in zip(token_bytes, widths.to_pylist())
        )
        return pa.array(
            [zlib.crc32(piece_ids.astype("<u4")) for piece_ids in ids], pa.int64()
        )

    width = col("id_bytes")
    ids = substring(
        "token_ids",
        (col("offset") * width + 1).cast("int"),
        (col("length") * width).cast("int"),
    )
    pieces = sequences.select(
        "sequence_id", "token_ids", width, inline("pieces")
    ).withColumn("token_ids", ids)
    crc = checksum("token_ids", width).alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _chunk_documents(
    texts: DataFrame,
    tokenizer: SharedTokenizer,
    sequence_length: int,
    end_id: int,
    id_dtype: np.dtype,
) -> DataFrame:
    """Tokenise and split each document into full-length pieces and at most one shorter tail, with ids as bytes."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, offsets in tokenizer.encoder().ids(batch["text"], end_id):
                doc_tokens = np.diff(offsets)
                piece_counts = -(-doc_tokens // sequence_length)
                doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
                starts = (
                    concat_ranges(np.zeros_like(piece_counts), piece_counts)
                    * sequence_length
                )
                bounds = np.append(offsets[doc_indices] + starts, len(ids))
                buffers = [
                    pa.py_buffer((bounds * id_dtype.itemsize).astype(np.int32)),
                    pa.py_buffer(ids.astype(id_dtype)),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "start": starts,
                        "length": np.diff(bounds),
                        "doc_tokens": doc_tokens[doc_indices],
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(starts), [None, *buffers]
                        ),
                    }
                )

    return texts.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _place(
    tails: DataFrame, capacity: int, rank_buckets: int, max_waste: float
) -> tuple[DataFrame, int]:
    """Assign each tail a global `position` across sequences, in size-class units. Also returns the sequence count."""
    spark = tails.sparkSession
    histogram = tails.groupBy("size", "bucket").count().toArrow()
    indices = histogram["size"].to_numpy(), histogram["bucket"].to_numpy()
    counts = np.zeros((capacity + 1, rank_buckets), np.int64)
    counts[indices] = histogram["count"].to_numpy()
    rank_offsets = histogram.drop_columns("count").append_column(
        "earlier", pa.array((counts.cumsum(axis=1) - counts)[indices])
    )
    runs, n_sequences = plan_runs(counts.sum(axis=1), max_waste)
    run_table = pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(PlacementRun._fields)).T),
        names=PlacementRun._fields,
    )

    bucket_window = Window.partitionBy("size", "bucket").orderBy(
        "doc_id", "start", "ids"
    )
    rank = col("rank")
    placements = (
        tails.withColumn("rank", row_number().over(bucket_window) - 1)
        .join(broadcast(spark.createDataFrame(rank_offsets)), ["size", "bucket"])
        .withColumn("rank", rank + col("earlier"))
        .join(broadcast(spark.createDataFrame(run_table)), "size")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
    )
    position = col("first_position") + (rank - col("first_rank")) * col("stride")
    return (
        placements.select(*_PIECE_COLUMNS, "ids", position.alias("position")),
        n_sequences,
    )


def _split_at_sequence_boundaries(
    placements: DataFrame, capacity: int, sequence_length: int, id_bytes: int
) -> DataFrame:
    """Assign tails to sequences. A tail that overflows its sequence continues at the start of the next."""
    seq_id = expr(f"position div {capacity}")
    slot = col("position") % capacity
    split_at = least("length", floor((capacity - slot) * sequence_length / capacity))

    def slice_piece(sequence_id: Column, offset: Column, length: Column) -> Column:
        ids = substring(
            "ids", (offset * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
        )
        fields = {
            "sequence_id": sequence_id,
            "start": col("start") + offset,
            "length": length,
            "ids": ids,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    pieces = array(
        slice_piece(seq_id, lit(0), split_at),
        slice_piece(seq_id + 1, split_at, col("length") - split_at),
    )
    return placements.select("position", "doc_id", "doc_tokens", inline(pieces)).filter(
        col("length") > 0
    )


def _assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces of each sequence. The number of size classes bounds the pieces per sequence."""
    sorted_pieces = sort_array(collect_list(struct("position", *_PIECE_COLUMNS, "ids")))

    def with_offset(piece: Column, index: Column) -> Column:
        offset = aggregate(
            F.slice("members.length", 1, index),
            lit(0).cast("long"),
            lambda acc, n: acc + n,
        )
        return struct(
            *(piece[name].alias(name) for name in _PIECE_COLUMNS),
            offset.alias("offset"),
        )

    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("members", with_offset).alias("pieces"),
        )
    )
