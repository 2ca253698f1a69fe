"""Feature binning for training: each feature value is mapped to a one-byte bin index."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor

from hexcast.model.tallies import compute_value_counts
from hexcast.model.trees import BinnedTree, to_bins
from hexcast.operators.statistics import rank_values

# Large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
_BLOCKS_AT_ONCE = 6

Block = tuple[np.ndarray, np.ndarray]


def compute_bin_borders(
    rows: DataFrame, features: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Return the upper borders of at most `max_bins` roughly equal-frequency bins for each feature.

    Bins are based on exact ranks, so they are invariant to feature scale, feature offset and row order.
    """
    value_counts_df = compute_value_counts(
        rows.select(*(col(name).cast("double") for name in features)), max_bins
    )
    # Binning by midrank gives a very frequent value its own bin.
    midrank = col("up_to_here") - col("times") / 2
    binned_df = rank_values(
        value_counts_df, ["feature"], "value", copies="times"
    ).select(
        "group.feature", "value", floor(midrank / col("count") * max_bins).alias("bin")
    )
    borders_df = binned_df.groupBy("feature", "bin").agg(F.max("value").alias("border"))
    borders_by_feature = dict(
        borders_df.groupBy("feature").agg(collect_list("border")).collect()
    )
    return [
        np.sort(borders_by_feature.get(feature_idx, [0.0]))
        for feature_idx in range(len(features))
    ]


def to_blocks(rows: DataFrame, borders: Sequence[np.ndarray]) -> DataFrame:
    """Pack each Arrow batch into one binned block row. Expects the residual column first, then the features."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            residuals, *columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            bins = to_bins(columns, borders).astype(np.uint8)
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "residuals": [residuals.tobytes()]}
            )

    return rows.mapInArrow(pack_batches, "bins binary, residuals binary")


def read_blocks(
    blocks: Iterable[tuple[bytes, bytes]], trees: Sequence[BinnedTree]
) -> Iterator[Block]:
    """Deserialize blocks in groups, yielding bins (features x rows) and residuals minus the predictions of `trees`."""
    for group in batched(blocks, _BLOCKS_AT_ONCE):
        residuals = [np.frombuffer(residual_bytes) for _, residual_bytes in group]
        num_features = len(group[0][0]) // len(residuals[0])
        bins = np.hstack(
            [
                np.frombuffer(bin_bytes, np.uint8).reshape(num_features, -1)
                for bin_bytes, _ in group
            ]
        )
        yield bins, subtract_trees(bins, np.concatenate(residuals), trees)


def subtract_trees(
    bins: np.ndarray, residuals: np.ndarray, trees: Sequence[BinnedTree]
) -> np.ndarray:
    """Subtract the predictions of `trees` from the residuals of binned rows."""
    for tree in trees:
        residuals = residuals - tree.values.take(tree.leaves(bins))
    return residuals


def update_blocks(blocks: DataFrame, trees: Sequence[BinnedTree]) -> DataFrame:
    """Return the blocks with the predictions of `trees` subtracted from their residuals."""

    def update_residuals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            serialized = zip(batch["bins"].to_pylist(), batch["residuals"].to_pylist())
            updated = [
                residuals.tobytes()
                for block in serialized
                for _, residuals in read_blocks([block], trees)
            ]
            yield pa.record_batch({"bins": batch["bins"], "residuals": updated})

    return blocks.mapInArrow(update_residuals, blocks.schema)
