"""Reduce the cardinality of feature values before ranking, without changing any bin boundary.

Only values near a boundary need an exact rank. A sample splits each feature's range into narrow slices, and all rows
are counted per slice. Values in a slice that lies entirely within one bin are then replaced by the slice's maximum.
As in range partitioning, the sample only affects how the work is split: any sample produces the same bins.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexcast.domain import SEED

_MAX_SLICES = 32_768
_MIN_SLICE_ROWS = 32


def compute_value_counts(df: DataFrame, max_bins: int) -> DataFrame:
    """Return compressed value counts for double columns that yield the same `max_bins` bins as the raw values.

    The output has `feature` (the column index), `value` and `times` (the count). A value may appear in several rows.
    Nulls and NaNs are excluded.
    """
    fraction = min(_MAX_SLICES / max(df.count(), 1), 1 / _MIN_SLICE_ROWS)
    sample = df.sample(fraction=fraction, seed=SEED).toArrow()
    cut_points = [np.unique(_sort_non_nan(column)) for column in sample.columns]
    slices = [
        _merge_slices(cuts, sizes, max_bins)
        for cuts, sizes in zip(cut_points, _count_slice_sizes(df, cut_points))
    ]

    def count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for feature, (column, (upper_bounds, on_boundary)) in enumerate(
                zip(batch.columns, slices)
            ):
                values = _sort_non_nan(column)
                idx = np.searchsorted(upper_bounds, values)
                values, counts = np.unique(
                    np.where(on_boundary[idx], values, upper_bounds[idx]),
                    return_counts=True,
                )
                yield pa.record_batch(
                    {
                        "feature": np.full(len(values), feature),
                        "value": values,
                        "times": counts,
                    }
                )

    return df.mapInArrow(count_values, "feature long, value double, times long")


def _sort_non_nan(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False)
    return np.sort(values[~np.isnan(values)])


def _count_slice_sizes(df: DataFrame, cut_points: list[np.ndarray]) -> list[np.ndarray]:
    """Count each feature's values per slice: one slice ending at each cut point, plus one above the last."""
    offsets = np.cumsum([0, *(len(cuts) + 1 for cuts in cut_points)])

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(offsets[-1], np.int64)
        for batch in batches:
            for column, cuts, offset in zip(batch.columns, cut_points, offsets):
                np.add.at(
                    counts, offset + np.searchsorted(cuts, _sort_non_nan(column)), 1
                )
        non_empty = np.flatnonzero(counts)
        yield pa.record_batch({"slice": non_empty, "size": counts[non_empty]})

    totals = (
        df.mapInArrow(count_partition, "slice long, size long")
        .groupBy("slice")
        .agg(F.sum("size").alias("size"))
        .toArrow()
    )
    sizes = np.zeros(offsets[-1], np.int64)
    sizes[totals["slice"].to_numpy()] = totals["size"].to_numpy()
    return np.split(sizes, offsets[1:-1])


def _merge_slices(
    cuts: np.ndarray, sizes: np.ndarray, max_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent slices within a bin. Return each slice's upper bound and whether it may contain a bin boundary."""
    bins = np.floor(np.append(0, sizes).cumsum() / max(sizes.sum(), 1) * max_bins)
    # The maximum of the last slice is unknown, so its values are never collapsed.
    on_boundary = np.append(bins[:-2] != bins[1:-1], True)
    keep_mask = np.append(on_boundary[:-1] | on_boundary[1:], True)
    return np.append(cuts, np.inf)[keep_mask], on_boundary[keep_mask]
