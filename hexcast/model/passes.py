"""Histogram aggregation: each training pass over the data runs as one Spark job.

Each task sums residuals by leaf, feature and bin, so its output size is independent of row count. Partial sums are
reduced on the executors, so the data collected to the driver does not grow with the task count either.
RDDs are used because a model needs about a thousand passes, and planning a query for each would double their runtime.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import RDD

from hexcast.model.binning import Block, subtract_trees
from hexcast.model.trees import BinnedTree

BINS = 256

# Approximate limit on histograms merged per process. Beyond it, they are first merged in groups on the executors.
_FAN_IN = 64

# Histograms from up to this many tasks are collected directly, avoiding a shuffle per pass on small tables.
_MAX_COLLECTED = 2

# Row counts and residual sums packed for transfer: leaves x valid bins, concatenated by feature.
Sums = tuple[np.ndarray, np.ndarray]

# The sums of one or more tasks, keyed by their lowest partition index.
PartialSums = tuple[int, Sums]


@dataclass(frozen=True)
class Pass:
    """A training pass that builds histograms of the `allowed` features for the `wanted` leaves of the `growing` tree.

    `recent` holds the fitted trees not yet subtracted from the blocks' residuals. `bin_counts` holds the number of
    bins for each allowed feature.
    """

    recent: tuple[BinnedTree, ...]
    growing: BinnedTree
    wanted: list[int]
    allowed: list[int]
    bin_counts: list[int]

    def run(self, blocks_rdd: RDD) -> np.ndarray:
        """Aggregate the cached blocks into row counts and residual sums, shaped leaves x 2 x features x bins."""
        total = _reduce_partial_sums(
            blocks_rdd.mapPartitionsWithIndex(self._sum_blocks)
        )
        histograms = self._no_rows()
        histograms[:, :, self._existing_bins()] = np.stack(total, axis=1)
        return histograms

    def _no_rows(self) -> np.ndarray:
        return np.zeros((len(self.wanted), 2, len(self.allowed), BINS))

    def _existing_bins(self) -> np.ndarray:
        return np.arange(BINS) < np.array(self.bin_counts)[:, None]

    def _sum_blocks(
        self, partition_idx: int, blocks: Iterable[Block]
    ) -> Iterator[PartialSums]:
        sums = self._no_rows()
        for block in blocks:
            bins, residuals, row_offsets = self._wanted_rows(*block)
            residuals = subtract_trees(bins, residuals, self.recent)
            for allowed_idx, feature in enumerate(self.allowed):
                flat_idx = np.add(bins[feature], row_offsets, dtype=np.intp)
                for stat_idx, weights in enumerate((None, residuals)):
                    sums[:, stat_idx, allowed_idx] += np.bincount(
                        flat_idx, weights, len(sums) * BINS
                    ).reshape(-1, BINS)
        packed_sums = sums[:, :, self._existing_bins()]
        yield partition_idx, (packed_sums[:, 0].astype(np.uint32), packed_sums[:, 1])

    def _wanted_rows(
        self, bins: np.ndarray, residuals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | int]:
        """Filter a block to rows in the `wanted` leaves. Return their bins, residuals and histogram offsets."""
        if not self.growing.splits:
            return bins, residuals, 0
        leaf_offsets = np.full(len(self.growing.values), -1, np.int32)
        leaf_offsets[self.wanted] = np.arange(len(self.wanted)) * BINS
        row_offsets = leaf_offsets.take(self.growing.leaves(bins))
        row_indices = np.flatnonzero(row_offsets >= 0)
        return (
            bins.take(row_indices, axis=1),
            residuals.take(row_indices),
            row_offsets.take(row_indices),
        )


def _reduce_partial_sums(parts: RDD) -> Sums:
    """Reduce per-task sums on the executors. With `treeReduce`, the collected data would grow with the task count."""
    num_partitions = parts.getNumPartitions()
    while num_partitions > _MAX_COLLECTED:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        parts = parts.repartition(num_partitions).mapPartitions(_merge_partial_sums)
    ((_, total),) = _merge_partial_sums(parts.collect())
    # Shuffle files from every pass would otherwise pile up until garbage collection. Cleanup stops at the cached RDD.
    parts.cleanShuffleDependencies()
    return total


def _merge_partial_sums(parts: Iterable[PartialSums]) -> Iterator[PartialSums]:
    """Merge the partial sums, if any. They are added in partition order so arrival order cannot affect rounding."""
    sums_by_partition = dict(parts)
    if sums_by_partition:
        yield min(sums_by_partition), reduce(
            _add_sums, (sums_by_partition[idx] for idx in sorted(sums_by_partition))
        )


def _add_sums(one: Sums, other: Sums) -> Sums:
    """Add two sums, widening counts to 64 bits. A single task's counts fit in 32 bits, but totals may overflow."""
    return np.add(one[0], other[0], dtype=np.int64), one[1] + other[1]
