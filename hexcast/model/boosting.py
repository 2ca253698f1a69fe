"""Distributed gradient boosting with squared error loss (Friedman, 2001).

Training data stays on the executors, binned to one byte per feature. Each tree level takes one pass over the data, and
splits are chosen using the residuals after all previous trees. Unlike MLlib's `GBTRegressor`, this learns a default
direction for nulls, applies shrinkage to the first tree too, and computes bins from all rows rather than a sample.

Cached residuals are refreshed every few trees, so a pass only scores the trees added since the last refresh. They are
checkpointed to shared storage less often, which truncates lineage and limits executor recovery to rereading the blocks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from hexcast.domain import SEED
from hexcast.model.binning import (
    compute_bin_borders,
    read_blocks,
    to_blocks,
    update_blocks,
)
from hexcast.model.growing import TreeBuilder, reduce_precision
from hexcast.model.passes import Pass
from hexcast.model.trees import BinnedTree, BoostedTrees
from hexcast.sources.scratch import materialize, temporary_steps

# Histogram size per task is independent of row count, so avoid tiny tasks and use no more than needed.
_MIN_TASK_ROWS = 16_000
_MAX_TASK_ROWS = 4_000_000

_TREES_PER_WRITE = 25
_TREES_PER_CACHE = 5


class EmptyTrainingSetError(ValueError):
    """Raised when there are no labelled rows to train on."""


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    rounds: int = 200
    learning_rate: float = 0.05
    max_leaves: int = 31
    feature_fraction: float = 0.8
    min_leaf_rows: int = 20
    max_bins: int = 254
    seed: int = SEED

    def __post_init__(self):
        if not 2 <= self.max_bins <= 254:
            raise ValueError("max_bins must be from 2 to 254")
        if not (0 < self.learning_rate <= 1 and 0 < self.feature_fraction <= 1):
            raise ValueError(
                "learning_rate and feature_fraction must be above 0 and at most 1"
            )
        if min(self.rounds, self.max_leaves - 1, self.min_leaf_rows) < 1:
            raise ValueError(
                "rounds and min_leaf_rows must be at least 1, max_leaves at least 2"
            )


def train_regressor(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train boosted trees on all labelled rows. Each split learns a default direction for null features.

    `rows` is scanned several times, so pass a materialized table rather than an expensive query.
    """
    spark = rows.sparkSession
    rows = rows.dropna(subset=label).select(
        *(col(name).cast("double") for name in (label, *features))
    )
    num_rows, label_mean = rows.agg(count("*"), avg(label)).first()
    if not num_rows:
        raise EmptyTrainingSetError(
            f"there is no row with a value of {label} to learn from"
        )
    base_score = float(reduce_precision(label_mean))
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        min(num_cores, math.ceil(num_rows / _MIN_TASK_ROWS)),
        math.ceil(num_rows / _MAX_TASK_ROWS),
    )
    if num_tasks > num_cores:
        # Every pass waits for its last wave of tasks, so round up to keep all cores busy in that wave.
        num_tasks = math.ceil(num_tasks / num_cores) * num_cores

    with temporary_steps(spark):
        borders = compute_bin_borders(rows, features, params.max_bins)
        trees = _init_trees(features, borders, params)
        blocks_df = to_blocks(rows.withColumn(label, col(label) - base_score), borders)
        for start in range(0, len(trees), _TREES_PER_WRITE):
            checkpoint_df = materialize(blocks_df)
            rdd = checkpoint_df.repartition(num_tasks).rdd
            blocks_df = update_blocks(
                checkpoint_df,
                _grow_trees(
                    trees[start : start + _TREES_PER_WRITE], rdd, params.learning_rate
                ),
            )
    nodes = [tree.nodes(params.learning_rate) for tree in trees]
    return BoostedTrees(tuple(features), base_score, nodes, range(1, len(trees) + 1))


def _init_trees(
    features: Sequence[str], borders: list[np.ndarray], params: BoostingParams
) -> list[TreeBuilder]:
    """Create a single-leaf tree for each boosting round, each with its own random feature subset."""
    rng = np.random.default_rng(params.seed)
    subset_size = max(1, round(params.feature_fraction * len(features)))
    subsets = (
        np.sort(rng.choice(len(features), subset_size, replace=False)).tolist()
        for _ in range(params.rounds)
    )
    return [
        TreeBuilder(features, borders, subset, params.max_leaves, params.min_leaf_rows)
        for subset in subsets
    ]


def _grow_trees(
    trees: list[TreeBuilder], blocks_rdd: RDD, learning_rate: float
) -> list[BinnedTree]:
    """Grow the trees sequentially and return them in binned form."""
    fitted_trees: list[BinnedTree] = []
    for group in batched(trees, _TREES_PER_CACHE):
        cached_rdd = blocks_rdd.mapPartitions(
            partial(read_blocks, trees=tuple(fitted_trees))
        )
        recent_trees = []
        # PySpark's default storage level compresses the blocks, so every pass would have to decompress them.
        cached_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            for tree in group:
                make_pass = partial(
                    Pass,
                    recent=tuple(recent_trees),
                    allowed=tree.allowed,
                    bin_counts=tree.bin_counts,
                )
                while tree.wanted:
                    tree.grow(
                        make_pass(
                            growing=tree.binned(learning_rate), wanted=tree.wanted
                        ).run(cached_rdd)
                    )
                recent_trees.append(tree.binned(learning_rate))
        finally:
            cached_rdd.unpersist()
        fitted_trees += recent_trees
    return fitted_trees
