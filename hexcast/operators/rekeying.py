"""Detect and repair feature rows stored under the wrong cell key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit, struct, when

from hexcast.domain import CELL_KEY, FEATURES, TARGET
from hexcast.operators.grids import Grid, assign_cells

_CATEGORICAL_COLUMNS = [name for name in FEATURES if name.startswith("dominant_")]
_MEAN_COLUMNS = [
    name
    for name in (*FEATURES, TARGET)
    if name not in (*_CATEGORICAL_COLUMNS, "measurement_count")
]


def reindex_cells(features: DataFrame, grid: Grid = Grid.EQUAL_AREA) -> DataFrame:
    """Add `true_cell_id` from each row's coordinates, and a `verdict` on its stored key: ok, swapped or other."""
    indexed_df = assign_cells(features, into="true_cell_id", grid=grid)
    indexed_df = assign_cells(
        indexed_df, lat="longitude", lon="latitude", into="_swapped", grid=grid
    )
    stored_key = col(CELL_KEY)
    key_status = when(stored_key == col("true_cell_id"), "ok").when(
        stored_key == col("_swapped"), "swapped"
    )
    return indexed_df.withColumn("verdict", key_status.otherwise("other")).drop(
        "_swapped"
    )


def merge_reindexed_cells(reindexed_df: DataFrame) -> DataFrame:
    """Aggregate the features and target to one row per `true_cell_id`, with the input row count in `merged_rows`.

    Means are weighted by measurement count, with a minimum weight of 1. Categorical codes cannot be averaged, so
    they all come from the row with the highest weight, with ties broken by the lowest original key.
    """
    weight = greatest("measurement_count", lit(1))
    means = [
        (F.sum(col(name) * weight) / F.sum(when(isnotnull(name), weight))).alias(name)
        for name in _MEAN_COLUMNS
    ]
    merged_df = reindexed_df.groupBy("true_cell_id").agg(
        *means,
        F.min(struct(-weight, CELL_KEY, *_CATEGORICAL_COLUMNS)).alias("heaviest"),
        F.sum(weight).alias("measurement_count"),
        count("*").alias("merged_rows"),
    )
    flattened_df = merged_df.withColumns(
        {name: col(f"heaviest.{name}") for name in _CATEGORICAL_COLUMNS}
    )
    return flattened_df.select(
        col("true_cell_id").alias(CELL_KEY), *FEATURES, TARGET, "merged_rows"
    )
