"""Jobs that audit and repair the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from hexcast.domain import CELL_KEY, HOLDOUT, TARGET
from hexcast.operators import rekeying
from hexcast.operators.grids import Grid, assign_cells
from hexcast.plans.feature_store import write_training_tables
from hexcast.plans.inputs import resolve_grid
from hexcast.sources import Namespace, materialize


def audit_store_keys(spark: SparkSession, source: str) -> DataFrame:
    """List each cell's inconsistencies across the separately written features, observations and predictions."""
    tables = Namespace(spark, source)
    present = lit(True)
    cells = (
        tables.read("stored_features")
        .select(CELL_KEY, present.alias("featured"))
        .join(
            tables.read("stored_observations").withColumn("observed", present),
            CELL_KEY,
            "full",
        )
        .join(
            tables.read("stored_predictions")
            .drop(TARGET)
            .withColumn("predicted", present),
            CELL_KEY,
            "full",
        )
    )
    has_features, has_observation, has_prediction = map(
        isnotnull, ("featured", "observed", "predicted")
    )
    is_holdout = col("split").eqNullSafe(HOLDOUT)
    checks = {
        "no_features": ~has_features,
        "no_observation": has_features & ~has_observation,
        "null_target": has_observation & isnull(TARGET),
        "unscored_holdout": is_holdout & isnull("prediction"),
        "stray_prediction": has_prediction & ~is_holdout,
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return cells.select(CELL_KEY, explode(violations).alias("problem"))


def reindex_cells(
    spark: SparkSession, source: str, grid: Grid | None = None
) -> DataFrame:
    """Recompute each stored cell's id from its mean position, and flag keys built from swapped coordinates."""
    tables = Namespace(spark, source)
    reindexed = rekeying.reindex_cells(
        tables.read("stored_features"), resolve_grid(tables, grid)
    )
    return reindexed.select(CELL_KEY, "true_cell_id", "verdict")


def repair_swapped_keys(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    grid: Grid | None = None,
) -> DataFrame:
    """Rekey every feature row and its target to the cell containing its position, merging rows whose keys collide.

    Writes `stored_features` and `stored_observations`, plus `key_mapping` for migrating other consumers of the old
    keys. Passing a `grid` other than the table's own migrates the table to that grid.
    """
    tables = Namespace(spark, source)
    out = Namespace.for_output(spark, output)
    grid = resolve_grid(tables, grid)
    reindexed = assign_cells(
        tables.read("stored_features"), into="true_cell_id", grid=grid
    )
    out.table("key_mapping").replace(
        reindexed.select(CELL_KEY, "true_cell_id").toDF("old_cell_id", "new_cell_id")
    )
    with_targets = reindexed.join(tables.read("stored_observations"), CELL_KEY, "left")
    repaired = materialize(rekeying.merge_reindexed_cells(with_targets))
    write_training_tables(out, repaired, grid)
    return repaired


def preview_features(spark: SparkSession, source: str, rows: int = 10) -> DataFrame:
    """Return the first rows of the feature table, ordered by key so that the result is deterministic."""
    return (
        Namespace(spark, source).read("stored_features").orderBy(CELL_KEY).limit(rows)
    )
