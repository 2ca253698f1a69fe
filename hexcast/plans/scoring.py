"""Batch scoring with the registered Champion model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from hexcast.domain import CELL_KEY, FEATURES, HOLDOUT, SITE_MODEL, TARGET
from hexcast.functions.metrics import prediction_summary
from hexcast.functions.numbers import round_half_even, round_half_up
from hexcast.model.registry import ModelRegistry
from hexcast.model.scoring import predict, score_batch
from hexcast.operators.changes import net_changes
from hexcast.operators.features import TOWER_FEATURES, build_tower_index, tower_features
from hexcast.operators.grids import Grid
from hexcast.operators.proximity import cells_near_towers
from hexcast.plans.inputs import (
    compute_current_features,
    has_current_map_predictions,
    map_source_versions,
    require_equal_area,
    select_split,
)
from hexcast.sources import Namespace, Table


def score_holdout_cells(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score the holdout cells from their keys alone, store the result in `stored_predictions`, and evaluate it."""
    tables = Namespace(spark, source)
    out = Namespace.for_output(spark, output)
    champion = ModelRegistry(tables).champion()
    scored = score_batch(
        champion, select_split(tables, HOLDOUT), tables.read(champion.lookup.table_name)
    )
    predictions = (
        out.table("stored_predictions")
        .replace(scored.drop("has_features"), model_version=champion.version)
        .read()
    )
    summary = predictions.agg(*prediction_summary(TARGET)).first().asDict()
    out.report("score_holdout_cells", {"model_version": champion.version, **summary})
    return predictions


def score_fresh_cells(
    spark: SparkSession, source: str, grid: Grid | None = None
) -> DataFrame:
    """Build features from the current readings and score every cell with the Champion, without retraining."""
    tables = Namespace(spark, source)
    prediction = predict(ModelRegistry(tables).champion().trees)
    return compute_current_features(tables, grid).select(
        CELL_KEY, "measurement_count", TARGET, prediction.alias("prediction")
    )


def map_predictions(tables: Namespace, out: Namespace) -> Table:
    """Return the `map_predictions` table, rebuilding it if the features, predictions or models have changed."""
    map_table = out.table("map_predictions")
    if not has_current_map_predictions(tables, out):
        predictions = tables.read("stored_predictions").filter(isnotnull("prediction"))
        matched_predictions = predictions.join(
            tables.read("stored_features"), CELL_KEY, "left_semi"
        )
        rounded = round_half_even("prediction").alias("predicted_rsrp")
        map_table.replace(
            matched_predictions.select(
                CELL_KEY, rounded, lit("stored").alias("origin")
            ),
            key=[CELL_KEY],
            description="The predictions on the map.",
            basis=map_source_versions(tables),
        )
    return map_table


def unscored_cells(features: DataFrame, map_table: Table) -> DataFrame:
    """Return the feature rows whose prediction in `map_table` is missing or null."""
    return features.join(
        map_table.read().filter(isnotnull("predicted_rsrp")), CELL_KEY, "left_anti"
    )


def score_remaining_cells(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score only the cells without a prediction and upsert them into `map_predictions`. The job is idempotent."""
    tables = Namespace(spark, source)
    map_table = map_predictions(tables, Namespace.for_output(spark, output))
    unscored = unscored_cells(tables.read("stored_features"), map_table)
    scored = unscored.withColumn(
        "prediction", predict(ModelRegistry(tables).champion().trees)
    )
    updates = scored.withColumns(
        {"predicted_rsrp": round_half_up(col("prediction")), "origin": lit("fresh")}
    )
    return map_table.upsert(updates).read()


def rescore_changed_cells(spark: SparkSession, source: str) -> DataFrame:
    """Return the old and new predictions for cells with a net feature change in the change feed."""
    tables = Namespace(spark, source)
    model = ModelRegistry(tables).champion().trees
    return net_changes(
        tables.read("stored_features"), tables.read("feature_change_log"), CELL_KEY
    ).select(
        CELL_KEY,
        "net_change",
        predict(model, within="before").alias("old_prediction"),
        predict(model, within="after").alias("new_prediction"),
    )


def predict_unmeasured_cells(spark: SparkSession, source: str) -> DataFrame:
    """Predict RSRP for unmeasured cells within 500 m of a tower, using only location and tower features."""
    tables = Namespace(spark, source)
    require_equal_area(tables)
    towers = tables.read("cell_towers")
    unmeasured = cells_near_towers(towers).join(
        tables.read("stored_features"), CELL_KEY, "left_anti"
    )
    cells = tower_features(unmeasured, build_tower_index(towers)).filter(
        col("tower_count_within_500m") > 0
    )

    proxy_cols = {"latitude": "latitude", "longitude": "longitude"} | {
        cell_col: tower_col for tower_col, cell_col in TOWER_FEATURES.items()
    }
    feature_exprs = {
        name: col(proxy_cols[name]) if name in proxy_cols else lit(None).cast("double")
        for name in FEATURES
    }
    prediction = predict(ModelRegistry(tables).champion(SITE_MODEL).trees)
    return cells.withColumns(feature_exprs).select(
        CELL_KEY, *proxy_cols.values(), prediction.alias("prediction")
    )
