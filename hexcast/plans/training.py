"""Jobs that prepare training data, train models and maintain the model registry."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from hexcast.domain import (
    CELL_KEY,
    CELL_MODEL,
    FEATURES,
    FIT,
    HOLDOUT,
    READING_MODEL,
    TARGET,
    TRAIN,
    VALIDATION,
)
from hexcast.functions.metrics import regression_metrics
from hexcast.functions.splits import assign_split, validation_split
from hexcast.model import inspection
from hexcast.model.boosting import (
    BoostingParams,
    EmptyTrainingSetError,
    train_regressor,
)
from hexcast.model.registry import FeatureLookup, ModelRegistry, trees_to_dataframe
from hexcast.model.scoring import predict
from hexcast.model.trees import BoostedTrees
from hexcast.operators.features import READING_FEATURES
from hexcast.operators.joins import lookup_features
from hexcast.operators.statistics import describe
from hexcast.plans.inputs import load_enriched_readings, labelled_cells, select_split
from hexcast.sources import Namespace, materialize
from hexcast.sources.namespace import log
from hexcast.sources.schemas import create_local_df

CELL_BOOSTING = BoostingParams()

# Each cell has many readings and they are noisy, so a small model is sufficient.
READING_BOOSTING = BoostingParams(rounds=40, learning_rate=0.15)


def split_cells(spark: SparkSession, source: str) -> DataFrame:
    """Deterministically assign whole cells to the fit, validation and holdout sets to prevent data leakage."""
    cell_id = col(CELL_KEY)
    cells = (
        Namespace(spark, source)
        .read("stored_features")
        .select(cell_id, assign_split(cell_id).alias("split"))
    )
    return cells.withColumn(
        "cell_role",
        when(col("split") == TRAIN, validation_split(cell_id)).otherwise(HOLDOUT),
    )


def training_set(spark: SparkSession, source: str) -> DataFrame:
    """Join the eleven features to each training target, dropping the key so that models cannot memorize it."""
    tables = Namespace(spark, source)
    return lookup_features(
        select_split(tables, TRAIN), tables.read("stored_features")
    ).select(*FEATURES, TARGET)


def describe_targets(spark: SparkSession, source: str) -> DataFrame:
    """Return the cell count and summary statistics of mean RSRP for each split, with exact quartiles."""
    summary = describe(
        Namespace(spark, source).read("stored_observations"), ["split"], TARGET
    )
    stat_cols = [
        col(name).alias(f"{name}_rsrp")
        for name in ("mean", "stddev", "min", "p25", "p50", "p75", "max")
    ]
    return summary.select(
        "split",
        col("rows").alias("cell_count"),
        col("count").alias("target_count"),
        *stat_cols,
    )


def _filter_by_role(cells: DataFrame, role: str) -> DataFrame:
    return cells.filter(col("cell_role") == role)


def _fit(
    rows: DataFrame, features: Sequence[str], label: str, params: BoostingParams
) -> BoostedTrees | None:
    try:
        return train_regressor(rows, features, label, params)
    except EmptyTrainingSetError as exc:
        log.warning("no model was trained: %s", exc)
        return None


def _fit_cell_model(
    tables: Namespace, params: BoostingParams
) -> tuple[BoostedTrees | None, DataFrame]:
    """Train on the fit set and return the model (None if the set is empty) and all training cells with `cell_role`."""
    cells = materialize(
        labelled_cells(tables, TRAIN).withColumn(
            "cell_role", validation_split(col(CELL_KEY))
        )
    )
    return _fit(_filter_by_role(cells, FIT), FEATURES, TARGET, params), cells


def _compute_metrics(model: BoostedTrees, rows: DataFrame, label: str) -> Row:
    return (
        rows.withColumn("prediction", predict(model))
        .agg(*regression_metrics(label))
        .first()
    )


def _prefix_metrics(metrics: Row, prefix: str) -> dict[str, float]:
    return {f"{prefix}_{name}": metrics[name] for name in ("rmse", "mae", "r2")}


def train_rsrp_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    params: BoostingParams = CELL_BOOSTING,
) -> DataFrame:
    """Train and validate the cell-level mean RSRP model, and register it as the new Champion.

    The output registry is initialized from the source's models. Returns the training cells with their role and the
    reloaded model's prediction. If the fit set is empty, registers nothing and returns an empty DataFrame.
    """
    tables = Namespace(spark, source)
    out = Namespace.for_output(spark, output)
    model, cells = _fit_cell_model(tables, params)
    if model is None:
        return _with_predictions(cells, None, None).limit(0)
    val_metrics = _compute_metrics(model, _filter_by_role(cells, VALIDATION), TARGET)
    target_stats = (
        describe(cells.withColumn("split", lit(TRAIN)), ["split"], TARGET)
        .drop("rows")
        .first()
        .asDict()
    )

    registry = ModelRegistry(out, starts_from=tables)
    version = registry.register(
        CELL_MODEL, model, FeatureLookup(), _prefix_metrics(val_metrics, "val")
    )
    registry.promote_highest()
    out.report(
        "train_rsrp_model",
        {
            "model_version": version,
            "params": dataclasses.asdict(params),
            "target": target_stats,
            "fit_cells": target_stats["count"] - val_metrics.n_scored,
            "validation_cells": val_metrics.n_scored,
            **_prefix_metrics(val_metrics, "val"),
            "split_counts": model.split_counts(),
        },
    )
    return _with_predictions(cells, registry.load(CELL_MODEL, version).trees, version)


def _with_predictions(
    cells: DataFrame, model: BoostedTrees | None, version: int | None
) -> DataFrame:
    prediction_cols = predict(model).alias("prediction"), lit(version).cast(
        "int"
    ).alias("model_version")
    return cells.select(CELL_KEY, TARGET, "cell_role", *prediction_cols)


def validation_curve(
    spark: SparkSession, source: str, params: BoostingParams = CELL_BOOSTING
) -> DataFrame:
    """Train the cell model and return its fit and validation RMSE after each boosting round."""
    model, cells = _fit_cell_model(Namespace(spark, source), params)
    fit_curve, val_curve = (
        inspection.error_by_round(model, _filter_by_role(cells, role), TARGET).select(
            "round_no", col("rmse").alias(name)
        )
        for role, name in ((FIT, "fit_rmse"), (VALIDATION, "val_rmse"))
    )
    return fit_curve.join(val_curve, "round_no")


def trained_feature_importance(
    spark: SparkSession, source: str, params: BoostingParams = CELL_BOOSTING
) -> DataFrame:
    """Train the cell model and rank its features by split count, including each feature's share of the total gain."""
    model = _fit_cell_model(Namespace(spark, source), params)[0] or BoostedTrees(
        FEATURES, 0.0, [], []
    )
    gain_share = try_divide(
        "total_gain", F.sum("total_gain").over(Window.partitionBy("model_id"))
    )
    model_metadata = create_local_df(
        spark,
        [(0, list(model.features))],
        "model_id bigint, feature_names array<string>",
    )
    return inspection.feature_importance(
        model_metadata, trees_to_dataframe(spark, model, model_id=0)
    ).select(
        "feature",
        "split_count",
        coalesce(gain_share, lit(0.0)).alias("gain_share"),
        "importance_rank",
    )


def train_reading_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    params: BoostingParams = READING_BOOSTING,
) -> DataFrame:
    """Train on individual readings instead of cell means, and score the readings in the holdout cells.

    Writes `training_readings` and registers the model as `reading_rsrp`. Whole cells are held out to prevent leakage,
    since readings within a cell are highly correlated. If the training set is empty, registers nothing and returns an
    empty DataFrame.
    """
    tables = Namespace(spark, source)
    out = Namespace.for_output(spark, output)
    features = ("latitude", "longitude", *READING_FEATURES)
    lookup = FeatureLookup("training_readings", "signal_id")
    readings = load_enriched_readings(tables).withColumn(
        "split", assign_split(col(CELL_KEY))
    )
    readings = readings.select("signal_id", CELL_KEY, "rsrp", "split", *features)
    readings = out.table(lookup.table_name).replace(readings).read()
    train, holdout = (
        readings.filter(col("split") == split) for split in (TRAIN, HOLDOUT)
    )

    model = _fit(train, features, "rsrp", params)
    holdout_predictions = holdout.withColumn("prediction", predict(model))
    scored = train.unionByName(holdout_predictions, allowMissingColumns=True).drop(
        *features
    )
    if model is None:
        return scored.limit(0)
    holdout_metrics = _compute_metrics(model, holdout, "rsrp")
    registry = ModelRegistry(out, starts_from=tables)
    version = registry.register(
        READING_MODEL, model, lookup, _prefix_metrics(holdout_metrics, "val")
    )
    registry.promote_highest()
    out.report(
        "train_reading_model",
        {"model_version": version, **_prefix_metrics(holdout_metrics, "holdout")},
    )
    return scored


def champion_versions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Set each registered model's Champion alias in `model_aliases` to its highest version."""
    registry = ModelRegistry(
        Namespace.for_output(spark, output), starts_from=Namespace(spark, source)
    )
    return registry.promote_highest().drop("alias")


def feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank the features of every registered model by split count."""
    tables = Namespace(spark, source)
    return inspection.feature_importance(
        tables.read("model_versions"), tables.read("model_trees")
    )
