"""Model evaluation reports on the holdout cells."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    inline_outer,
    isnotnull,
    lit,
    row_number,
    struct,
)

from hexcast.domain import CELL_KEY, HOLDOUT, TARGET, TRAIN
from hexcast.functions import display, hexgrid, metrics
from hexcast.model.inspection import error_by_round
from hexcast.model.registry import ModelRegistry, version_number
from hexcast.model.scoring import predict
from hexcast.model.trees import BoostedTrees
from hexcast.operators.joins import lookup_features
from hexcast.operators.maps import dominant_labels
from hexcast.plans.inputs import labelled_cells, require_equal_area, select_split
from hexcast.sources import Namespace, materialize


def _champion_errors(tables: Namespace) -> DataFrame:
    """Return labelled holdout cells with the Champion's `prediction` and `error`; empty if there is no Champion."""
    model = ModelRegistry(tables).champion().trees
    cells = labelled_cells(tables, HOLDOUT)
    scored = cells.filter(lit(model is not None)).withColumns(
        {"prediction": predict(model), **dominant_labels()}
    )
    return scored.withColumn("error", col("prediction") - col(TARGET))


def holdout_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the stored predictions: RMSE, MAE, R2, and mean actual and predicted RSRP."""
    return (
        Namespace(spark, source)
        .read("stored_predictions")
        .agg(*metrics.prediction_summary(TARGET))
    )


def actual_vs_predicted(spark: SparkSession, source: str) -> DataFrame:
    """Compare each stored prediction with the actual RSRP, including tower distance, network, error and error band."""
    tables = Namespace(spark, source)
    comparison = lookup_features(
        tables.read("stored_predictions"), tables.read("stored_features")
    ).select(
        CELL_KEY,
        TARGET,
        "prediction",
        "avg_distance_to_nearest_tower",
        "dominant_network_type_enc",
        display.signed_error(col("prediction"), col(TARGET)).alias("signed_error"),
    )
    return comparison.withColumn("error_band", display.error_band("signed_error"))


def _metrics_by_model(cells: DataFrame, models: dict[int, BoostedTrees]) -> DataFrame:
    predictions = array(
        *(struct(lit(model_id), predict(model)) for model_id, model in models.items())
    )
    scored = cells.withColumn(
        "by_model",
        predictions.cast("array<struct<model_id: bigint, prediction: double>>"),
    )
    per_model = scored.select(TARGET, inline_outer("by_model")).groupBy("model_id")
    return per_model.agg(*metrics.regression_metrics(TARGET))


def compare_model_versions(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate every registered model on the same holdout cells, to check whether the latest version performs best.

    Models are scored in batches, with one pass over the data per batch, so this scales to a registry of any size.
    """
    tables = Namespace(spark, source)
    cells = labelled_cells(tables, HOLDOUT)
    batch_metrics = [
        materialize(_metrics_by_model(cells, models))
        for models in ModelRegistry(tables).load_in_groups()
    ]
    model_metrics = (
        reduce(DataFrame.union, batch_metrics)
        if batch_metrics
        else _metrics_by_model(cells, {})
    )
    versions = tables.read("model_versions").select(
        "model_id",
        "model_name",
        version_number().alias("model_version"),
        (
            version_number()
            == F.max(version_number()).over(Window.partitionBy("model_name"))
        ).alias("is_highest"),
    )
    return versions.join(model_metrics, "model_id", "left").fillna(0, ["n_scored"])


def error_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the Champion's holdout error by network, tower type and frequency band, with counts per error band."""
    error = col("error")
    return (
        _champion_errors(Namespace(spark, source))
        .groupBy("network_type", "tower_type", "freq_band")
        .agg(
            count("*").alias("cell_count"),
            avg(error).alias("mean_error"),
            metrics.mae(error).alias("mae"),
            metrics.rmse(error).alias("rmse"),
            *(
                count_if(display.error_band(error) == band).alias(f"{band}_cells")
                for band in display.ERROR_BANDS
            ),
        )
    )


def error_by_train_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Compare the Champion's holdout error with a naive baseline, grouped by the number of adjacent training cells.

    The split is random, so most holdout cells are adjacent to training cells. The error on cells with no such
    neighbour is a better estimate of generalization to new areas. The baseline is the training neighbours' mean RSRP.
    """
    tables = Namespace(spark, source)
    require_equal_area(tables)
    train = select_split(tables, TRAIN).filter(isnotnull(TARGET))
    neighbours = train.select(
        explode(hexgrid.neighbours(col(CELL_KEY))).alias(CELL_KEY), TARGET
    ).groupBy(CELL_KEY)
    baseline = neighbours.agg(
        count("*").alias("train_neighbours"), avg(TARGET).alias("baseline")
    )
    cells = (
        _champion_errors(tables)
        .join(baseline, CELL_KEY, "left")
        .fillna(0, ["train_neighbours"])
    )
    return cells.groupBy("train_neighbours").agg(
        count("*").alias("cell_count"),
        metrics.rmse(col("error")).alias("model_rmse"),
        metrics.rmse(col("baseline") - col(TARGET)).alias("baseline_rmse"),
    )


def worst_predicted_cells(
    spark: SparkSession, source: str, per_network: int = 20
) -> DataFrame:
    """Find the holdout cells in each network where the Champion has the largest absolute error."""
    errors = _champion_errors(Namespace(spark, source)).withColumn(
        "abs_error", F.abs("error")
    )
    # The rank filter lets Spark keep only each task's top N cells per network before the shuffle.
    rank = row_number().over(
        Window.partitionBy("network_type").orderBy(desc("abs_error"), CELL_KEY)
    )
    top_errors = errors.withColumn("error_rank", rank).filter(
        col("error_rank") <= per_network
    )
    return top_errors.select(
        "network_type", "error_rank", CELL_KEY, TARGET, "prediction", "abs_error"
    )


def champion_error_by_round(spark: SparkSession, source: str) -> DataFrame:
    """Compute the Champion's holdout error after each boosting round, to help choose how many trees to serve."""
    tables = Namespace(spark, source)
    return error_by_round(
        ModelRegistry(tables).champion().trees, labelled_cells(tables, HOLDOUT), TARGET
    )
