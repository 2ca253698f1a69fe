"""Workflows that run several jobs in sequence, each reading the previous job's output tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hexcast.domain import CELL_KEY, CELL_MODEL, HOLDOUT, TARGET
from hexcast.model.boosting import BoostingParams
from hexcast.model.registry import ModelRegistry
from hexcast.model.scoring import predict, score_batch
from hexcast.operators.grids import Grid
from hexcast.plans.feature_store import (
    FEATURE_TABLE_DESCRIPTION,
    LiveFeatures,
    merge_changes,
)
from hexcast.plans.features import build_cell_features, load_readings_in_range
from hexcast.plans.maps import export_map_view
from hexcast.plans.scoring import score_holdout_cells
from hexcast.plans.training import CELL_BOOSTING, train_rsrp_model
from hexcast.sources import Namespace
from hexcast.sources.catalog import sql_string_literal
from hexcast.sources.namespace import CATALOG_PREFIX
from hexcast.sources.scratch import scratch_path


def run_features_train_score(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    grid: Grid = Grid.EQUAL_AREA,
    params: BoostingParams = CELL_BOOSTING,
) -> DataFrame:
    """Build features, train and register a model, then score the holdout cells.

    A failed stage aborts the run. The next call with the same `output` resumes from that stage; once a run
    is complete, the next call starts a new one. Returns every cell with its target, split and prediction.
    """
    out = Namespace.for_output(spark, output)
    registry = ModelRegistry(out)
    progress = out.journal("run_features_train_score")

    def get_next_stage() -> str:
        return (progress.read() or {"next_stage": "features"})["next_stage"]

    if get_next_stage() == "features":
        build_cell_features(spark, source, out.path, grid)
        progress.add(
            {
                "next_stage": "training",
                "model_version": registry.next_version(CELL_MODEL),
            }
        )
    if get_next_stage() == "training":
        if registry.next_version(CELL_MODEL) == progress.read()["model_version"]:
            train_rsrp_model(spark, out.path, out.path, params)
        else:
            # The run was interrupted just after registering its model, so avoid registering a duplicate version.
            registry.promote_highest()
        progress.add({"next_stage": "scoring"})
    score_holdout_cells(spark, out.path, out.path)
    progress.add({"next_stage": "features"})
    return _scored_cells(out)


def run_refresh_train_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: str = "2025-03-27",
    grid: Grid = Grid.EQUAL_AREA,
    params: BoostingParams = CELL_BOOSTING,
) -> DataFrame:
    """Ingest readings received since a date or time into the feature table, then retrain, score and export the map.

    The first run backfills the table from earlier readings, imports the source's models, and stores the Champion's
    predictions for all cells. A failed stage aborts the run; rerunning is safe. Returns every cell with the
    `old_prediction` from before the run and, for holdout cells, the new model's prediction.
    """
    source_ns = Namespace(spark, source)
    out = Namespace.for_output(spark, output)
    live_features = LiveFeatures(source_ns, out, grid)
    registry = ModelRegistry(out, starts_from=source_ns)
    registry.adopt()
    if not live_features.is_live():
        live_features.build(load_readings_in_range(source_ns, f"/{since}"), f"/{since}")
    journal = out.journal("run_refresh_train_export")
    feature_table = out.table("stored_features")
    if (journal.read() or {}).get("since") != since:
        journal.add(
            {
                "since": since,
                "features": feature_table.version().number,
                "model": registry.champion().version,
            }
        )
    baseline = journal.read()
    old_model = registry.load(CELL_MODEL, baseline["model"])
    baseline_df = feature_table.read(baseline["features"]).select(
        CELL_KEY, predict(old_model.trees).alias("prediction")
    )
    if not out.has("stored_predictions"):
        initial_df = (
            out.read("stored_observations").drop("split").join(baseline_df, CELL_KEY)
        )
        baseline_df = (
            out.table("stored_predictions")
            .replace(initial_df, model_version=old_model.version)
            .read()
        )

    live_features.take_in(load_readings_in_range(source_ns, f"{since}/"), f"{since}/")
    train_rsrp_model(spark, out.path, out.path, params)
    score_holdout_cells(spark, out.path, out.path)
    export_map_view(spark, out.path, out.path)

    old_predictions_df = baseline_df.select(
        CELL_KEY, col("prediction").alias("old_prediction")
    )
    version = (
        lit(out.get_property("stored_predictions", "model_version"))
        .cast("int")
        .alias("model_version")
    )
    cells_df = _scored_cells(out).join(old_predictions_df, CELL_KEY, "left")
    return cells_df.select(
        CELL_KEY,
        "measurement_count",
        TARGET,
        "split",
        "old_prediction",
        "prediction",
        version,
    )


def maintain_catalog_tables(
    spark: SparkSession, source: str, schema: str | None = None
) -> DataFrame:
    """Maintain towers, features, targets and predictions as tables in a `schema` of the session catalog.

    Writes `cell_towers`, `signal_features`, `signal_observations` and `signal_predictions`, merges the change feed
    into the features, and rescores the holdout cells. The current rows can then be queried with SQL, and are
    returned joined by cell. If `schema` is omitted, a new one is created in the shared scratch directory.
    """
    if schema is None:
        schema = f"hexcast_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE SCHEMA {schema} LOCATION {sql_string_literal(scratch_path(spark, 'schema'))}"
        )
    source_ns = Namespace(spark, source)
    out = Namespace.for_output(spark, CATALOG_PREFIX + schema)
    for target_name, source_name, key, description in (
        (
            "cell_towers",
            "cell_towers",
            "tower_id",
            "Position, type and band of each tower.",
        ),
        ("signal_features", "stored_features", CELL_KEY, FEATURE_TABLE_DESCRIPTION),
        (
            "signal_observations",
            "stored_observations",
            CELL_KEY,
            "Mean RSRP and split per cell.",
        ),
        (
            "signal_predictions",
            "stored_predictions",
            CELL_KEY,
            "Predicted RSRP per holdout cell.",
        ),
    ):
        out.table(target_name).replace(source_ns.read(source_name), [key], description)
    merge_changes(out.table("signal_features"), source_ns.read("feature_change_log"))

    features_df = out.read("signal_features")
    observations_df = out.read("signal_observations")
    champion = ModelRegistry(source_ns).champion()
    prediction_table = out.table("signal_predictions")
    scored_df = score_batch(
        champion, observations_df.filter(col("split") == HOLDOUT), features_df
    )
    prediction_table.replace(
        scored_df.select(CELL_KEY, TARGET, "prediction"),
        [CELL_KEY],
        prediction_table.version().description,
    )

    actual_df = observations_df.select(
        CELL_KEY, col(TARGET).alias("actual_rsrp"), "split"
    )
    predicted_df = out.read("signal_predictions").select(
        CELL_KEY, col("prediction").alias("predicted_rsrp")
    )
    return features_df.join(actual_df, CELL_KEY, "left").join(
        predicted_df, CELL_KEY, "left"
    )


def _scored_cells(out: Namespace) -> DataFrame:
    counts_df = out.read("stored_features").select(CELL_KEY, "measurement_count")
    predictions_df = out.read("stored_predictions").drop(TARGET)
    return counts_df.join(out.read("stored_observations"), CELL_KEY).join(
        predictions_df, CELL_KEY, "left"
    )
