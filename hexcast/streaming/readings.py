"""Streaming jobs that process readings as they are uploaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, sqrt, try_divide

from hexcast.domain import CELL_KEY
from hexcast.functions import utc
from hexcast.functions.codes import NETWORKS
from hexcast.model.registry import ModelRegistry
from hexcast.model.scoring import predict
from hexcast.operators.grids import Grid, assign_cells
from hexcast.operators.joins import join_skewed, prefilter_by_batch
from hexcast.operators.proximity import site_features
from hexcast.operators.readings import (
    FEATURE_INPUTS,
    MEASUREMENT_KEY,
    parse_valid_readings,
)
from hexcast.operators.site_index import SiteIndex
from hexcast.plans.feature_store import LiveFeatures
from hexcast.plans.inputs import resolve_grid
from hexcast.sources import Namespace, materialize
from hexcast.streaming.runner import (
    Batch,
    TriggerOptions,
    dedupe_messages,
    run_foreach_batch,
)


def _read_valid_stream(source_ns: Namespace, pace: TriggerOptions) -> DataFrame:
    return parse_valid_readings(
        source_ns.read_stream("signal_points", pace.files_per_batch)
    )


def _read_deduped_stream(
    source_ns: Namespace, pace: TriggerOptions, grid: Grid, *columns: str
) -> DataFrame:
    """Return a deduplicated stream of readings with `signal_id`, `rsrp`, the cell key and the given columns."""
    output_cols = "signal_id", *columns, "rsrp"
    readings_df = _read_valid_stream(source_ns, pace).select(
        *dict.fromkeys([*output_cols, "latitude", "longitude"])
    )
    return dedupe_messages(
        assign_cells(readings_df, grid=grid).select(*output_cols, CELL_KEY), "signal_id"
    )


def stream_enrich_readings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
    grid: Grid = Grid.EQUAL_AREA,
) -> DataFrame:
    """Append each incoming reading to `enriched_readings`, with its cell, nearest tower and tower density."""
    source_ns = Namespace(spark, source)
    table = Namespace.for_output(spark, output).table("enriched_readings")
    tower_index = SiteIndex(source_ns.read("cell_towers"))

    def enrich_batch(batch: Batch) -> None:
        enriched_df = site_features(batch.rows, tower_index).withColumnRenamed(
            "tower_count", "tower_count_within_500m"
        )
        columns = (
            "signal_id",
            "reading_time",
            "rsrp",
            CELL_KEY,
            "tower_id",
            "distance_m",
            "tower_count_within_500m",
        )
        batch.append(table, enriched_df.select(*columns))

    return run_foreach_batch(
        table,
        _read_deduped_stream(source_ns, pace, grid, *MEASUREMENT_KEY),
        enrich_batch,
        pace,
    )


def stream_cell_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
    grid: Grid = Grid.EQUAL_AREA,
) -> DataFrame:
    """Incrementally update `stored_features` and `stored_observations` so they always match a full batch build."""
    source_ns = Namespace(spark, source)
    live_features = LiveFeatures(source_ns, Namespace.for_output(spark, output), grid)

    def ingest_batch(batch: Batch) -> None:
        live_features.take_in(batch.rows, f"batch {batch.id}")

    readings_df = _read_valid_stream(source_ns, pace).select(
        *MEASUREMENT_KEY, "rsrp", *FEATURE_INPUTS
    )
    run_foreach_batch(live_features.increments.totals, readings_df, ingest_batch, pace)
    return live_features.read()


def stream_hourly_cell_signal(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
    grid: Grid = Grid.EQUAL_AREA,
) -> DataFrame:
    """Aggregate RSRP by cell and event-time hour into `hourly_cell_signal`. Late readings update their hour."""
    table = Namespace.for_output(spark, output).table("hourly_cell_signal")
    readings_df = _read_deduped_stream(
        Namespace(spark, source), pace, grid, "reading_time"
    ).filter(isnotnull("reading_time"))
    hourly_df = readings_df.groupBy(
        CELL_KEY, utc.hour_start("reading_time").alias("hour_start")
    ).agg(
        count("*").alias("reading_count"),
        avg("rsrp").alias("avg_rsrp"),
        F.min("rsrp").alias("min_rsrp"),
        F.max("rsrp").alias("max_rsrp"),
    )

    def upsert_changed_hours(batch: Batch) -> None:
        batch.upsert(table, batch.rows, [CELL_KEY, "hour_start"])

    return run_foreach_batch(
        table, hourly_df, upsert_changed_hours, pace, mode="update"
    )


def stream_prediction_error(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
    grid: Grid | None = None,
) -> DataFrame:
    """Monitor the Champion's error on live readings by arrival date and network type, to indicate when to retrain.

    `prediction_error` stores the error metrics along with their underlying running sums, which each batch updates.
    """
    source_ns = Namespace(spark, source)
    table = Namespace.for_output(spark, output).table("prediction_error")
    key = ["received_date", "network_type"]
    champion = ModelRegistry(source_ns).champion()
    features_df = source_ns.read(champion.lookup.table_name)
    predictions_df = materialize(
        features_df.select(CELL_KEY, predict(champion.trees).alias("prediction"))
    )

    error = col("prediction") - col("rsrp")
    segments = {
        "received_date": utc.date("received_at"),
        "network_type": NETWORKS.decode("network_type_enc"),
    }
    sums = {
        "reading_count": count("*"),
        "scored_count": count(error),
        "error_sum": F.sum(error),
        "absolute_sum": F.sum(F.abs(error)),
        "squared_sum": F.sum(error * error),
    }
    metrics = {
        "mean_error": try_divide("error_sum", "scored_count"),
        "mae": try_divide("absolute_sum", "scored_count"),
        "rmse": sqrt(try_divide("squared_sum", "scored_count")),
    }

    def update_metrics(batch: Batch) -> None:
        with batch.cached() as batch_df:
            lookup_df = prefilter_by_batch(predictions_df, batch_df, CELL_KEY)
            scored_df = join_skewed(
                batch_df, lookup_df, [CELL_KEY], "left", spread_by=["signal_id"]
            ).withColumns(segments)
            totals_df = scored_df.groupBy(key).agg(
                *(expr.alias(name) for name, expr in sums.items())
            )
            if table.exists():
                combined_df = totals_df.unionByName(
                    table.read().select(totals_df.columns)
                )
                totals_df = combined_df.groupBy(key).agg(
                    *(F.sum(name).alias(name) for name in sums)
                )
            batch.upsert(table, totals_df.withColumns(metrics), key)

    readings_df = _read_deduped_stream(
        source_ns,
        pace,
        resolve_grid(source_ns, grid),
        "received_at",
        "network_type_enc",
    )
    return run_foreach_batch(table, readings_df, update_metrics, pace).select(
        *key, "reading_count", "scored_count", *metrics
    )
