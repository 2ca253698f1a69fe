"""Jobs that build and refresh the feature tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from hexcast.domain import CELL_KEY, FEATURES, HOLDOUT, TRAIN
from hexcast.functions.splits import assign_split
from hexcast.operators import changes
from hexcast.operators.features import (
    READING_FEATURES,
    cell_features,
    cell_features_by_build,
    build_tower_index,
    legacy_pair_count,
)
from hexcast.operators.grids import Grid
from hexcast.operators.readings import parse_valid_readings
from hexcast.plans.feature_store import (
    FEATURE_TABLE_DESCRIPTION,
    FeatureFeed,
    LiveFeatures,
    merge_changes,
    write_training_tables,
)
from hexcast.plans.inputs import (
    compute_current_features,
    load_enriched_readings,
    resolve_grid,
)
from hexcast.sources import Namespace, materialize


def received_between(time_range: str) -> Column:
    """Return a predicate for `received_at` falling in the half-open range `<start>/<end>`.

    Each bound is an ISO date or timestamp, UTC by default, and may be empty to leave that side unbounded.
    """

    def parse_bound(text: str) -> Column:
        parsed = datetime.fromisoformat(text)
        return lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))

    (start, end), received_at, unbounded = (
        time_range.split("/"),
        col("received_at"),
        lit(True),
    )
    return (received_at >= parse_bound(start) if start else unbounded) & (
        received_at < parse_bound(end) if end else unbounded
    )


def load_readings_in_range(tables: Namespace, time_range: str) -> DataFrame:
    """Load the valid readings received in `time_range` (see `received_between`)."""
    return parse_valid_readings(
        tables.read("signal_points").filter(received_between(time_range))
    )


def build_features_by_range(
    tables: Namespace, time_ranges: Sequence[str], grid: Grid
) -> dict[str, DataFrame]:
    """Build the cell features for each `received_between` range in a single pass over the readings."""
    readings = parse_valid_readings(tables.read("signal_points"))
    towers = build_tower_index(tables.read("cell_towers"))
    builds = materialize(
        cell_features_by_build(
            readings, towers, {r: received_between(r) for r in time_ranges}, grid
        )
    )
    return {r: builds.filter(col("build") == r) for r in time_ranges}


def build_cell_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    grid: Grid = Grid.EQUAL_AREA,
    legacy_density: bool = False,
) -> DataFrame:
    """Aggregate raw readings and towers into eleven features per cell, with targets split into train and holdout.

    Writes `cell_towers`, `stored_features` and `stored_observations`, and reports row and cell counts.
    With `legacy_density`, nearby towers are counted the same way as in the legacy feature tables.
    """
    tables = Namespace(spark, source)
    out = Namespace.for_output(spark, output)
    readings = load_enriched_readings(tables, grid)
    if legacy_density:
        readings = readings.withColumn(
            "tower_count_within_500m", legacy_pair_count("tower_count_within_500m")
        )
    cells = cell_features(readings, usable_rows=F.sum("copies"))
    counts = Observation()
    observed_cells = cells.withColumn("split", assign_split(col(CELL_KEY))).observe(
        counts,
        coalesce(F.sum("usable_rows"), lit(0)).alias("usable_rows"),
        count("*").alias("cells"),
        *(
            count_if(col("split") == split).alias(f"{split}_cells")
            for split in (TRAIN, HOLDOUT)
        ),
    )
    cells = materialize(observed_cells)

    out.table("cell_towers").replace(tables.read("cell_towers"))
    write_training_tables(out, cells, grid, grouped=True)
    out.report(
        "build_cell_features",
        {"raw_rows": tables.read("signal_points").count(), **counts.get},
    )
    return cells.drop("usable_rows")


def build_legacy_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the feature tables with H3 keys and the legacy tower density, for models trained on legacy tables."""
    return build_cell_features(spark, source, output, Grid.H3, legacy_density=True)


def build_reading_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the `reading_features` table: cell, tower, network, time and Wi-Fi features per deduplicated reading."""
    features = load_enriched_readings(Namespace(spark, source)).select(
        "signal_id", CELL_KEY, "rsrp", *READING_FEATURES
    )
    table = Namespace.for_output(spark, output).table("reading_features")
    return table.replace(
        features, ["signal_id"], "Tower, network and time features per reading."
    ).read()


def refresh_cell_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: str = "2025-03-27",
    grid: Grid = Grid.EQUAL_AREA,
) -> DataFrame:
    """Incrementally refresh `stored_features` and `stored_observations` with readings received since a date or time.

    Only the affected cells are upserted, and increments may overlap. Tables that were not created by a previous
    refresh are first bootstrapped from the earlier readings. The result equals a full rebuild, and `refresh_action`
    records how this increment affected each cell.
    """
    tables = Namespace(spark, source)
    store = LiveFeatures(tables, Namespace.for_output(spark, output), grid)
    history_range = f"/{since}"
    new_range = f"{since}/"
    if not store.is_live():
        store.build(load_readings_in_range(tables, history_range), history_range)
    store.take_in(load_readings_in_range(tables, new_range), new_range)
    return store.read().join(store.increments.actions(new_range), CELL_KEY)


def feature_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    old_before: str = "2025-03-28",
    new_since: str = "2025-03-02",
    grid: Grid = Grid.EQUAL_AREA,
) -> DataFrame:
    """Build the features for an old and a new arrival time range, and write the change feed between the two.

    Both builds stay readable as successive versions of `stored_features`. The changes are appended to the
    `feature_change_log` feed, which `stream_sync_online_features` can consume.
    """
    out = Namespace.for_output(spark, output)
    feed = FeatureFeed(out)
    time_ranges = (f"/{old_before}", f"{new_since}/")
    builds = build_features_by_range(Namespace(spark, source), time_ranges, grid)
    commit_versions = [
        feed.add_build(cells, time_range, grid) for time_range, cells in builds.items()
    ]
    latest_changes = out.read("feature_change_log").filter(
        col("commit_version") == commit_versions[-1]
    )
    return latest_changes.select(CELL_KEY, "change_type", *FEATURES)


def apply_feature_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the output's `stored_features`, which is initialised from the source table.

    The result does not depend on the order of the feed or on how it is batched across runs.
    """
    tables = Namespace(spark, source)
    target = Namespace.for_output(spark, output).table("stored_features")
    if not target.get_property("follows_feed"):
        snapshot = changes.with_initial_version(tables.read("stored_features"))
        target.replace(
            snapshot,
            [CELL_KEY],
            FEATURE_TABLE_DESCRIPTION,
            grid=resolve_grid(tables),
            follows_feed=True,
        )
    return merge_changes(target, tables.read("feature_change_log")).read()


def feature_drift(
    spark: SparkSession, source: str, grid: Grid | None = None
) -> DataFrame:
    """Measure drift between the stored features and those computed from the current readings."""
    tables = Namespace(spark, source)
    return changes.compute_drift(
        tables.read("stored_features"),
        compute_current_features(tables, grid),
        CELL_KEY,
        FEATURES,
    )
