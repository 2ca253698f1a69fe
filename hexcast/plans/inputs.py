"""Input loading and preparation shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull

from hexcast.domain import CELL_KEY, TARGET
from hexcast.operators.features import (
    cell_features,
    build_tower_index,
    reading_features,
)
from hexcast.operators.grids import Grid, assign_cells
from hexcast.operators.maps import map_view
from hexcast.operators.readings import (
    FEATURE_INPUTS,
    distinct_readings,
    parse_valid_readings,
)
from hexcast.sources import Namespace


def resolve_grid(tables: Namespace, override: Grid | None = None) -> Grid:
    """Return the stored cells' grid: `override` if set, else the one recorded by the feature job, else equal-area."""
    return Grid(
        override or tables.get_property("stored_features", "grid") or Grid.EQUAL_AREA
    )


def require_equal_area(tables: Namespace) -> None:
    """Raise unless the stored cells use the equal-area grid, for jobs that derive cells from neighbours or an area."""
    if resolve_grid(tables) is not Grid.EQUAL_AREA:
        raise ValueError(
            f"this job needs cells of the equal-area grid, and {tables.path} has {resolve_grid(tables)}"
        )


def measurements(tables: Namespace, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Load the deduplicated readings with their position, time, `rsrp`, `copies` and any `extra_columns`."""
    return distinct_readings(
        parse_valid_readings(tables.read("signal_points")), extra_columns
    )


def load_enriched_readings(
    tables: Namespace, grid: Grid = Grid.EQUAL_AREA
) -> DataFrame:
    """Load the deduplicated readings with their `signal_id`, cell id and all reading features."""
    readings = reading_features(
        measurements(tables, FEATURE_INPUTS),
        build_tower_index(tables.read("cell_towers")),
    )
    return assign_cells(readings, grid=grid)


def compute_current_features(tables: Namespace, grid: Grid | None = None) -> DataFrame:
    """Compute each cell's features and target from the raw readings, using the grid of the stored cells."""
    return cell_features(load_enriched_readings(tables, resolve_grid(tables, grid)))


def select_split(tables: Namespace, split: str) -> DataFrame:
    """Return the cell key and target of the stored observations in `split`."""
    return (
        tables.read("stored_observations")
        .filter(col("split") == split)
        .select(CELL_KEY, TARGET)
    )


def labelled_cells(tables: Namespace, split: str) -> DataFrame:
    """Return the cells in `split` that have both a non-null target and stored features."""
    return (
        select_split(tables, split)
        .filter(isnotnull(TARGET))
        .join(tables.read("stored_features"), CELL_KEY)
    )


def load_stored_view(tables: Namespace) -> DataFrame:
    """Build the `map_view` from the stored features, observations and predictions."""
    return map_view(
        *map(
            tables.read,
            ("stored_features", "stored_observations", "stored_predictions"),
        )
    )


def map_source_versions(tables: Namespace) -> dict[str, str | None]:
    """Return the current version of each table that `map_predictions` is derived from."""
    return {
        name: tables.state_of(name)
        for name in ("stored_features", "stored_predictions", "model_versions")
    }


def has_current_map_predictions(tables: Namespace, out: Namespace) -> bool:
    """Return whether `out` has `map_predictions` built from the current features, predictions and models."""
    return out.has("map_predictions") and out.get_property(
        "map_predictions", "basis"
    ) == map_source_versions(tables)


def load_display_view(tables: Namespace) -> DataFrame:
    """Load the stored view, filling missing predictions from `map_predictions` if that table is up to date."""
    if not has_current_map_predictions(tables, tables):
        return load_stored_view(tables)
    map_predictions = tables.read("map_predictions").select(
        CELL_KEY, col("predicted_rsrp").alias("merged")
    )
    view = load_stored_view(tables).join(map_predictions, CELL_KEY, "left")
    return view.withColumn("predicted_rsrp", coalesce("predicted_rsrp", "merged")).drop(
        "merged"
    )
