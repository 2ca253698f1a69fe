"""Jobs that produce the data for the coverage map."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    isnull,
    posexplode,
    size,
    struct,
    when,
)

from hexcast.domain import CELL_KEY, TARGET, TYPICAL_RSRP_RANGE
from hexcast.functions import colors, geojson
from hexcast.functions.keys import string_to_cell
from hexcast.functions.numbers import round_half_up, scale_to_range
from hexcast.model.registry import ModelRegistry
from hexcast.model.scoring import predict
from hexcast.operators import maps
from hexcast.operators.grids import Grid, outline_cells
from hexcast.operators.projection import with_columns_no_pushdown
from hexcast.plans.inputs import load_display_view, resolve_grid, load_stored_view
from hexcast.sources import Namespace

# Fixed-scale opacity for cells with and without a measured value, respectively.
_FIXED_SCALE_ALPHA = (180, 100)


def _fill_missing_predictions(view: DataFrame, tables: Namespace) -> DataFrame:
    """Fill missing predictions using the Champion model; `origin` marks each prediction as stored or fresh."""
    scored = view.withColumn(
        "fresh",
        predict(ModelRegistry(tables).champion().trees, where=isnull("predicted_rsrp")),
    )
    return scored.withColumns(
        {
            "origin": when(isnull("predicted_rsrp"), "fresh").otherwise("stored"),
            "predicted_rsrp": coalesce("predicted_rsrp", round_half_up(col("fresh"))),
        }
    )


def export_map_view(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    grid: Grid | None = None,
) -> DataFrame:
    """Export every cell with its boundary, signal, prediction and labels to `map_view`, as JSON sorted by key."""
    tables = Namespace(spark, source)
    out = Namespace.for_output(spark, output)
    records = maps.map_records(
        load_display_view(tables).orderBy(CELL_KEY), resolve_grid(tables, grid)
    )
    counts = Observation()
    exported = out.table("map_view").replace(
        records.observe(counts, *maps.coverage_counts()), file_format="json"
    )
    out.report("export_map_view", counts.get)
    return exported.read()


def export_tower_layer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export every tower with its map colour to `tower_layer`, as JSON sorted by id."""
    layer = maps.tower_layer(
        Namespace(spark, source).read("cell_towers").orderBy("tower_id")
    )
    return (
        Namespace.for_output(spark, output)
        .table("tower_layer")
        .replace(layer, file_format="json")
        .read()
    )


def cell_boundaries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    grid: Grid | None = None,
) -> DataFrame:
    """Write each stored cell as a GeoJSON polygon to `cell_polygons`, then read back and return the vertices."""
    tables = Namespace(spark, source)
    cells = outline_cells(
        tables.read("stored_features").select(CELL_KEY), grid=resolve_grid(tables, grid)
    )
    polygons = cells.select(CELL_KEY, geojson.polygon(col("boundary")).alias("polygon"))
    stored_polygons = (
        Namespace.for_output(spark, output)
        .table("cell_polygons")
        .replace(polygons)
        .read()
    )
    vertices = stored_polygons.select(
        CELL_KEY, posexplode(geojson.outer_ring("polygon")).alias("vertex", "corner")
    )
    return vertices.withColumns(
        {"longitude": get("corner", 0), "latitude": get("corner", 1)}
    ).drop("corner")


def map_layer(spark: SparkSession, source: str) -> DataFrame:
    """Compute each cell's colour, opacity and elevation from its predicted or actual signal, scaled to the data."""
    return maps.map_layer(load_display_view(Namespace(spark, source)))


def fixed_scale_colors(spark: SparkSession, source: str) -> DataFrame:
    """Colour the measured cells from red at -120 dBm to green at -60 dBm, so that maps are comparable across runs."""
    observations = Namespace(spark, source).read("stored_observations")
    scaled = observations.select(
        CELL_KEY,
        scale_to_range(col(TARGET), *TYPICAL_RSRP_RANGE).alias("scale_position"),
    )
    position = col("scale_position")
    color = when(position.isNotNull(), colors.blended_ramp(position)).otherwise(
        colors.rgb(colors.NO_SIGNAL_COLOR)
    )
    alpha = when(position.isNotNull(), _FIXED_SCALE_ALPHA[0]).otherwise(
        _FIXED_SCALE_ALPHA[1]
    )
    return scaled.withColumn("color", color).select(
        CELL_KEY, position, "color.*", alpha.alias("alpha")
    )


def map_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return a single-row map summary: cell, split and tower counts, error metrics and the signal range."""
    tables = Namespace(spark, source)
    summary = load_display_view(tables).agg(
        struct(*maps.coverage_counts()).alias("cells"),
        struct(*maps.map_metrics(), *maps.value_range()).alias("signal"),
    )
    tower_count = tables.read("cell_towers").agg(count("*")).scalar()
    return summary.select("cells.*", tower_count.alias("tower_count"), "signal.*")


def map_metrics_by_split(spark: SparkSession, source: str) -> DataFrame:
    """Compute error metrics for the fully scored map, grouped by split and prediction origin (stored or fresh).

    The model was trained on the train cells, so a single metric for the whole map would be optimistic.
    """
    tables = Namespace(spark, source)
    view = _fill_missing_predictions(
        load_stored_view(tables).filter(isnotnull("actual_rsrp")), tables
    )
    return (
        view.groupBy("split", "origin")
        .agg(*maps.map_metrics())
        .filter(col("scored_cells") > 0)
    )


def clicked_cell_details(spark: SparkSession, source: str) -> DataFrame:
    """Build the detail panel of every clicked cell, scoring it on demand: error, band, text and comparison bars.

    A click is a request for exactly one key.
    """
    tables = Namespace(spark, source)
    clicks = tables.read("app_requests").filter(size("cell_hexes") == 1)
    clicks = with_columns_no_pushdown(
        clicks, {CELL_KEY: string_to_cell(get("cell_hexes", 0))}
    )
    click_counts = clicks.groupBy(CELL_KEY).agg(
        count_distinct("request_id").alias("click_count")
    )
    cells = click_counts.join(tables.read("stored_features"), CELL_KEY)
    view = maps.map_view(
        cells, tables.read("stored_observations"), tables.read("stored_predictions")
    )
    return maps.detail_panels(
        _fill_missing_predictions(view, tables), CELL_KEY, "click_count"
    )


def cell_tooltips(spark: SparkSession, source: str) -> DataFrame:
    """Build each cell's tooltip text: prediction status, signal, error and features with units."""
    return maps.tooltips(load_display_view(Namespace(spark, source)))
