"""Prepare cell data for map display: records, tooltips, layer styling and summary aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from hexcast.domain import CELL_KEY, HOLDOUT, TARGET, TRAIN, TYPICAL_RSRP_RANGE
from hexcast.functions import colors, display, metrics
from hexcast.functions.codes import BANDS, NETWORKS, TOWER_TYPES
from hexcast.functions.keys import cell_to_string
from hexcast.functions.numbers import (
    clamp,
    position_in_range,
    round_half_even,
    scale_to_range,
)
from hexcast.operators.grids import Grid, assign_cells, outline_cells
from hexcast.operators.projection import with_columns_no_pushdown

# Cell opacities are ordered as (has prediction, measured only, neither). Towers use a single opacity.
FILL_ALPHA = (190, 90, 40)
LINE_ALPHA = (220, 110, 60)
TOWER_ALPHA = 230

# Elevation of a cell whose prediction equals the strongest measured signal.
FULL_ELEVATION = 50

_ONE_DECIMAL_COLUMNS = (
    "avg_distance_to_nearest_tower",
    "avg_tower_count_within_500m",
    "avg_wifi_rssi",
)


def dominant_labels() -> dict[str, Column]:
    """Decode a cell's three dominant category codes into display labels."""
    return {
        "tower_type": TOWER_TYPES.decode("dominant_tower_type_enc"),
        "freq_band": BANDS.decode("dominant_freq_band_enc"),
        "network_type": NETWORKS.decode("dominant_network_type_enc"),
    }


def map_view(
    features: DataFrame, observations: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Left join `actual_rsrp`, `split` and `predicted_rsrp` to the features, rounding RSRP to two decimal places."""
    actual_df = observations.select(
        CELL_KEY, round_half_even(TARGET).alias("actual_rsrp"), "split"
    )
    predicted_df = predictions.select(
        CELL_KEY, round_half_even("prediction").alias("predicted_rsrp")
    )
    return features.join(actual_df, CELL_KEY, "left").join(
        predicted_df, CELL_KEY, "left"
    )


def _display_columns() -> list[Column | str]:
    return [
        "latitude",
        "longitude",
        *(round_half_even(name, 1).alias(name) for name in _ONE_DECIMAL_COLUMNS),
        "measurement_count",
        "actual_rsrp",
        "split",
        "predicted_rsrp",
        *(label.alias(name) for name, label in dominant_labels().items()),
    ]


def _with_error(view: DataFrame) -> DataFrame:
    """Add the `signed_error`, `error_band` and `error_text` columns."""
    error = col("signed_error")
    error_df = view.withColumn(
        "signed_error", display.signed_error(col("predicted_rsrp"), col("actual_rsrp"))
    )
    return error_df.withColumns(
        {
            "error_band": display.error_band(error),
            "error_text": display.format_measure(error, 2, "dBm", signed=True),
        }
    )


def map_records(view: DataFrame, grid: Grid = Grid.EQUAL_AREA) -> DataFrame:
    """Build the records loaded by the map client.

    The stored key is preserved because scoring requests use it for lookups. The boundary is derived from the row's
    coordinates, so a row with an incorrect key is still drawn in the right place.
    """
    boundaries_df = outline_cells(
        assign_cells(view, into="_true_cell", grid=grid), "_true_cell", grid
    )
    return boundaries_df.select(
        cell_to_string(CELL_KEY).alias("cell_hex"), "boundary", *_display_columns()
    )


def tooltips(view: DataFrame) -> DataFrame:
    """Format each cell's tooltip fields from the same rounded values as its map record."""

    def format_column(column: str, unit: str, decimals: int = 1) -> Column:
        return display.format_measure(col(column), decimals, unit)

    return _with_error(view.select(CELL_KEY, *_display_columns())).select(
        cell_to_string(CELL_KEY).alias("cell_hex"),
        when(isnull("predicted_rsrp"), "Unpredicted")
        .otherwise("Predicted")
        .alias("status"),
        format_column("actual_rsrp", "dBm").alias("actual_text"),
        format_column("predicted_rsrp", "dBm").alias("predicted_text"),
        "error_text",
        "error_band",
        format_column("avg_distance_to_nearest_tower", "m").alias("distance_text"),
        format_column("avg_tower_count_within_500m", "/ 500m").alias("density_text"),
        format_column("avg_wifi_rssi", "dBm").alias("wifi_text"),
        format_column("measurement_count", "", decimals=0).alias("measurements_text"),
        "network_type",
        "tower_type",
        "freq_band",
        "split",
    )


def detail_panels(view: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus each cell's signal, error, and actual and predicted bar lengths as percentages."""

    def scale_to_percent(column: str) -> Column:
        return when(
            isnotnull("signed_error"),
            scale_to_range(col(column), *TYPICAL_RSRP_RANGE) * 100,
        )

    return _with_error(view).select(
        *columns,
        "actual_rsrp",
        "predicted_rsrp",
        "signed_error",
        "error_band",
        "error_text",
        scale_to_percent("actual_rsrp").alias("actual_pct"),
        scale_to_percent("predicted_rsrp").alias("predicted_pct"),
    )


def coverage_counts() -> list[Column]:
    """Return aggregate expressions for a map view's total, predicted, unpredicted and per-split cell counts."""
    return [
        count("*").alias("total_cells"),
        count("predicted_rsrp").alias("predicted_cells"),
        count_if(isnull("predicted_rsrp")).alias("unpredicted_cells"),
        *(
            count_if(col("split") == split).alias(f"{split}_cells")
            for split in (TRAIN, HOLDOUT)
        ),
    ]


def map_metrics() -> list[Column]:
    """Return count, MAE, RMSE and mean aggregates over the map view cells with both actual and predicted RSRP."""
    actual = col("actual_rsrp")
    predicted = col("predicted_rsrp")
    error = predicted - actual
    return [
        count(error).alias("scored_cells"),
        metrics.mae(error).alias("mae"),
        metrics.rmse(error).alias("rmse"),
        avg(when(predicted.isNotNull(), actual)).alias("avg_actual"),
        avg(when(actual.isNotNull(), predicted)).alias("avg_predicted"),
    ]


def value_range(default: tuple[float, float] = TYPICAL_RSRP_RANGE) -> list[Column]:
    """Return aggregate expressions for a map view's min and max measured RSRP, falling back to `default`."""
    return [
        coalesce(F.min("actual_rsrp"), lit(default[0])).alias("range_lo"),
        coalesce(F.max("actual_rsrp"), lit(default[1])).alias("range_hi"),
    ]


def map_layer(view: DataFrame) -> DataFrame:
    """Compute each cell's colour, opacity and elevation, scaled to the measured signal range."""
    bounds = view.agg(struct(*value_range())).scalar()
    low = col("bounds.range_lo")
    high = col("bounds.range_hi")
    predicted = col("predicted_rsrp")
    rsrp = col("shown_rsrp")
    signal_df = with_columns_no_pushdown(
        view, {"bounds": bounds, "shown_rsrp": coalesce(predicted, "actual_rsrp")}
    )

    def select_alpha(levels: tuple[int, int, int]) -> Column:
        return (
            when(predicted.isNotNull(), levels[0])
            .when(rsrp.isNotNull(), levels[1])
            .otherwise(levels[2])
        )

    color = when(rsrp.isNull(), colors.rgb(colors.NO_SIGNAL_COLOR)).otherwise(
        colors.stepped_ramp(col("position"))
    )
    elevation = (
        clamp(position_in_range(predicted, low, high), 0.0, float("inf"))
        * FULL_ELEVATION
    )
    colored_df = signal_df.withColumn(
        "position", scale_to_range(rsrp, low, high)
    ).withColumn("color", color)
    return colored_df.select(
        CELL_KEY,
        rsrp,
        "color.*",
        select_alpha(FILL_ALPHA).alias("fill_alpha"),
        select_alpha(LINE_ALPHA).alias("line_alpha"),
        when(predicted.isNull(), 0.0).otherwise(elevation).alias("elevation"),
    )


def tower_layer(towers: DataFrame) -> DataFrame:
    """Add each tower's colour and opacity, using a distinct colour for macro towers."""
    is_macro = col("tower_type") == "macro"
    color = when(is_macro, colors.rgb(colors.MACRO_TOWER_COLOR)).otherwise(
        colors.rgb(colors.OTHER_TOWER_COLOR)
    )
    return towers.withColumn("color", color).select(
        *towers.columns, "color.*", lit(TOWER_ALPHA).alias("alpha")
    )
