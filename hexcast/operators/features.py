"""Reading-level and cell-level model features.

Cell features are derived from totals: sums, counts and a count per category code. Totals are additive, so they are
partially aggregated before the shuffle, stay a fixed size even for hot cells, and can be updated incrementally.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from hexcast.domain import CELL_KEY, FEATURES, TARGET
from hexcast.functions import utc
from hexcast.functions.codes import BANDS, NETWORKS, TOWER_TYPES, UNKNOWN_CODE
from hexcast.operators.grids import Grid, assign_cells
from hexcast.operators.proximity import site_features
from hexcast.operators.readings import MEASUREMENT_KEY, dedupe_sort_key
from hexcast.operators.site_index import SiteIndex

# Maps each tower-derived feature of a position to the cell feature that it rolls up to.
TOWER_FEATURES = {
    "distance_to_nearest_tower": "avg_distance_to_nearest_tower",
    "nearest_tower_type_enc": "dominant_tower_type_enc",
    "nearest_tower_freq_band_enc": "dominant_freq_band_enc",
    "tower_count_within_500m": "avg_tower_count_within_500m",
}
READING_FEATURES = (
    *TOWER_FEATURES,
    "network_type_enc",
    "hour_of_day",
    "day_of_week",
    "wifi_rssi_filled",
)

# Cell features aggregated by mean and by mode, each mapped to its source reading feature.
_MEAN_FEATURES = {
    "latitude": "latitude",
    "longitude": "longitude",
    "avg_distance_to_nearest_tower": "distance_to_nearest_tower",
    "avg_tower_count_within_500m": "tower_count_within_500m",
    "avg_hour_of_day": "hour_of_day",
    "avg_day_of_week": "day_of_week",
    "avg_wifi_rssi": "wifi_rssi_filled",
    TARGET: "rsrp",
}
_MODE_FEATURES = {
    "dominant_tower_type_enc": ("nearest_tower_type_enc", TOWER_TYPES),
    "dominant_freq_band_enc": ("nearest_tower_freq_band_enc", BANDS),
    "dominant_network_type_enc": ("network_type_enc", NETWORKS),
}
_NULLABLE_FEATURES = (
    "distance_to_nearest_tower",
    "hour_of_day",
    "day_of_week",
    "wifi_rssi_filled",
)


def build_tower_index(towers_df: DataFrame) -> SiteIndex:
    """Build the spatial index used by the feature operators, including each tower's encoded type and band."""
    encoded_cols = {
        "nearest_tower_type_enc": TOWER_TYPES.encode("tower_type"),
        "nearest_tower_freq_band_enc": BANDS.encode("freq_band"),
    }
    return SiteIndex(towers_df.withColumns(encoded_cols), carry=list(encoded_cols))


def tower_features(points_df: DataFrame, towers: SiteIndex) -> DataFrame:
    """Add the four `TOWER_FEATURES` to rows with a position."""
    encoded_cols = ("nearest_tower_type_enc", "nearest_tower_freq_band_enc")
    return site_features(points_df, towers).select(
        *points_df.columns,
        col("distance_m").alias("distance_to_nearest_tower"),
        *(coalesce(name, lit(UNKNOWN_CODE)).alias(name) for name in encoded_cols),
        col("tower_count").alias("tower_count_within_500m"),
    )


def legacy_pair_count(tower_count_col: str) -> Column:
    """Reproduce the tower density that legacy feature tables store for a deduplicated reading.

    The legacy logic counted reading-tower pairs before deduplication and joined the counts back on position and time.
    The count is therefore multiplied by `copies`, and is 0 for a reading with a null timestamp.
    """
    return when(
        isnotnull("reading_time"), col(tower_count_col) * col("copies")
    ).otherwise(0)


def handset_features(
    readings_df: DataFrame, wifi_fill: float | None = 0.0
) -> DataFrame:
    """Add the UTC hour and weekday, and Wi-Fi RSSI with nulls replaced by `wifi_fill`.

    The models expect a fill value of 0, even though it implies a very strong signal. Pass None to keep nulls.
    """
    return readings_df.withColumns(
        {
            "hour_of_day": utc.hour_of_day("reading_time"),
            "day_of_week": utc.day_of_week("reading_time"),
            "wifi_rssi_filled": coalesce("wifi_rssi", lit(wifi_fill)),
        }
    )


def reading_features(
    readings_df: DataFrame, towers: SiteIndex, wifi_fill: float | None = 0.0
) -> DataFrame:
    """Add all `READING_FEATURES` to readings that have a position, a timestamp and the `FEATURE_INPUTS` columns."""
    return handset_features(tower_features(readings_df, towers), wifi_fill)


def total_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute additive totals from reading features."""
    agg_exprs = ["count(*) AS readings"]
    agg_exprs += [f"sum({name}) AS sum_{name}" for name in _MEAN_FEATURES.values()]
    agg_exprs += [f"count({name}) AS count_{name}" for name in _NULLABLE_FEATURES]
    for name, codebook in _MODE_FEATURES.values():
        agg_exprs += [
            f"count_if({name} = {code}) AS {name}_{i}"
            for i, code in enumerate(codebook.codes)
        ]
    return [F.expr(expr) for expr in agg_exprs]


def features_from_totals() -> list[Column]:
    """Return expressions that derive the eleven features and the target from the `total_aggregates` columns."""
    features = {"measurement_count": col("readings")}
    for feature, name in _MEAN_FEATURES.items():
        features[feature] = try_divide(
            f"sum_{name}", f"count_{name}" if name in _NULLABLE_FEATURES else "readings"
        )
    for feature, (name, codebook) in _MODE_FEATURES.items():
        features[feature] = codebook.dominant(
            array(*(f"{name}_{i}" for i in range(len(codebook.codes))))
        )
    return [features[name].alias(name) for name in (*FEATURES, TARGET)]


def cell_features(readings_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per `cell_id` with the eleven features, the target and any `extra_aggs`.

    `readings_df` must hold deduplicated readings with their `READING_FEATURES` and a cell id from any grid.
    """
    extra_cols = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    totals_df = readings_df.groupBy(CELL_KEY).agg(*total_aggregates(), *extra_cols)
    return totals_df.select(CELL_KEY, *features_from_totals(), *extra_aggs)


def cell_features_by_build(
    readings_df: DataFrame,
    towers: SiteIndex,
    build_filters: Mapping[str, Column],
    grid: Grid = Grid.EQUAL_AREA,
) -> DataFrame:
    """Compute cell features for several overlapping subsets of valid readings, identified by `build`.

    Each build is deduplicated independently, but a measurement is shuffled and spatially enriched only once.
    """
    survivors = [
        struct(
            lit(name).alias("build"),
            F.min(when(predicate, dedupe_sort_key())).alias("survivor"),
        )
        for name, predicate in build_filters.items()
    ]
    measurements_df = readings_df.groupBy(*MEASUREMENT_KEY).agg(
        array(*survivors).alias("survivors")
    )
    enriched_df = tower_features(assign_cells(measurements_df, grid=grid), towers)
    deduped_df = (
        enriched_df.select("*", inline("survivors"))
        .dropna(subset="survivor")
        .select("*", "survivor.*")
    )
    totals_df = (
        handset_features(deduped_df).groupBy("build", CELL_KEY).agg(*total_aggregates())
    )
    return totals_df.select("build", CELL_KEY, *features_from_totals())
