"""Reports on measurement coverage and signal quality by location and time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    percentile_approx,
    size,
    when,
)

from hexcast.domain import CELL_KEY, WEAK_SIGNAL_DBM
from hexcast.functions import utc
from hexcast.functions.codes import NETWORKS
from hexcast.operators.grids import assign_cells, assign_cells_per_resolution
from hexcast.operators.joins import join_skewed
from hexcast.operators.proximity import count_sites_within, nearest_site
from hexcast.operators.readings import FEATURE_INPUTS, parse_valid_readings
from hexcast.operators.site_index import SiteIndex
from hexcast.operators.zones import label_zones
from hexcast.plans.inputs import measurements
from hexcast.sources import Namespace

# Gives a standard error of 0.6% using at most 32 kB per HyperLogLog sketch.
_SKETCH_PRECISION = 15

# Gives a rank error of at most 0.1%.
_QUANTILE_ACCURACY = 1_000
_PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def coverage_by_resolution(
    spark: SparkSession, source: str, coarsest: int = 7, finest: int = 10
) -> DataFrame:
    """Aggregate signal strength per cell at multiple resolutions, for different map zoom levels.

    Cells do not nest, so each resolution is computed from the readings rather than rolled up from a finer one.
    """
    readings = assign_cells_per_resolution(
        measurements(Namespace(spark, source)), range(coarsest, finest + 1)
    )
    return readings.groupBy("resolution", CELL_KEY).agg(
        count("*").alias("measurement_count"),
        avg("rsrp").alias("avg_rsrp"),
        F.min("rsrp").alias("min_rsrp"),
        F.max("rsrp").alias("max_rsrp"),
    )


def dominant_network_by_cell(spark: SparkSession, source: str) -> DataFrame:
    """Find the most frequent network type in each cell, with its share of readings and mean RSRP."""
    readings = assign_cells(
        measurements(Namespace(spark, source), ["signal_id", "network_type_enc"])
    )
    network_conditions = [col("network_type_enc") == code for code in NETWORKS.codes]
    cells = readings.groupBy(CELL_KEY).agg(
        count("*").alias("readings"),
        array(*map(count_if, network_conditions)).alias("tally"),
        array(
            *(F.sum(when(condition, col("rsrp"))) for condition in network_conditions)
        ).alias("rsrp_sums"),
    )
    dominant_code = NETWORKS.dominant("tally")
    max_count = array_max("tally")
    return cells.select(
        CELL_KEY,
        dominant_code.alias("network_type_enc"),
        NETWORKS.decode(dominant_code).alias("network_type"),
        (max_count / col("readings")).alias("dominant_share"),
        (
            element_at("rsrp_sums", array_position("tally", max_count).cast("int"))
            / max_count
        ).alias("dominant_avg_rsrp"),
        size(array_remove("tally", 0)).alias("code_count"),
    )


def signal_by_weekday_hour(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate signal strength by network, UTC weekday and hour, showing patterns that per-cell time averages hide."""
    readings = measurements(Namespace(spark, source), FEATURE_INPUTS)
    grouped = assign_cells(readings).groupBy(
        NETWORKS.decode("network_type_enc").alias("network_type"),
        utc.day_of_week("reading_time").alias("day_of_week"),
        utc.hour_of_day("reading_time").alias("hour_of_day"),
    )
    return grouped.agg(
        count("reading_time").alias("measurement_count"),
        count_distinct(CELL_KEY).alias("cell_count"),
        avg("rsrp").alias("avg_rsrp"),
        avg("wifi_rssi").alias("avg_observed_wifi_rssi"),
    ).filter(col("measurement_count") > 0)


def coverage_gaps(
    spark: SparkSession, source: str, weak_below: float = WEAK_SIGNAL_DBM
) -> DataFrame:
    """List cells with a weak signal and no nearby tower, along with each cell's nearest tower."""
    tables = Namespace(spark, source)
    tower_index = SiteIndex(tables.read("cell_towers"))
    readings = count_sites_within(assign_cells(measurements(tables)), tower_index)
    cells = readings.groupBy(CELL_KEY).agg(
        count("*").alias("measurement_count"),
        avg("rsrp").alias("avg_rsrp"),
        avg("latitude").alias("latitude"),
        avg("longitude").alias("longitude"),
        F.max("tower_count").alias("most_towers"),
    )
    gaps = cells.filter(
        (col("avg_rsrp") < weak_below) & (col("most_towers") == 0)
    ).drop("most_towers")
    return nearest_site(gaps, tower_index).select(
        *gaps.columns, "tower_id", "distance_m"
    )


def weak_signal_zones(
    spark: SparkSession, source: str, weak_below: float = WEAK_SIGNAL_DBM
) -> DataFrame:
    """Group adjacent weak-signal cells into dead zones of any size, and label each cell with its zone's ID and size."""
    readings = assign_cells(measurements(Namespace(spark, source)))
    cells = readings.groupBy(CELL_KEY).agg(
        avg("rsrp").alias("avg_rsrp"), count("*").alias("readings")
    )
    weak_cells = label_zones(cells.filter(col("avg_rsrp") < weak_below))
    zone_sizes = weak_cells.groupBy("zone_id").agg(
        count("*").alias("zone_cells"), F.sum("readings").alias("zone_readings")
    )
    joined = join_skewed(
        weak_cells, zone_sizes, ["zone_id"], "inner", spread_by=[CELL_KEY]
    )
    return joined.select(CELL_KEY, "avg_rsrp", "zone_id", "zone_cells", "zone_readings")


def approx_distinct_cells(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of measured cells, using one HyperLogLog sketch per day."""
    readings = assign_cells(
        parse_valid_readings(Namespace(spark, source).read("signal_points"))
    )
    daily_sketches = readings.groupBy(
        utc.date("received_at").alias("received_date")
    ).agg(
        count("*").alias("reading_rows"),
        hll_sketch_agg(CELL_KEY, _SKETCH_PRECISION).alias("sketch"),
    )
    # The unpartitioned window is safe: it has one row per calendar day, regardless of the number of readings.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("received_date"))
    return daily_sketches.select(
        "received_date",
        "reading_rows",
        hll_sketch_estimate("sketch").alias("day_cells"),
        hll_sketch_estimate(cumulative_sketch).alias("cells_so_far"),
    )


def approx_rsrp_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate raw RSRP quantiles per network and overall, in a single pass with bounded memory."""
    readings = parse_valid_readings(Namespace(spark, source).read("signal_points"))
    summary = readings.rollup("network_type_enc").agg(
        count("*").alias("reading_rows"),
        F.min("rsrp").alias("min_rsrp"),
        percentile_approx(
            "rsrp", list(_PERCENTILES.values()), _QUANTILE_ACCURACY
        ).alias("estimates"),
        F.max("rsrp").alias("max_rsrp"),
    )
    network = when(isnull("network_type_enc"), "All").otherwise(
        NETWORKS.decode("network_type_enc")
    )
    quantile_columns = [
        get("estimates", index).alias(name) for index, name in enumerate(_PERCENTILES)
    ]
    return summary.select(
        network.alias("network_type"),
        "reading_rows",
        "min_rsrp",
        *quantile_columns,
        "max_rsrp",
    )
