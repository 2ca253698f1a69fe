"""Jobs for proximity analysis between readings and cell towers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    log10,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
    when,
)

from hexcast.domain import CELL_KEY, NEARBY_RADIUS_M
from hexcast.functions.codes import BANDS, TOWER_TYPES
from hexcast.operators.features import build_tower_index, legacy_pair_count
from hexcast.operators.grids import assign_cells
from hexcast.operators.proximity import (
    count_sites_within,
    nearest_site,
    rank_sites,
    site_distances,
)
from hexcast.operators.readings import dedupe_by_signal_id, parse_valid_readings
from hexcast.operators.site_index import SiteIndex, filter_valid_towers
from hexcast.operators.statistics import describe
from hexcast.plans.inputs import measurements
from hexcast.sources import Namespace

_TOWER_KIND = ["tower_type", "freq_band"]


def _load_reading_positions(tables: Namespace) -> DataFrame:
    return dedupe_by_signal_id(
        parse_valid_readings(tables.read("signal_points")), "latitude", "longitude"
    )


def _signal_and_distance(tables: Namespace) -> DataFrame:
    nearest = nearest_site(
        measurements(tables), build_tower_index(tables.read("cell_towers"))
    )
    return nearest.dropna(subset="tower_id").select(
        TOWER_TYPES.decode("nearest_tower_type_enc").alias("tower_type"),
        BANDS.decode("nearest_tower_freq_band_enc").alias("freq_band"),
        "distance_m",
        "rsrp",
    )


def nearest_tower(spark: SparkSession, source: str) -> DataFrame:
    """Find the nearest tower for each reading, with no distance limit."""
    tables = Namespace(spark, source)
    nearest = nearest_site(
        _load_reading_positions(tables),
        SiteIndex(tables.read("cell_towers"), carry=_TOWER_KIND),
    )
    return nearest.select("signal_id", "tower_id", "distance_m", *_TOWER_KIND)


def rank_nearest_towers(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    """Rank the `k` nearest towers for each reading by distance, breaking ties by tower id."""
    tables = Namespace(spark, source)
    ranked = rank_sites(
        _load_reading_positions(tables), SiteIndex(tables.read("cell_towers"), k=k)
    )
    return ranked.select("signal_id", "tower_rank", "tower_id", "distance_m")


def reading_tower_pairs(
    spark: SparkSession, source: str, radius_m: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Return every reading-tower pair within `radius_m` (inclusive), with its distance."""
    tables = Namespace(spark, source)
    pairs = site_distances(
        _load_reading_positions(tables), tables.read("cell_towers"), radius_m
    )
    return pairs.select("signal_id", "tower_id", "distance_m")


def count_towers_within_500m(spark: SparkSession, source: str) -> DataFrame:
    """Count the towers within 500 m of each distinct reading, and add the pair count used by legacy feature tables."""
    tables = Namespace(spark, source)
    tower_counts = count_sites_within(
        measurements(tables, ["signal_id"]), SiteIndex(tables.read("cell_towers"))
    )
    return tower_counts.select(
        "signal_id", "tower_count", legacy_pair_count("tower_count").alias("pair_count")
    )


def tower_service_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate readings and cells by nearest tower to identify overloaded, weak and idle towers."""
    tables = Namespace(spark, source)
    towers = tables.read("cell_towers")
    nearest = nearest_site(assign_cells(measurements(tables)), SiteIndex(towers))
    tower_stats = nearest.groupBy("tower_id").agg(
        F.count("*").alias("measurement_count"),
        count_distinct(CELL_KEY).alias("cell_count"),
        count_if(col("distance_m") <= NEARBY_RADIUS_M).alias("near_count"),
        avg("rsrp").alias("avg_rsrp"),
        F.max("distance_m").alias("max_distance_m"),
    )
    all_towers = (
        filter_valid_towers(towers)
        .select("tower_id")
        .join(tower_stats, "tower_id", "left")
    )
    return all_towers.fillna(0, ["measurement_count", "cell_count", "near_count"])


def tower_outage_impact(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the impact of each tower's outage on the readings it serves, to prioritize towers for backup.

    A reading is served by its nearest tower and fails over to the second nearest. It counts as stranded if the outage
    removes its only tower within 500 m. Towers that serve no readings have counts of 0.
    """
    tables = Namespace(spark, source)
    towers = tables.read("cell_towers")
    with_neighbours = SiteIndex(towers, k=2).search(assign_cells(measurements(tables)))
    nearest = get("neighbours", 0)
    fallback = get("neighbours", 1)
    is_stranded = (nearest["distance_m"] <= NEARBY_RADIUS_M) & coalesce(
        fallback["distance_m"] > NEARBY_RADIUS_M, lit(True)
    )
    impact = with_neighbours.groupBy(nearest["tower_id"].alias("tower_id")).agg(
        F.count("*").alias("measurement_count"),
        count_if(is_stranded).alias("stranded_readings"),
        count_distinct(when(is_stranded, col(CELL_KEY))).alias("stranded_cells"),
        avg(fallback["distance_m"] - nearest["distance_m"]).alias(
            "avg_extra_distance_m"
        ),
    )
    all_towers = (
        filter_valid_towers(towers).select("tower_id").join(impact, "tower_id", "left")
    )
    return all_towers.fillna(
        0, ["measurement_count", "stranded_readings", "stranded_cells"]
    )


def signal_by_distance(
    spark: SparkSession, source: str, step_m: int = 100, last_step_m: int = 2_000
) -> DataFrame:
    """Compute RSRP statistics by tower type, band and binned distance to the nearest tower."""
    bin_start_m = least(
        floor(col("distance_m") / step_m) * step_m, lit(last_step_m)
    ).cast("int")
    binned = _signal_and_distance(Namespace(spark, source)).withColumn(
        "from_m", bin_start_m
    )
    return describe(
        binned, [*_TOWER_KIND, "from_m"], "rsrp", {"median_rsrp": 0.5}
    ).select(
        *_TOWER_KIND,
        "from_m",
        col("count").alias("measurement_count"),
        col("mean").alias("avg_rsrp"),
        "median_rsrp",
        col("stddev").alias("stddev_rsrp"),
    )


def fit_path_loss(
    spark: SparkSession,
    source: str,
    max_distance_m: float = 10_000.0,
    min_readings: int = 30,
) -> DataFrame:
    """Fit RSRP = intercept + slope * log10(distance) per tower type and band, as a baseline for the tree model.

    Coefficients and RMSE are null for groups with fewer than `min_readings` readings or a distance range under 1 m.
    """
    distance = col("distance_m")
    in_range = _signal_and_distance(Namespace(spark, source)).filter(
        distance.between(1, max_distance_m)
    )
    regr_args = "rsrp", log10(distance)
    slope = regr_slope(*regr_args)
    count = F.count("*")
    residual_sum_squares = greatest(
        regr_syy(*regr_args) - slope * regr_sxy(*regr_args), lit(0.0)
    )
    fit_exprs = {
        "intercept": regr_intercept(*regr_args),
        "slope": slope,
        "rmse": sqrt(residual_sum_squares / count),
    }
    can_fit = (count >= min_readings) & (F.max(distance) - F.min(distance) >= 1)
    return in_range.groupBy(_TOWER_KIND).agg(
        count.alias("measurement_count"),
        *(when(can_fit, expr).alias(name) for name, expr in fit_exprs.items()),
    )
