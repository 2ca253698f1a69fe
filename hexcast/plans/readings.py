"""Jobs that clean and index the raw readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from hexcast.domain import CELL_KEY
from hexcast.functions.hexgrid import RESOLUTION
from hexcast.functions.keys import cell_to_string
from hexcast.operators import grids, readings
from hexcast.operators.grids import Grid
from hexcast.sources import Namespace, in_few_files


def clean_readings(spark: SparkSession, source: str) -> DataFrame:
    """Parse the raw telemetry into typed columns and keep the rows with a valid signal value and position."""
    raw = Namespace(spark, source).read("signal_points")
    return readings.parse_valid_readings(raw).select("signal_id", *readings.RAW_COLUMNS)


def rejected_readings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rows that fail validation, and list each rejected id with the invalid field and the reason.

    The `rejected_readings` table retains the full rows, so that they can be fixed and re-ingested.
    """
    rejected = readings.find_rejected_rows(
        Namespace(spark, source).read("signal_points")
    )
    quarantine = (
        Namespace.for_output(spark, output)
        .table("rejected_readings")
        .replace(in_few_files(rejected))
    )
    return (
        quarantine.read()
        .groupBy("signal_id", "bad_field", "reason", "raw_value")
        .agg(count("*").alias("copies"))
    )


def dedupe_readings(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate readings by position and time, keeping the one with the lowest RSRP, then the lowest id."""
    valid_readings = readings.parse_valid_readings(
        Namespace(spark, source).read("signal_points")
    )
    deduplicated = readings.distinct_readings(
        valid_readings, carry=["signal_id", "wifi_rssi", "network_type"]
    )
    return deduplicated.select(
        "signal_id",
        "latitude",
        "longitude",
        "reading_time",
        "rsrp",
        "wifi_rssi",
        "network_type",
        "copies",
    )


def assign_cells(
    spark: SparkSession, source: str, resolution: int = RESOLUTION
) -> DataFrame:
    """Assign every valid reading its equal-area grid cell, as a numeric id and as a hex string."""
    valid_readings = readings.parse_valid_readings(
        Namespace(spark, source).read("signal_points")
    )
    indexed = readings.dedupe_by_signal_id(
        grids.assign_cells(valid_readings, resolution=resolution), CELL_KEY
    )
    return indexed.withColumn("cell_hex", cell_to_string(CELL_KEY))


def assign_h3_cells(
    spark: SparkSession, source: str, resolution: int = RESOLUTION
) -> DataFrame:
    """Assign every valid reading its standard H3 cell and boundary, for joins to external data keyed by H3."""
    valid_readings = readings.parse_valid_readings(
        Namespace(spark, source).read("signal_points")
    )
    positions = readings.dedupe_by_signal_id(valid_readings, "latitude", "longitude")
    indexed = grids.assign_cells(
        positions, into="h3_index", grid=Grid.H3, resolution=resolution
    )
    with_boundaries = grids.outline_cells(indexed, "h3_index", Grid.H3, resolution)
    return with_boundaries.select(
        *indexed.columns, cell_to_string("h3_index").alias("h3_hex"), "boundary"
    )


def stage_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return exact row counts for each stage of the feature job: `raw`, `usable`, `distinct` and `cells`."""
    raw = Namespace(spark, source).read("signal_points")
    deduplicated = grids.assign_cells(
        readings.distinct_readings(readings.parse_valid_readings(raw))
    )
    downstream_counts = deduplicated.agg(
        coalesce(F.sum("copies"), lit(0)).alias("usable"),
        count("*").alias("distinct"),
        count_distinct(CELL_KEY).alias("cells"),
    )
    raw_count = raw.agg(lit("raw").alias("stage"), count("*").alias("row_count"))
    return raw_count.unionByName(
        downstream_counts.unpivot([], None, "stage", "row_count")
    )
