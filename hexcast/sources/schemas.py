"""The declared schemas of the input tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexcast.domain import CELL_KEY
from hexcast.functions.parsing import parse_time

FEATURE_COLUMNS = """
    latitude double, longitude double, avg_distance_to_nearest_tower double,
    dominant_tower_type_enc int, dominant_freq_band_enc int, avg_tower_count_within_500m double,
    dominant_network_type_enc int, avg_hour_of_day double, avg_day_of_week double,
    avg_wifi_rssi double, measurement_count bigint
"""

TABLE_SCHEMAS = {
    "signal_points": """
        signal_id bigint, received_at timestamp, latitude string, longitude string, ed_timestamp string,
        ed_environment_telephony_primarycell_cellsignalstrength_rsrp string,
        ed_environment_net_connectedwifistatus_rssilevel string,
        ed_environment_telephony_networktype string,
        ed_environment_net_connectivitytype string,
        ed_environment_telephony_primarycell_celltype string,
        ed_environment_telephony_servicestate string
    """,
    "cell_towers": "tower_id bigint, tower_lat double, tower_lon double, tower_type string, freq_band string",
    "stored_features": f"cell_id bigint, {FEATURE_COLUMNS}",
    "stored_observations": "cell_id bigint, avg_rsrp double, split string",
    "stored_predictions": "cell_id bigint, avg_rsrp double, prediction double",
    "feature_change_log": f"""
        cell_id bigint, commit_version bigint, committed_at timestamp, change_type string, {FEATURE_COLUMNS}
    """,
    "model_versions": """
        model_id bigint, model_name string, model_version string, created_at timestamp,
        feature_names array<string>, base_score double, val_rmse double, val_mae double, val_r2 double
    """,
    "model_trees": """
        tree_id bigint, model_id bigint, round_no int,
        nodes array<struct<
            feature: string, threshold: double, missing_left: boolean, left_child: int, right_child: int,
            gain: double, leaf_value: double
        >>
    """,
    "model_lookups": "model_id bigint, table_name string, lookup_key string",
    "app_requests": "request_id bigint, received_at timestamp, cell_hexes array<string>",
    "app_replies": "reply_id bigint, request_id bigint, replied_at timestamp, predictions array<double>",
    "endpoint_calls": "call_id bigint, received_at timestamp, payload string",
}


class SchemaError(ValueError):
    """Raised when a table is missing a column required by its declared schema."""


def get_declared_schema(table_name: str, key_col: str = CELL_KEY) -> StructType:
    """Return the expected schema of an input table, with the cell key column named `key_col`."""
    return StructType.fromDDL(TABLE_SCHEMAS[table_name].replace(CELL_KEY, key_col))


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select exactly the table's declared columns, matched case-insensitively and cast to their declared types."""
    schema = get_declared_schema(table_name)
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    missing_cols = [name for name in schema.names if name not in actual_types]
    if missing_cols:
        raise SchemaError(
            f"table {table_name} lacks the columns {', '.join(missing_cols)}"
        )
    # A plain cast would use the session time zone for these two conversions.
    for name, expected_type in (
        (field.name, field.dataType.simpleString()) for field in schema
    ):
        if (actual_types[name], expected_type) == ("timestamp", "string"):
            df = df.withColumn(name, date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
        elif (actual_types[name], expected_type) == ("timestamp_ntz", "timestamp"):
            df = df.withColumn(name, parse_time(col(name).cast("string")))
    return df.to(schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from a DDL schema and Python tuples, such as a manually maintained list of towers.

    Converting through Arrow embeds the rows in the query plan, so reading them does not start a Python worker.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer treat it as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
