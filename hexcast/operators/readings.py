"""Parse, validate and deduplicate readings from raw uploads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from hexcast.functions.codes import NETWORKS
from hexcast.functions.geodesy import is_valid_position
from hexcast.functions.keys import any_null
from hexcast.functions.parsing import parse_number, parse_time
from hexcast.operators.projection import with_columns_no_pushdown

# Maps each reading field to its raw source column.
RAW_COLUMNS = {
    "latitude": "latitude",
    "longitude": "longitude",
    "reading_time": "ed_timestamp",
    "rsrp": "ed_environment_telephony_primarycell_cellsignalstrength_rsrp",
    "wifi_rssi": "ed_environment_net_connectedwifistatus_rssilevel",
    "network_type": "ed_environment_telephony_networktype",
    "connectivity_type": "ed_environment_net_connectivitytype",
    "cell_type": "ed_environment_telephony_primarycell_celltype",
    "service_state": "ed_environment_telephony_servicestate",
}

# Deduplication key: readings that match on these columns are the same measurement, regardless of id.
# The timestamp comes first because it is the most selective column when sorting.
MEASUREMENT_KEY = ("reading_time", "latitude", "longitude")

# Columns besides RSRP that must survive deduplication to compute all features. The id comes first as the tiebreaker.
FEATURE_INPUTS = ("signal_id", "wifi_rssi", "network_type_enc")

# Required fields in validation order, with the maximum absolute value of each.
_REQUIRED_FIELD_BOUNDS = {"rsrp": float("inf"), "latitude": 90.0, "longitude": 180.0}


def normalize_readings(
    raw: DataFrame, raw_columns: Mapping[str, str] = RAW_COLUMNS
) -> DataFrame:
    """Rename and parse the raw columns, and encode the network type. Unparseable values become null."""
    df = raw.withColumnsRenamed({source: name for name, source in raw_columns.items()})
    return with_columns_no_pushdown(
        df, {name: parse_number(name) for name in _REQUIRED_FIELD_BOUNDS}
    ).withColumns(
        {
            "reading_time": parse_time("reading_time"),
            "wifi_rssi": parse_number("wifi_rssi"),
            "network_type_enc": NETWORKS.encode("network_type"),
        }
    )


def drop_incomplete(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null RSRP and valid coordinates. Null timestamps are allowed."""
    return readings.filter(
        isnotnull("rsrp") & is_valid_position(lat="latitude", lon="longitude")
    )


def parse_valid_readings(raw: DataFrame) -> DataFrame:
    """Return one typed row per valid raw row, without deduplicating."""
    non_null_df = raw.filter(
        ~any_null([RAW_COLUMNS[name] for name in _REQUIRED_FIELD_BOUNDS])
    )
    return drop_incomplete(normalize_readings(non_null_df))


def find_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows `parse_valid_readings` drops, with the first `bad_field`, its `reason` and `raw_value`."""
    errors = []
    for name, limit in _REQUIRED_FIELD_BOUNDS.items():
        text = col(RAW_COLUMNS[name])
        abs_val = F.abs(f"_{name}")
        reason = (
            when(text.isNull(), "missing")
            .when(abs_val.isNull(), "not_a_number")
            .when(abs_val > limit, "out_of_range")
        )
        error = struct(
            lit(name).alias("bad_field"),
            reason.alias("reason"),
            text.alias("raw_value"),
        )
        errors.append(when(reason.isNotNull(), error))
    df = with_columns_no_pushdown(
        raw,
        {
            f"_{name}": parse_number(RAW_COLUMNS[name])
            for name in _REQUIRED_FIELD_BOUNDS
        },
    )
    return (
        df.withColumn("_fault", coalesce(*errors))
        .dropna(subset="_fault")
        .select(*raw.columns, "_fault.*")
    )


def dedupe_by_signal_id(readings: DataFrame, *columns: str) -> DataFrame:
    """Select `signal_id` and `columns`, deduplicating redelivered rows by `signal_id`."""
    return readings.select("signal_id", *columns).dropDuplicates(["signal_id"])


def distinct_readings(readings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by position and time, keeping the row with the lowest `rsrp` and the group's row count in `copies`.

    The `carry` columns come from the retained row and break ties in the order given. This uses an aggregate rather
    than a window, so partial aggregation reduces heavily duplicated measurements before the shuffle.
    """
    grouped = readings.groupBy(*MEASUREMENT_KEY)
    row_count = count("*").alias("copies")
    if not carry:
        return grouped.agg(F.min("rsrp").alias("rsrp"), row_count)
    deduped_df = grouped.agg(F.min(dedupe_sort_key(carry)).alias("survivor"), row_count)
    return deduped_df.select(*MEASUREMENT_KEY, "survivor.*", "copies")


def dedupe_sort_key(carry: Sequence[str] = FEATURE_INPUTS) -> Column:
    """Build a sort key struct from `rsrp` and `carry`. Deduplication keeps the reading with the smallest key."""
    return struct("rsrp", *carry)
