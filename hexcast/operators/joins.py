"""Equi-join helpers for skewed keys and for joining a small batch to a large table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hexcast.domain import CELL_KEY
from hexcast.functions.keys import any_null

# Keys with more rows than this are salted. Override with `spark.hexcast.join.rows_per_salt`.
_ROWS_PER_SALT = 250_000

# Many-to-many keys multiply the output, so the right side's rows per salt is divided by this factor.
_PARTNER_SALT_FACTOR = 250

# Caps the size of the broadcast hot key list. Any key left out accounts for under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000

# Maximum number of values to push down as an IN filter. Larger sets use a semi join.
_MAX_IN_LIST_VALUES = 1_000


def join_skewed(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    spread_partners_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner or left join, using salting to handle skewed keys in `left_df`.

    If `right_df` can be broadcast, there is no shuffle. Otherwise hot keys are salted by hashing the `spread_by`
    columns, which should identify a left row, and only right rows with hot keys are replicated. Inner joins can
    also handle skew in `right_df`: set `spread_partners_by` to the columns that identify a right row.
    """
    if how != "inner" and (how != "left" or spread_partners_by):
        raise ValueError(f"this {how} join cannot be salted")
    keys = list(on)
    if not is_broadcastable(right_df):
        rows_per_salt = int(
            left_df.sparkSession.conf.get(
                "spark.hexcast.join.rows_per_salt", str(_ROWS_PER_SALT)
            )
        )
        if spread_partners_by:
            right_limit = max(rows_per_salt // _PARTNER_SALT_FACTOR, 1)
            right_df, left_df = _salt_hot_keys(
                right_df, left_df, keys, spread_partners_by, right_limit, "_share"
            )
            keys.append("_share")
        left_df, right_df = _salt_hot_keys(
            left_df, right_df, keys, spread_by, rows_per_salt, "_salt"
        )
        keys.append("_salt")
    return left_df.join(right_df, keys, how).drop("_share", "_salt")


def lookup_features(
    df: DataFrame,
    features: DataFrame,
    key: str = CELL_KEY,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left join the feature columns to `df` and add a `has_features` flag.

    If the join key may be skewed, as in requests, set `spread_by` to the columns that distinguish rows sharing a key.
    """
    lookup_df = features.withColumn("has_features", lit(True))
    joined_df = (
        join_skewed(df, lookup_df, [key], "left", spread_by)
        if spread_by
        else df.join(lookup_df, key, "left")
    )
    return joined_df.withColumn("has_features", isnotnull("has_features"))


def prefilter_by_batch(
    table_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter a large table to the `column` values present in `batch_df` before a join.

    This avoids shuffling the whole table for every small batch. Small value sets are also pushed down to the Parquet
    scan, which can skip most of a table sorted by `column`. Broadcastable tables are returned unfiltered.
    """
    if is_broadcastable(table_df):
        return table_df
    keys_df = batch_df.select(column).distinct()
    key_values = [value for (value,) in keys_df.take(_MAX_IN_LIST_VALUES + 1)]
    if len(key_values) > _MAX_IN_LIST_VALUES:
        return table_df.join(keys_df, column, "left_semi")
    return table_df.filter(col(column).isin(key_values))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the auto broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: list[str],
    spread_by: Sequence[str],
    row_limit: int,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_col` to both sides: one salt per `skewed_df` row, and a copy of each `other_df` row per key salt."""
    counts_df = skewed_df.groupBy(*on).agg(ceil(count("*") / row_limit).alias("_salts"))
    hot_keys_df = broadcast(
        counts_df.filter(col("_salts") > 1)
        .orderBy(desc("_salts"), *on)
        .limit(_MAX_HOT_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))
    row_hash = xxhash64(*spread_by)
    # Null keys never match, so those rows can go to any partition.
    row_salt = when(any_null(on), row_hash).otherwise(pmod(row_hash, num_salts))
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        skewed_df.join(hot_keys_df, on, "left")
        .withColumn(salt_col, row_salt)
        .drop("_salts"),
        other_df.join(hot_keys_df, on, "left")
        .withColumn(salt_col, all_salts)
        .drop("_salts"),
    )
