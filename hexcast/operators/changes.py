"""Change data capture (CDC) for keyed tables: diff two snapshots, consume a change feed, and measure drift."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField

from hexcast.sources.schemas import create_local_df

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"

# An overwrite deletes and inserts a key in the same commit, so later entries here take precedence within a commit.
_ORDER_IN_COMMIT = [DELETE, INSERT, POSTIMAGE]

# The columns of `last_changes` that order changes chronologically.
CHANGE_ORDER = ("last_version", "step")


def _to_row_image(
    df: DataFrame, key: str, value_cols: Sequence[str], alias: str
) -> DataFrame:
    return df.select(key, struct(*value_cols).alias(alias))


def feature_changes(
    old_df: DataFrame, new_df: DataFrame, key: str, tolerance: float = 1e-12
) -> DataFrame:
    """Return the change feed from `old_df` to `new_df`, with `change_type`. Updates emit a preimage and a postimage.

    Doubles within the relative `tolerance` are treated as equal, since floating-point sums depend on summation order.
    """
    value_schema = old_df.drop(key).schema
    before, after = col("before"), col("after")

    def is_unchanged(field: StructField) -> Column:
        old_value = before[field.name]
        new_value = after[field.name]
        if field.dataType != DoubleType():
            return old_value.eqNullSafe(new_value)
        is_close = (
            F.abs(old_value - new_value)
            <= greatest(F.abs(old_value), F.abs(new_value)) * tolerance
        )
        return old_value.eqNullSafe(new_value) | coalesce(is_close, lit(False))

    def make_change(change_type: str, image: Column) -> Column:
        return struct(lit(change_type).alias("change_type"), image.alias("image"))

    changes = (
        when(before.isNull(), array(make_change(INSERT, after)))
        .when(after.isNull(), array(make_change(DELETE, before)))
        .when(
            ~reduce(and_, map(is_unchanged, value_schema)),
            array(make_change(PREIMAGE, before), make_change(POSTIMAGE, after)),
        )
    )
    joined_df = _to_row_image(old_df, key, value_schema.names, "before").join(
        _to_row_image(new_df, key, value_schema.names, "after"), key, "full"
    )
    return joined_df.select(key, inline(changes)).select(key, "change_type", "image.*")


def with_initial_version(snapshot_df: DataFrame) -> DataFrame:
    """Add a `last_version` of 0 to the initial snapshot of a table that will be updated from a change feed."""
    return snapshot_df.withColumn("last_version", lit(0).cast("long"))


def filter_effective_changes(feed_df: DataFrame) -> DataFrame:
    """Keep inserts, deletes and update postimages, and add the `CHANGE_ORDER` columns and a `deleted` flag."""
    change_type = col("change_type")
    step = array_position(lit(_ORDER_IN_COMMIT), change_type)
    metadata_cols = {
        "last_version": col("commit_version"),
        "step": step,
        "deleted": change_type == DELETE,
    }
    return feed_df.filter(change_type.isin(_ORDER_IN_COMMIT)).withColumns(metadata_cols)


def last_changes(feed_df: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Return the latest effective change per key. Out-of-order and duplicate rows do not affect the result."""
    latest = F.max(struct(*CHANGE_ORDER, "deleted", *value_cols)).alias("last")
    return (
        filter_effective_changes(feed_df).groupBy(key).agg(latest).select(key, "last.*")
    )


def collect_histories(
    changes_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collect each key's distinct changes, with `value_cols`, into a `history` array (at most three per commit).

    `changes_df` is the output of `filter_effective_changes`.
    """
    entry = struct(*CHANGE_ORDER, "committed_at", *value_cols)
    return changes_df.groupBy(key).agg(collect_set(entry).alias("history"))


def entry_as_of(history: Column | str, timestamp: Column) -> Column:
    """Return the latest history entry committed at or before `timestamp`, or null if there is none."""
    return array_max(
        F.filter(history, lambda entry: entry["committed_at"] <= timestamp)
    )


def net_changes(snapshot_df: DataFrame, feed_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ after applying the feed, with `net_change` and `before` and `after` structs."""
    value_cols = snapshot_df.drop(key).columns
    before, after = col("before"), col("after")
    latest_df = last_changes(feed_df, key, value_cols).select(
        key, when(~col("deleted"), struct(*value_cols)).alias("after")
    )
    changed_df = latest_df.join(
        _to_row_image(snapshot_df, key, value_cols, "before"), key, "left"
    ).filter(~before.eqNullSafe(after))
    change_type = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    return changed_df.select(key, change_type.alias("net_change"), before, after)


def compute_drift(
    stored_df: DataFrame, fresh_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row of drift statistics per numeric column in `value_cols`: the key count, the mean on each side
    and the mean absolute change. Only keys with a value on both sides are included."""

    def to_double_array(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            key, array(*(col(name).cast("double") for name in value_cols)).alias(alias)
        )

    matched_df = to_double_array(stored_df, "stored").join(
        to_double_array(fresh_df, "fresh"), key
    )
    pairs_df = matched_df.select(
        inline(arrays_zip(lit(list(value_cols)).alias("feature"), "stored", "fresh"))
    ).dropna()
    stats_df = pairs_df.groupBy("feature").agg(
        count("*").alias("cell_count"),
        avg("stored").alias("stored_mean"),
        avg("fresh").alias("fresh_mean"),
        avg(F.abs(col("fresh") - col("stored"))).alias("mean_abs_change"),
    )
    feature_names_df = create_local_df(
        stored_df.sparkSession, [(name,) for name in value_cols], "feature string"
    )
    return feature_names_df.join(stats_df, "feature", "left").fillna(0, ["cell_count"])
