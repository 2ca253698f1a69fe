"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform

from hexcast.sources import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unused_column_name(df: DataFrame) -> str:
    """Return a column name longer than any in `df`, so that it cannot collide with them."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df)
    struct_df = df.withColumn(temp_col, struct_expr)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a loop over an array."""
    return transform(array(value), lambda x: body(x))[0]


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory and read it back, so executor loss does not rerun upstream stages.

    The upstream shuffle files can no longer be read afterwards, so Spark is configured to clean them up immediately.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_skewed_aggregate(df: DataFrame, agg_df: DataFrame, join_key: str) -> DataFrame:
    """Join a DataFrame to an aggregate of itself on a potentially skewed key.

    Spark only splits a skewed key if both sides come directly from a shuffle, so the aggregate is checkpointed first.
    """
    return df.join(checkpoint_to_scratch(agg_df), join_key)
