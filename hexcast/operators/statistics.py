"""Exact descriptive statistics for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    first,
    floor,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from hexcast.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def rank_values(
    rows: DataFrame, by: Sequence[str], column: str, copies: str | None = None
) -> DataFrame:
    """Return the frequency (`times`) and cumulative count (`up_to_here`) of each distinct `value` per `group`.

    Each row also has the group's `count` and `mean`. Nulls get a row but do not count towards ranks. `copies`
    optionally names a column of frequency weights.

    A window over a whole group would sort it in a single task. Instead, values are range-partitioned across the
    cluster, and a value's rank is its rank within its partition plus the group's count in all preceding partitions.
    """
    value, frequency = col("value"), col("times")
    weight = when(value.isNotNull(), frequency).otherwise(0)
    occurrences = F.sum(copies) if copies else F.count("*")
    counts = rows.groupBy(struct(*by).alias("group"), col(column).alias("value")).agg(
        occurrences.alias("times")
    )
    # Materialize so that both downstream branches see the same partition boundaries.
    partitioned = materialize(
        counts.repartitionByRange("group", "value").withColumn(
            "slice", spark_partition_id()
        )
    )

    group_window = Window.partitionBy("group")
    partition_stats = partitioned.groupBy("group", "slice").agg(
        F.sum(weight).alias("size"), F.sum(value * frequency).alias("total")
    )
    partition_stats = partition_stats.select(
        "group",
        "slice",
        (F.sum("size").over(group_window.orderBy("slice")) - col("size")).alias(
            "before"
        ),
        F.sum("size").over(group_window).alias("count"),
        try_divide(
            F.sum("total").over(group_window), F.sum("size").over(group_window)
        ).alias("mean"),
    )
    local_rank = F.sum(weight).over(
        Window.partitionBy("group", "slice").orderBy("value")
    )
    return partitioned.join(partition_stats, ["group", "slice"]).withColumn(
        "up_to_here", col("before") + local_rank
    )


def describe(
    rows: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute per-group `rows`, plus `count`, `mean`, `stddev`, `min`, `max` and quantiles of the non-null values.

    Quantiles are exact and use linear interpolation. Spark's `percentile` is avoided because it collects all
    distinct values of a group in a single task.
    """
    value = col("value")
    frequency = col("times")
    count = col("count")
    ranked = rank_values(rows, by, column)

    def quantile(fraction: float) -> Column:
        index = (count - 1) * fraction
        lower, upper = (
            F.min(when(col("up_to_here") > round_fn(index), value))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (index - floor(index))

    sum_of_squares = F.sum(F.pow(value - col("mean"), 2) * frequency)
    summary = ranked.groupBy("group", "count").agg(
        F.sum(frequency).alias("rows"),
        first("mean").alias("mean"),
        sqrt(try_divide(sum_of_squares, count - 1)).alias("stddev"),
        F.min(value).alias("min"),
        *(quantile(fraction).alias(name) for name, fraction in quantiles.items()),
        F.max(value).alias("max"),
    )
    return summary.select("group.*", *summary.columns[1:])
