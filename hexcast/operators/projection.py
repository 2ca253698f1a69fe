"""Projection helpers for columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown so later filters do not recompute them.

    The optimizer pushes a filter below a projection by inlining the projected expression at every reference, and
    it also infers such filters from joins. Filters on generator output cannot be pushed down, so the values are
    passed through a single-row generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *passthrough_cols, inline_outer(array(struct(*columns)))
    )


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Split upstream and downstream expressions into separate generated methods, leaving the rows unchanged.

    Spark compiles a chain of projections into one method. The JVM does not JIT-compile methods over 8 kB, so they
    run ten times slower. A generator over all columns starts a new method. It also prevents column pruning, so
    select the required columns first.
    """
    return df.select(inline_outer(array(struct("*"))))
