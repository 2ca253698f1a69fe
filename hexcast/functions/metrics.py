"""Regression metric aggregates. Rows with a null actual or predicted value are skipped; empty input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when


def rmse(error: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(error))


def r_squared(error: Column, actual: Column) -> Column:
    """Compute the coefficient of determination. Return null if all actual values are equal."""
    y_true = when(error.isNotNull(), actual)
    # Check the range instead of the variance, which rounding error can make slightly non-zero for constant values.
    return when(
        F.min(y_true) < F.max(y_true),
        1 - try_divide(avg(error * error), var_pop(y_true)),
    )


def regression_metrics(actual: str, predicted: str = "prediction") -> list[Column]:
    """Return aggregate expressions for `n_scored`, `rmse`, `mae` and `r2`."""
    error = col(predicted) - col(actual)
    return [
        count(error).alias("n_scored"),
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        r_squared(error, col(actual)).alias("r2"),
    ]


def prediction_summary(actual: str, predicted: str = "prediction") -> list[Column]:
    """Return aggregates for the cell count, each column's mean over its own non-null rows, and regression metrics."""
    return [
        count("*").alias("n_hexes"),
        avg(actual).alias("avg_actual_rsrp"),
        avg(predicted).alias("avg_predicted_rsrp"),
        *regression_metrics(actual, predicted),
    ]
