"""Display formatting for prediction errors and measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_string, lit, when

from hexcast.functions.numbers import round_half_up

# Absolute error thresholds in dB: `good` below the first, `bad` at or above the second.
ERROR_THRESHOLDS = (3.0, 6.0)
ERROR_BANDS = ("good", "warn", "bad")
NULL_PLACEHOLDER = "--"


def signed_error(predicted: Column, actual: Column) -> Column:
    """Return predicted minus actual, rounded to two decimal places."""
    return round_half_up(predicted - actual)


def error_band(
    error: Column | str, thresholds: tuple[float, float] = ERROR_THRESHOLDS
) -> Column:
    """Classify the absolute error as `good`, `warn` or `bad`. Null maps to an empty string."""
    abs_error = F.abs(error)
    good, warn, bad = ERROR_BANDS
    return (
        when(abs_error < thresholds[0], good)
        .when(abs_error < thresholds[1], warn)
        .when(abs_error.isNotNull(), bad)
        .otherwise("")
    )


def format_measure(
    value: Column, decimals: int, unit: str = "", signed: bool = False
) -> Column:
    """Format a value with fixed decimal places and a unit. If `signed` is true, prefix positive values with `+`."""
    text = concat(
        format_string(f"%.{decimals}f", value.cast("double")), lit(f" {unit}".rstrip())
    )
    if signed:
        text = concat(when(value > 0, "+").otherwise(""), text)
    return when(value.isNull(), NULL_PLACEHOLDER).otherwise(text)
