"""Clamping, scaling and rounding. All functions propagate nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, floor, lit, try_divide, when

# At or above this magnitude every double is an integer, and `floor` could overflow its 64-bit result.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Avoids `least` and `greatest`, which would replace null with a bound."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def position_in_range(
    value: Column, low: Column | float, high: Column | float
) -> Column:
    """Min-max scale a value so `low` maps to 0 and `high` to 1, without clamping. Equal bounds yield null."""
    return try_divide(value - low, lit(high - low))


def scale_to_range(value: Column, low: Column | float, high: Column | float) -> Column:
    """Min-max scale a value and clamp the result to [0, 1]."""
    return clamp(position_in_range(value, low, high), 0.0, 1.0)


def round_half_up(value: Column, decimals: int = 2) -> Column:
    """Round with ties toward positive infinity, matching client-side rounding in the browser."""
    scaled = value * 10**decimals + 0.5
    return (
        when(F.abs(scaled) < _INTEGRAL_DOUBLE_THRESHOLD, floor(scaled)).otherwise(
            scaled
        )
        / 10**decimals
    )


def round_half_even(value: Column | str, decimals: int = 2) -> Column:
    """Round the shortest decimal representation with ties to even (banker's rounding). Used for stored values."""
    return bround(value, decimals)
