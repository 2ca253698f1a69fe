"""Strict parsers for strings uploaded by handsets. Malformed input yields null and never fails a job.

Spark's built-in casts are too permissive: they accept `NaN`, `1d` and `0x1p3` as numbers and a bare year as a
timestamp, and interpret timestamps without an offset in the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nanvl, substring, trim, when

_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+(?:Z|[+-]\d\d:\d\d)?+\z"
)


def parse_number(text: Column | str) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    trimmed = trim(text)
    # Rejecting the extra formats that the cast accepts is several times cheaper than a regex match.
    no_leading_control = trimmed > " "
    no_suffix = substring(trimmed, -1, 1).between(".", "9")
    not_hexadecimal = ~trimmed.contains("x") & ~trimmed.contains("X")
    return _finite_or_null(
        when(
            no_leading_control & no_suffix & not_hexadecimal, trimmed.try_cast("double")
        )
    )


def _finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null, using inf - inf = NaN. With `when`, Spark would evaluate the value twice."""
    return nanvl(value - value + value, lit(None))


def parse_time(text: Column | str) -> Column:
    """Parse a `yyyy-MM-dd[T ]HH:mm:ss[.ffffff][Z|+HH:mm|-HH:mm]` timestamp, assuming UTC if it has no offset."""
    trimmed = trim(text)
    has_offset = trimmed.endswith("Z") | substring(trimmed, -6, 1).isin("+", "-")
    with_offset = when(has_offset, trimmed).otherwise(concat(trimmed, lit("Z")))
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), with_offset.try_cast("timestamp"))
