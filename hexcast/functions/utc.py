"""Extract date and time parts in UTC. Spark's `hour` and `to_date` depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400
_DAYS_FROM_SUNDAY_TO_EPOCH = 4


def _epoch_hour(timestamp: Column | str) -> Column:
    return floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR)


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")


def date(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(epoch_day(timestamp))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(_epoch_hour(timestamp) * _SECONDS_PER_HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(_epoch_hour(timestamp), lit(24)).cast("int")


def day_of_week(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return pmod(epoch_day(timestamp) + _DAYS_FROM_SUNDAY_TO_EPOCH, lit(7)) + 1
