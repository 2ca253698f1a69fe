"""Key helpers and hex encoding of cell ids. Browsers need hex strings because a double cannot hold a 64-bit id."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    greatest,
    isnull,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
)

# Up to 15 significant hex digits, or 16 if the value is below 2^63.
_HEX_KEY_PATTERN = r"(?i)^ *+(?:0x)?0*([0-9a-f]{1,15}|[1-7][0-9a-f]{15}) *+\z"


def any_null(key_columns: Sequence[str]) -> Column:
    """Check whether any key column is null."""
    return reduce(or_, map(isnull, key_columns))


def cell_to_string(cell: Column | str, min_digits: int = 0) -> Column:
    """Format a cell id as lowercase hex, zero-padded to `min_digits` and never truncated."""
    digits = lower(F.hex(cell))
    return (
        lpad(digits, greatest(length(digits), lit(min_digits)), "0")
        if min_digits
        else digits
    )


def string_to_cell(text: Column | str) -> Column:
    """Parse a hex string into an exact cell id, or return null if it is malformed.

    Surrounding spaces, a `0x` prefix, case and leading zeros are ignored. The regex must be applied first because
    `conv` silently truncates its input at the first invalid digit.
    """
    return conv(regexp_extract(text, _HEX_KEY_PATTERN, 1), 16, 10).try_cast("long")
