"""Map colours, represented as structs of `red`, `green` and `blue` values from 0 to 255."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, floor, get, least, lit, signum, struct

Color = tuple[int, int, int]
CHANNELS = ("red", "green", "blue")

# Map palette. Ramps run from weak to strong signal; `FIXED_RAMP` has a (start, end) pair for each half.
RELATIVE_RAMP = (
    (128, 0, 0),
    (189, 38, 38),
    (252, 78, 28),
    (247, 178, 11),
    (34, 197, 94),
)
FIXED_RAMP = (((239, 68, 68), (239, 158, 11)), ((245, 158, 11), (34, 197, 94)))
NO_SIGNAL_COLOR = (59, 130, 246)
MACRO_TOWER_COLOR = (245, 158, 11)
OTHER_TOWER_COLOR = (139, 92, 246)


def rgb(channels: Sequence[Column | int]) -> Column:
    """Build an RGB struct from three channel values."""
    return struct(
        *(lit(value).cast("int").alias(name) for name, value in zip(CHANNELS, channels))
    )


def _locate_segment(position: Column, segments: int) -> tuple[Column, Column]:
    """Split [0, 1] into equal segments and return the position's segment index and fractional offset within it."""
    scaled = position * segments
    segment = least(floor(scaled), lit(segments - 1)).cast("int")
    return segment, scaled - segment


def stepped_ramp(position: Column, stops: Sequence[Color] = RELATIVE_RAMP) -> Column:
    """Interpolate between evenly spaced colour stops, rounding each channel's offset from the lower stop."""
    segment, fraction = _locate_segment(position, len(stops) - 1)
    channels = []
    for channel_stops in zip(*stops):
        start = get(lit(list(channel_stops)), segment)
        delta = get(lit(list(channel_stops[1:])), segment) - start
        channels.append(start + signum(delta) * floor(fraction * F.abs(delta) + 0.5))
    return rgb(channels)


def blended_ramp(
    position: Column, segments: Sequence[tuple[Color, Color]] = FIXED_RAMP
) -> Column:
    """Interpolate linearly along equal-length segments, each with its own start and end colour."""
    segment, fraction = _locate_segment(position, len(segments))
    segment_colors = []
    for (red, green, blue), (end_red, end_green, end_blue) in segments:
        # The two interpolation formulas differ in the last bit, which affects rounding at .5. These match map clients.
        unrounded = (
            red * (1 - fraction) + end_red * fraction,
            green + (end_green - green) * fraction,
            blue * (1 - fraction) + end_blue * fraction,
        )
        segment_colors.append(rgb([floor(value + 0.5) for value in unrounded]))
    return get(array(*segment_colors), segment)
