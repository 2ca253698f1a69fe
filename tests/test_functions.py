"""Tests for column functions against hand-computed values."""

import math
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, get

from hexcast.functions import colors, display, geojson, numbers, utc
from hexcast.functions.codes import NETWORKS, TOWER_TYPES
from hexcast.functions.geodesy import EARTH_RADIUS_M, haversine_m
from hexcast.functions.metrics import regression_metrics
from hexcast.functions.splits import assign_split, validation_split
from hexcast.sources.schemas import create_local_df
from tests.support import to_sorted_tuples, evaluate


def test_encode_requires_exact_string_match(spark):
    labels = ["macro", "small_cell", "Macro", "macro ", "", None]
    assert evaluate(spark, TOWER_TYPES.encode("value"), labels) == [
        0,
        1,
        -1,
        -1,
        -1,
        -1,
    ]


def test_deprecated_and_missing_codes_decode_to_unknown(spark):
    labels = evaluate(spark, NETWORKS.decode("value"), [1, 4, 5, -1, None], "int")
    assert labels == ["NR (5G)", "HSPA", "Unknown", "Unknown", "Unknown"]


def test_dominant_breaks_ties_by_lowest_code_with_unknown_last(spark):
    groups = [[1, 0], [-1, 4], [-1, -1, 4], [3, 3, 0]]
    code_counts = [[codes.count(code) for code in NETWORKS.codes] for codes in groups]
    assert evaluate(spark, NETWORKS.dominant("value"), code_counts, "array<long>") == [
        0,
        4,
        -1,
        3,
    ]


def test_haversine_distances(spark):
    half_circumference = math.pi * EARTH_RADIUS_M
    expected = {
        (33.3050, -111.8735, 33.3045, -111.8740): 72.458,
        (12.5, 7.0, 12.5, 7.0): 0,
        (0.0, 179.5, 0.0, -179.5): half_circumference / 180,
        (90.0, 0.0, 90.0, 123.0): 0,
        (-6.77, -175.0, 6.77, 5.0): half_circumference,
    }
    distance = haversine_m(*(get("value", index) for index in range(4)))
    assert evaluate(spark, distance, expected, "array<double>") == pytest.approx(
        list(expected.values()), 1e-7, 1e-3
    )


def test_date_parts_use_utc_including_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 1, 7, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    ]
    date_parts = [
        utc.day_of_week("value"),
        utc.hour_of_day("value"),
        utc.date("value"),
        utc.hour_start("value"),
    ]
    assert [evaluate(spark, part, timestamps, "timestamp") for part in date_parts] == [
        [1, 4],
        [23, 23],
        [date(2024, 1, 7), date(1969, 12, 31)],
        [datetime(2024, 1, 7, 23), datetime(1969, 12, 31, 23)],
    ]


def test_half_even_and_half_up_rounding_differ_on_ties(spark):
    values = [-95.125, -95.375, 95.125, 1e300, None]
    half_even = numbers.round_half_even("value")
    half_up = numbers.round_half_up(col("value"))
    assert evaluate(spark, half_even, values, "double") == [
        -95.12,
        -95.38,
        95.12,
        1e300,
        None,
    ]
    assert evaluate(spark, half_up, values, "double") == [
        -95.12,
        -95.37,
        95.13,
        1e300,
        None,
    ]


def test_scaling_clamps_and_preserves_nulls(spark):
    values = [-130.0, -105.0, -10.0, None]
    scaled, scaled_empty_range = (
        numbers.scale_to_range(col("value"), -120.0, high) for high in (-60.0, -120.0)
    )
    assert evaluate(spark, scaled, values, "double") == [0, 0.25, 1, None]
    assert evaluate(spark, scaled_empty_range, values, "double") == [None] * 4


def test_error_bands_and_formatting(spark):
    errors = [-2.99, 0.0, 3.0, -6.0, None]
    assert evaluate(spark, display.error_band("value"), errors, "double") == [
        "good",
        "good",
        "warn",
        "bad",
        "",
    ]
    formatted = display.format_measure(col("value"), 2, "dBm", signed=True)
    assert evaluate(spark, formatted, errors, "double") == [
        "-2.99 dBm",
        "0.00 dBm",
        "+3.00 dBm",
        "-6.00 dBm",
        "--",
    ]


def test_color_ramps(spark):
    def sample_ramp(ramp, positions):
        return [
            tuple(color.values())
            for color in evaluate(spark, ramp(col("value")), positions, "double")
        ]

    assert sample_ramp(colors.stepped_ramp, [0, 0.25, 0.5, 0.75, 1]) == list(
        colors.RELATIVE_RAMP
    )
    assert sample_ramp(colors.stepped_ramp, [0.625]) == [(249, 128, 19)]
    assert sample_ramp(colors.blended_ramp, [0, 0.5, 1]) == [
        (239, 68, 68),
        (245, 158, 11),
        (34, 197, 94),
    ]
    assert sample_ramp(colors.blended_ramp, [0.25]) == [(239, 113, 40)]


def test_polygon_outer_ring_round_trips(spark):
    ring = [[0.1, 0.2], [1.0, 0.0], [1e-9, 1.0], [0.1, 0.2]]
    round_trip = geojson.outer_ring(geojson.polygon(col("value")))
    assert evaluate(spark, round_trip, [ring], "array<array<double>>") == [ring]
    assert (
        evaluate(
            spark,
            geojson.outer_ring("value"),
            ['{"coordinates": []}', "no polygon", None],
        )
        == [None] * 3
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(-80, -82), (-90, -87), (-100, -106), (None, 1), (1, None)],
            (3, 4.0415, 3.6667, 0.755),
        ),
        ([(0.1, 1.1)] * 3, (3, 1, 1, None)),
        ([], (0, None, None, None)),
    ],
)
def test_regression_metrics(spark, pairs, expected):
    metrics_df = create_local_df(spark, pairs, "actual double, prediction double").agg(
        *regression_metrics("actual")
    )
    assert tuple(metrics_df.first()) == pytest.approx(expected, abs=1e-4)


def test_splits_have_expected_fractions_and_are_independent_of_partitioning(spark):
    def collect_assignments(num_partitions: int) -> list[tuple]:
        cell = col("id")
        cells_df = spark.range(2**60, 2**60 + 20_000, 1, num_partitions)
        return to_sorted_tuples(
            cells_df.select(
                cell,
                assign_split(cell).alias("split"),
                validation_split(cell).alias("role"),
            )
        )

    assignments = collect_assignments(1)
    assert assignments == collect_assignments(7)
    fractions = {
        split: count / len(assignments)
        for split, count in Counter(row[1:] for row in assignments).items()
    }
    expected = {
        ("train", "fit"): 0.64,
        ("train", "validation"): 0.16,
        ("holdout", "fit"): 0.16,
    }
    assert fractions == pytest.approx(
        expected | {("holdout", "validation"): 0.04}, abs=0.012
    )
