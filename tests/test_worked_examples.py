"""Tests that check report jobs on small synthetic inputs against hand-calculated results."""

import math
from datetime import timedelta

import pytest

from hexcast.jobs import JOBS
from hexcast.model.trees import Node
from tests.support import (
    DEFAULT_RECEIVED_AT,
    assert_same_rows,
    raw_reading,
    write_table,
)

# Length of 0.001 degrees of longitude at the equator.
METERS_PER_MILLIDEGREE = 6_371_000 * math.pi / 180_000


def encode_cell_id(q: int, r: int) -> int:
    return (10 << 58) + ((q + 2**28) << 29) + r + 2**28


def features(measurement_count: int) -> tuple:
    return 0.0, 0.0, 120.26, 0, 2, 2.5, 1, 12.0, 3.0, None, measurement_count


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that takes input tables. The champion model predicts -100 for one measurement, -80 for more."""
    stump = [
        Node("measurement_count", 1.0, True, 1, 2, 1.0),
        Node(leaf_value=-10.0),
        Node(leaf_value=10.0),
    ]
    champion = (
        1,
        "cell_rsrp",
        "1",
        DEFAULT_RECEIVED_AT,
        ["measurement_count"],
        -90.0,
        None,
        None,
        None,
    )

    def run_job(job: str, **tables):
        for name, rows in (
            tables | {"model_versions": [champion], "model_trees": [(1, 1, 1, stump)]}
        ).items():
            write_table(tmp_path, name, rows)
        return JOBS[job](spark, str(tmp_path))

    return run_job


def test_tower_outage_impact(run):
    towers = [(1, 0, 0), (2, 0, 0.003), (3, 0, 50), (4, None, 0)]
    readings = [
        raw_reading(signal_id, 0, millidegrees / 1_000)
        for signal_id, millidegrees in enumerate([1, -2, -4, -10])
    ]
    impact_df = run(
        "tower_outage_impact",
        cell_towers=[(*tower, None, None) for tower in towers],
        signal_points=readings,
    )
    # Without tower 1, the readings are 2, 5, 7 and 13 millidegrees from a tower. The last was already beyond 500 m.
    assert_same_rows(
        impact_df,
        [
            (1, 4, 2, 2, (1 + 3 + 3 + 3) / 4 * METERS_PER_MILLIDEGREE),
            (2, 0, 0, 0, None),
            (3, 0, 0, 0, None),
        ],
    )


def test_error_by_train_neighbours(run):
    observations = [
        (encode_cell_id(0, 0), -97.0, "holdout"),
        (encode_cell_id(9, 9), -84.0, "holdout"),
    ]
    observations += [
        (encode_cell_id(1, 0), -90.0, "train"),
        (encode_cell_id(1, -1), -94.0, "train"),
        (encode_cell_id(1, 1), -60.0, "train"),
    ]
    feature_rows = [
        (encode_cell_id(0, 0), *features(1)),
        (encode_cell_id(9, 9), *features(2)),
    ]
    errors_df = run(
        "error_by_train_neighbours",
        stored_features=feature_rows,
        stored_observations=observations,
    )
    assert_same_rows(errors_df, [(0, 1, 4.0, None), (2, 1, 3.0, 5.0)])


def test_cell_tooltips(run):
    tooltips_df = run(
        "cell_tooltips",
        stored_features=[(255, *features(7))],
        stored_observations=[(255, -95.04, "holdout")],
        stored_predictions=[(255, None, -91.0)],
    )
    signal_fields = "ff", "Predicted", "-95.0 dBm", "-91.0 dBm", "+4.04 dBm", "warn"
    assert_same_rows(
        tooltips_df,
        [
            (
                *signal_fields,
                "120.3 m",
                "2.5 / 500m",
                "--",
                "7",
                "NR (5G)",
                "Macro",
                "n41",
                "holdout",
            )
        ],
    )


def test_preview_features(run):
    preview_df = run(
        "preview_features",
        stored_features=[(cell_id, *features(cell_id)) for cell_id in range(30, 0, -1)],
    )
    assert [row.cell_id for row in preview_df.collect()] == list(range(1, 11))


def test_build_legacy_features(run):
    # Three duplicate readings count both towers three times; the reading with a null timestamp counts none.
    readings = [
        *(raw_reading(signal_id, 0, 0) for signal_id in range(3)),
        raw_reading(3, 0, 0, None),
    ]
    towers = [(1, 0, 0.001, "macro", "n71"), (2, 0, 0.002, "macro", "n71")]
    (row,) = run(
        "build_legacy_features", cell_towers=towers, signal_points=readings
    ).collect()
    assert (
        row.measurement_count,
        row.avg_tower_count_within_500m,
        row.cell_id >> 52,
    ) == (2, (6 + 0) / 2, 0x8A)


def test_replay_calls_as_of(run):
    timestamps = [DEFAULT_RECEIVED_AT + timedelta(hours=hour) for hour in range(5)]
    commits = [
        (1, 1, "update_postimage"),
        (2, 2, "delete"),
        (4, 3, "delete"),
        (4, 3, "insert"),
        (3, 4, "delete"),
    ]
    payload = '{"dataframe_split": {"columns": ["cell_id"], "data": [[7]]}}'
    replayed_df = run(
        "replay_calls_as_of",
        stored_features=[(7, *features(1))],
        feature_change_log=[
            (7, version, timestamps[hour], change_type, *features(2))
            for version, hour, change_type in commits
        ],
        endpoint_calls=[
            (hour, timestamp, payload) for hour, timestamp in enumerate(timestamps)
        ],
    )
    expected = [(0, -100.0), (1, -80.0), (2, None), (4, -80.0), (4, -80.0)]
    assert_same_rows(
        replayed_df,
        [
            (hour, 0, 7, *as_of_values, -100.0)
            for hour, as_of_values in enumerate(expected)
        ],
    )
