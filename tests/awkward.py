"""Generate a small test namespace consisting mostly of edge cases.

All data is synthetic, including the deliberately corrupted numbers, keys and payloads.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb

from hexcast.domain import FEATURES, HOLDOUT, TRAIN
from hexcast.plans.inputs_sql import with_cell
from tests.models import random_tree
from tests.support import raw_reading, write_table

# A typical location, one on the antimeridian, one at high latitude, and one at the origin.
TOWN_POSITIONS = [(33.3, -111.87), (-16.5, 180.0), (78.2, 15.6), (0.0, 0.0)]
HOTSPOT_POSITION = (33.301, -111.871)
START = datetime(2025, 3, 1, tzinfo=UTC)


def write(output_dir: Path) -> None:
    """Write all input tables."""
    rng = random.Random(7)
    features = _features(rng)
    cell_ids = [row[0] for row in features]
    versions, trees = _generate_models(rng, features)
    requests = _generate_requests(rng, cell_ids)
    tables = {
        "signal_points": _generate_readings(rng),
        "cell_towers": _towers(rng),
        "stored_features": features,
        "stored_observations": [
            (cell_id, _random_rsrp(rng), rng.choice([TRAIN, HOLDOUT]))
            for cell_id in [1, 2, *cell_ids[9:]]
        ],
        "stored_predictions": [
            (cell_id, _random_rsrp(rng), _random_rsrp(rng))
            for cell_id in [2, 3, *cell_ids[::3]]
        ],
        "feature_change_log": _generate_changes(rng, features),
        "model_versions": versions,
        "model_trees": trees,
        "app_requests": requests + requests[::4],
        "app_replies": _generate_replies(rng, requests),
        "endpoint_calls": _generate_calls(rng, cell_ids),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rng.sample(rows, len(rows)))


def _random_position(
    rng: random.Random, max_offset: float = 0.005
) -> tuple[float, float]:
    lat, lon = (
        round(coord + rng.uniform(-max_offset, max_offset), 6)
        for coord in rng.choice(TOWN_POSITIONS)
    )
    return lat, round(lon - 360, 6) if lon > 180 else lon


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(seconds=rng.randrange(31 * 86_400))


def _random_rsrp(rng: random.Random) -> float | None:
    """Return a random RSRP or None, including ties at the third decimal place, where rounding modes differ."""
    return rng.choice(
        [
            None,
            -95.125,
            -95.135,
            -62.675,
            -130.0,
            -50.0,
            *(rng.uniform(-120, -60) for _ in range(6)),
        ]
    )


def _generate_readings(rng: random.Random) -> list[tuple]:
    def make_reading(position: tuple[float, float]) -> tuple:
        timestamp = rng.choice(
            [None, *(_random_timestamp(rng).isoformat() for _ in range(12))]
        )
        network = rng.choice(
            ["LTE", "LTE", "NR", "UMTS", "HSPAP", "HSPA", "lte", "LTE ", None]
        )
        return (
            *position,
            timestamp,
            rng.randint(-125, -80),
            rng.choice([None, "weak", -40, -71.5]),
            network,
        )

    readings = [make_reading(_random_position(rng)) for _ in range(900)] + [
        make_reading(HOTSPOT_POSITION) for _ in range(450)
    ]
    readings += [
        make_reading(outlier)
        for outlier in [
            (90, 0),
            (-90, 77),
            (5, 180),
            (5, -180),
            (-33.3, 68.13),
            (-33.3, 111.87),
        ]
    ]
    duplicates = [
        (*reading[:3], *make_reading(HOTSPOT_POSITION)[3:]) for reading in readings[::5]
    ]
    tied_duplicates = [(*reading[:4], -33, "NR") for reading in readings[::11]]
    format_variants = [
        ("0", "1.5", "2025-03-09T00:30:00Z", -101),
        ("-0.0", " +1.50 ", "2025-03-08 17:30:00.000-07:00", -104),
        (".0e3", "15E-1", " 2025-03-09 00:30:00 ", "-103."),
    ]
    invalid_numbers = [
        None,
        "",
        " ",
        "NaN",
        "-inf",
        "Infinity",
        "1e999",
        "12,5",
        "-97 dBm",
        "−101",
        "1d",
        "0x1p3",
        "\t5",
        "5\n",
    ]
    invalid_readings = [
        row
        for text in invalid_numbers
        for row in [(text, 1, None, -90), (1, text, None, -90), (text, 999, None, text)]
    ]
    invalid_readings += [(90.000001, 0), (0, -180.000001)]
    timestamps = [
        "1970-01-01T00:00:00+05:30",
        "2037-12-31 23:59:59.999999",
        "2025-02-30T10:00:00Z",
        "2025-03-01T24:00:00",
    ]
    timestamps += [
        "2025-03-01",
        "2025-03-01T10:00:00.1234567Z",
        "2025-03-01T10:00:00 UTC",
        "1741944072345",
        "",
    ]
    readings += (
        duplicates
        + tied_duplicates
        + format_variants
        + invalid_readings
        + [(*HOTSPOT_POSITION, timestamp, -70) for timestamp in timestamps]
    )

    rows = [
        raw_reading(signal_id, *row, received=_random_timestamp(rng))
        for signal_id, row in enumerate(readings)
    ]
    return rows + rows[::7] + rows[:1] * 300


def _towers(rng: random.Random) -> list[tuple]:
    positions = (
        [_random_position(rng, 0.006) for _ in range(24)]
        + [HOTSPOT_POSITION] * 5
        + [(-16.5, 180.0), (-16.499, -180.0)]
    )
    positions += [(None, 3.0), (3.0, None), (91.0, 0.0), (0.0, 181.0), (45.0, 45.0)]
    types = ["macro", "macro", "small_cell", "Macro", "", 'mäst "x"', None]
    bands = ["n71", "B66", "n41", "B2", "b2", None]
    ids = rng.sample(range(-5, 500), len(positions))
    return [
        (tower_id, *position, rng.choice(types), rng.choice(bands))
        for tower_id, position in zip(ids, positions)
    ]


def _generate_feature_values(
    rng: random.Random, position: tuple[float, float]
) -> tuple:
    values = [
        rng.choice([0.25, 0.35, rng.uniform(0, 900)]),
        rng.randint(-1, 1),
        rng.randint(-1, 3),
        rng.randint(0, 20) / 4,
        rng.randint(-1, 5),
        rng.uniform(0, 23),
        rng.uniform(1, 7),
        rng.choice([0.0, -40.45, rng.uniform(-90, 0)]),
        rng.choice([0, 1, 2, 2, 40]),
    ]
    return *position, *(None if rng.random() < 0.1 else value for value in values)


def _features(rng: random.Random) -> list[tuple]:
    """Generate feature rows with correct cell IDs, plus co-located rows with lat/lon-swapped or arbitrary IDs."""
    positions = [_random_position(rng) for _ in range(150)]
    positions_sql = f"(VALUES {str(positions)[1:-1]}) AS placed(a, b)"
    correct, swapped = (
        duckdb.sql(
            with_cell(
                f"(SELECT a::DOUBLE AS a, b::DOUBLE AS b FROM {positions_sql})",
                lat=lat,
                lon=lon,
            )
        ).fetchall()
        for lat, lon in ("ab", "ba")
    )
    arbitrary = [(lat, lon, cell_id + 100_000) for lat, lon, cell_id in correct[:5]]
    position_by_cell = {
        cell_id: (lat, lon) for lat, lon, cell_id in correct + swapped[:30] + arbitrary
    }
    return [
        (cell_id, *_generate_feature_values(rng, position))
        for cell_id, position in position_by_cell.items()
    ]


def _generate_changes(rng: random.Random, features: list[tuple]) -> list[tuple]:
    existing_and_new_rows = features[:40] + [
        (cell_id + 7_777, *values) for cell_id, *values in features[:10]
    ]
    changes = {}
    for _ in range(220):
        cell_id, *values = rng.choice(existing_and_new_rows)
        version = rng.randint(1, 3)
        change_type = rng.choice(
            ["insert", "delete", "update_preimage", "update_postimage"]
        )
        row_image = rng.choice([values, _generate_feature_values(rng, values[:2])])
        changes[cell_id, version, change_type] = (
            cell_id,
            version,
            START + timedelta(days=version),
            change_type,
            *row_image,
        )
    return [*changes.values(), *list(changes.values())[::3]]


def _generate_models(
    rng: random.Random, features: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Generate model versions and trees, including an empty model, orphaned trees, and 1-leaf and 100-leaf trees."""
    _, *columns = zip(*features)
    values_by_feature = {
        name: [value for value in values if value is not None]
        for name, values in zip(FEATURES, columns)
    }
    models = [
        (1, "cell_rsrp", "9", FEATURES[:3], [4, 4]),
        (2, "cell_rsrp", "10", FEATURES[::-1], [31, 1, 100, 8, 32, 33]),
        (3, "Cell_RSRP", "11", FEATURES[4:5], []),
        (4, "site_rsrp", "2", FEATURES[:7], [16, 9]),
        (9, None, None, FEATURES, [5]),
    ]
    versions, trees = [], []
    for model_id, name, version, feature_names, leaf_counts in models:
        if name:
            versions.append(
                (
                    model_id,
                    name,
                    version,
                    _random_timestamp(rng),
                    list(feature_names),
                    -93.0,
                    None,
                    4.0,
                    0.5,
                )
            )
        for round_no, num_leaves in enumerate(leaf_counts, 1):
            trees.append(
                (
                    len(trees),
                    model_id,
                    round_no,
                    random_tree(
                        rng,
                        {n: values_by_feature[n] for n in feature_names},
                        num_leaves,
                    ),
                )
            )
    return versions, trees


def _generate_requests(rng: random.Random, cell_ids: list[int]) -> list[tuple]:
    def make_hex_key() -> str:
        key_format = rng.choice(["{:x}", "{:X}", " 0x{:x} ", "{:040x}"])
        return key_format.format(rng.choice([cell_ids[1], 1, rng.choice(cell_ids)]))

    malformed_keys = [
        None,
        "",
        "0x",
        "8azz",
        "-1",
        "1 2",
        "8000000000000000",
        "f" * 300,
        "１",
    ]
    key_lists = [
        None,
        [],
        ["7fffffffffffffff"],
        ["0"],
        [None, "zz"],
        [make_hex_key() for _ in range(400)],
    ]
    key_lists += [[make_hex_key(), key] for key in malformed_keys] + [
        [make_hex_key() for _ in range(rng.choice([1, 1, 3]))] for _ in range(120)
    ]
    just_before_midnight = START + timedelta(days=3, seconds=-20)
    return [
        (request_id, rng.choice([_random_timestamp(rng), just_before_midnight]), keys)
        for request_id, keys in enumerate(key_lists)
    ]


def _generate_replies(rng: random.Random, requests: list[tuple]) -> list[tuple]:
    answered_requests = (
        rng.choices(requests, k=170) + [requests[20]] * 90 + [(-1, START, ["1"])]
    )
    replies = []
    for reply_id, (request_id, received_at, keys) in enumerate(answered_requests):
        delay = timedelta(
            seconds=rng.choice([-1e-6, 0, 0.0019, 30, 30, 60, 60.000001, 900])
        )
        num_predictions = max(len(keys or []) + rng.choice([-1, 0, 0, 0, 1]), 0)
        predictions = (
            None
            if rng.random() < 0.1
            else [_random_rsrp(rng) for _ in range(num_predictions)]
        )
        replies.append((reply_id, request_id, received_at + delay, predictions))
    return replies + replies[::5]


def _generate_calls(rng: random.Random, cell_ids: list[int]) -> list[tuple]:
    def make_payload(data, columns=("cell_id",)) -> str:
        body = {"note": "[[1]]", "dataframe_split": {"data": data, "columns": columns}}
        return json.dumps(body, indent=rng.choice([None, 1]))

    sizes = [400, *rng.choices([1, 2, 5], k=40)]
    payloads = [
        make_payload(
            [[rng.choice([cell_ids[1], 5, rng.choice(cell_ids)])] for _ in range(size)]
        )
        for size in sizes
    ]
    payloads += [
        make_payload([[-(2**63)], [2**63 - 1]]),
        make_payload([[1]], ["Cell_ID"]),
        make_payload([[1]], ["cell_id", "x"]),
    ]
    payloads += map(
        make_payload,
        [
            [],
            [[]],
            [1],
            [[1, 2]],
            [[1], [None]],
            [["1"]],
            [[1.0]],
            [[1e30]],
            [[2**63]],
            [[True]],
        ],
    )
    payloads += map(make_payload, [None, "[[1]]", [[[1]]]])
    payloads += [
        None,
        "",
        "null",
        "[]",
        "{}",
        make_payload([[1]])[:-1],
        make_payload([[1]]) + "x",
        f"[{make_payload([[1]])}]",
    ]
    payloads += [
        make_payload([[1]], '["cell_id"]'),
        make_payload([[1]]).replace('"', "'"),
    ]
    calls = [
        (call_id, _random_timestamp(rng), payload)
        for call_id, payload in enumerate(payloads)
    ]
    return calls + calls[::3]
