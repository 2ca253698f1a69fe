"""Shared DuckDB SQL fragments for the reference queries. They favour readability and compute all pairwise distances."""

from hexcast.domain import FEATURES

FEATURE_LIST = ", ".join(FEATURES)


def with_ctes(*ctes: str) -> str:
    """Build a WITH clause from CTE definitions."""
    return "WITH RECURSIVE " + ",\n".join(ctes)


def number(text: str) -> str:
    """Return SQL that parses a string as a finite double, or null if it is invalid."""
    value = f"TRY_CAST(trim({text}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses a string as a UTC timestamp, or null if it is invalid."""
    pattern = r"^ *(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))? *$"
    local_time, sign, hours, minutes = (
        f"regexp_extract({text}, '{pattern}', {group})" for group in range(1, 5)
    )
    offset = f"coalesce(TRY_CAST({sign} || {hours} AS INT) * 60 + TRY_CAST({sign} || {minutes} AS INT), 0)"
    return f"TRY_CAST({local_time} AS TIMESTAMP) - to_minutes({offset})"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a stored timestamp to UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def cell_edge_m(resolution: int | str = 10) -> str:
    """Return SQL for the cell edge length in metres."""
    return f"sqrt(8 * pi() * 6371000e0 * 6371000e0 / (3 * sqrt(3) * (2 + 120 * pow(7, {resolution}))))"


def with_cell(
    relation: str,
    name: str = "cell_id",
    lat: str = "latitude",
    lon: str = "longitude",
    resolution: int | str = 10,
) -> str:
    """Build a query that adds a cell id column to `relation`."""
    return f"""
    SELECT * EXCLUDE (x, y, fq, fr, fs, q, r, s, q_most),
        ({resolution}::BIGINT << 58) + ((CASE WHEN q_most THEN -r - s ELSE q END + 268435456) << 29)
        + CASE WHEN NOT q_most AND abs(r - fr) > abs(s - fs) THEN -q - s ELSE r END + 268435456 AS {name}
    FROM (
        SELECT *, floor(fq + 0.5)::BIGINT AS q, floor(fr + 0.5)::BIGINT AS r, floor(fs + 0.5)::BIGINT AS s,
            abs(q - fq) > abs(r - fr) AND abs(q - fq) > abs(s - fs) AS q_most
        FROM (
            SELECT *, 6371000 * radians({lon}) * cos(radians(30)) / {cell_edge_m(resolution)} AS x,
                6371000 * sin(radians({lat})) / ({cell_edge_m(resolution)} * cos(radians(30))) AS y,
                x / sqrt(3) - y / 3 AS fq, 2 * y / 3 AS fr, -fq - fr AS fs
            FROM {relation}
        )
    )"""


def centre(cell: str) -> tuple[str, str]:
    """Return SQL for the projected x and y of a cell's centre."""
    q = f"((({cell} >> 29) & 536870911) - 268435456)"
    r = f"(({cell} & 536870911) - 268435456)"
    return f"sqrt(3) * ({q} + {r} / 2)", f"1.5e0 * {r}"


def to_degrees(x: str, y: str) -> tuple[str, str]:
    """Return SQL for the longitude and latitude of a projected point."""
    sin_lat = f"({y}) * {cell_edge_m()} * cos(radians(30)) / 6371000"
    return (
        f"degrees(({x}) * {cell_edge_m()} / (6371000 * cos(radians(30))))",
        f"degrees(asin(greatest(-1, least(1, {sin_lat}))))",
    )


def corner(cell: str, k: str) -> tuple[str, str]:
    """Return SQL for the longitude and latitude of vertex `k` of a cell."""
    x, y = centre(cell)
    return to_degrees(
        f"{x} + cos(radians(30 + 60 * ({k} % 6)))",
        f"{y} + sin(radians(30 + 60 * ({k} % 6)))",
    )


def _hash_fraction(salt: str) -> str:
    return f"('0x' || md5('{salt}' || cell_id)[1:8])::BIGINT / 4294967296"


SPLIT = f"CASE WHEN {_hash_fraction('42:')} < 0.8 THEN 'train' ELSE 'holdout' END"
ROLE = f"CASE WHEN {_hash_fraction('42:val:')} < 0.2 THEN 'validation' ELSE 'fit' END"

DISTANCE = """2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(tower_lat - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(tower_lat)) * pow(sin(radians(tower_lon - longitude) / 2), 2))))"""

# Raw category values and display labels, ordered by category code.
NETWORK_TEXTS = [
    "NETWORK_TYPE_LTE",
    "NETWORK_TYPE_NR",
    "NETWORK_TYPE_UMTS",
    "NETWORK_TYPE_HSPAP",
    "NETWORK_TYPE_HSPA",
]
NETWORK_LABELS = ["LTE", "NR (5G)", "UMTS", "HSPAP", "HSPA"]
TOWER_TEXTS = ["macro", "small_cell"]
TOWER_LABELS = ["Macro", "Small Cell"]
BAND_LABELS = ["n71", "B66", "n41", "B2"]


def code(column: str, categories: list[str]) -> str:
    """Return SQL that encodes a value as its index in `categories`, or -1 if it is unknown."""
    return f"(coalesce(list_position({categories}, {column}), 0) - 1)::INT"


def label(code_column: str, labels: list[str]) -> str:
    """Return SQL that maps a category code to its display label."""
    cases = " ".join(f"WHEN {index} THEN '{text}'" for index, text in enumerate(labels))
    return f"CASE {code_column} {cases} ELSE 'Unknown' END"


def dominant(column: str) -> str:
    """Return a SQL aggregate for the most frequent category code (the mode)."""
    sort_key = (
        "{'fewer': -entry.value::BIGINT, 'last': entry.key < 0, 'code': entry.key}"
    )
    return f"list_min([{sort_key} FOR entry IN map_entries(histogram({column}))]).code"


def half_even(value: str, scale: int = 2) -> str:
    """Return SQL that applies half-even rounding to a value's shortest decimal representation."""
    return f"round_even({value}::VARCHAR::DECIMAL(38, 20), {scale})::VARCHAR::DOUBLE"


def half_up(value: str) -> str:
    """Return SQL that rounds half up to two decimal places."""
    return f"floor(100 * ({value}) + 0.5) / 100"


def error_band_case(error: str) -> str:
    """Return a CASE expression that buckets the absolute error into bands."""
    abs_error = f"abs({error})"
    return f"CASE WHEN {abs_error} IS NULL THEN '' WHEN {abs_error} < 3 THEN 'good' WHEN {abs_error} < 6 THEN 'warn' ELSE 'bad' END"


def parse_hex_key(text: str) -> str:
    """Return SQL that parses a hex string as a cell id, or null if it is invalid."""
    digits = f"regexp_extract({text}, '^ *(?:0[xX])?0*([0-9a-fA-F]{{1,16}}) *$', 1)"
    return f"TRY_CAST(TRY_CAST('0x' || nullif({digits}, '') AS UBIGINT) AS BIGINT)"


VALID_READINGS = f"""parsed AS (
    SELECT signal_id, {to_utc("received_at")} AS received_at,
        {number("latitude")} AS latitude, {number("longitude")} AS longitude, {parse_timestamp("ed_timestamp")} AS reading_time,
        {number("ed_environment_telephony_primarycell_cellsignalstrength_rsrp")} AS rsrp,
        {number("ed_environment_net_connectedwifistatus_rssilevel")} AS wifi_rssi,
        ed_environment_telephony_networktype AS network_type,
        {code("ed_environment_telephony_networktype", NETWORK_TEXTS)} AS network_type_enc,
        ed_environment_net_connectivitytype AS connectivity_type,
        ed_environment_telephony_primarycell_celltype AS cell_type,
        ed_environment_telephony_servicestate AS service_state
    FROM signal_points
),
complete AS MATERIALIZED (
    SELECT * FROM parsed WHERE rsrp IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
usable AS ({with_cell("complete")})"""


def distinct_readings(name: str = "measurements", where: str = "true") -> str:
    """Build a CTE that deduplicates the valid readings by position and time."""
    return f"""{name} AS (
    SELECT *, count(*) OVER (PARTITION BY latitude, longitude, reading_time) AS copies
    FROM usable WHERE {where}
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, reading_time ORDER BY rsrp, signal_id) = 1
)"""


VALID_TOWERS = "placed AS (SELECT * FROM cell_towers WHERE abs(tower_lat) <= 90 AND abs(tower_lon) <= 180)"


def nearest(points: str = "usable", name: str = "nearest") -> str:
    """Build a CTE with the nearest tower and the tower count within 500 m for each position in `points`."""
    return f"""{name} AS (
    SELECT latitude, longitude, best.distance_m, tower_id, tower_type, freq_band, tower_count,
        {code("tower_type", TOWER_TEXTS)} AS tower_type_enc, {code("freq_band", BAND_LABELS)} AS freq_band_enc
    FROM (
        SELECT latitude, longitude, min({{'distance_m': metres, 'id': tower_id}}) AS best,
            count(*) FILTER (metres <= 500) AS tower_count
        FROM (
            SELECT latitude, longitude, tower_id, CASE WHEN tower_id IS NOT NULL THEN {DISTANCE} END AS metres
            FROM (SELECT DISTINCT latitude, longitude FROM {points}) LEFT JOIN placed ON true
        )
        GROUP BY latitude, longitude
    )
    LEFT JOIN placed ON tower_id = best.id
)"""


def cell_features(readings: str = "measurements", name: str = "cells") -> str:
    """Build a CTE that aggregates deduplicated readings into each cell's features and target."""
    return f"""{name} AS (
    SELECT cell_id, avg(latitude) AS latitude, avg(longitude) AS longitude,
        avg(distance_m) AS avg_distance_to_nearest_tower,
        {dominant("tower_type_enc")} AS dominant_tower_type_enc,
        {dominant("freq_band_enc")} AS dominant_freq_band_enc,
        avg(tower_count) AS avg_tower_count_within_500m,
        {dominant("network_type_enc")} AS dominant_network_type_enc,
        avg(hour(reading_time)) AS avg_hour_of_day, avg(dayofweek(reading_time) + 1) AS avg_day_of_week,
        avg(coalesce(wifi_rssi, 0)) AS avg_wifi_rssi, count(*) AS measurement_count, avg(rsrp) AS avg_rsrp
    FROM {readings} JOIN nearest USING (latitude, longitude)
    GROUP BY cell_id
)"""


MEASUREMENTS = (VALID_READINGS, distinct_readings())
READINGS_WITH_TOWERS = (*MEASUREMENTS, VALID_TOWERS, nearest())
CELLS = (*READINGS_WITH_TOWERS, cell_features())

HOLDOUT_CELLS = """holdout AS (
    SELECT * FROM stored_observations JOIN stored_features USING (cell_id)
    WHERE split = 'holdout' AND avg_rsrp IS NOT NULL
)"""


def champion(model_name: str = "cell_rsrp") -> str:
    """Build a subquery that selects the highest version of a model."""
    return f"(SELECT * FROM model_versions WHERE model_name = '{model_name}' ORDER BY model_version::INT DESC LIMIT 1)"


def scored(
    features: str = "stored_features", name: str = "scored", models: str = champion()
) -> str:
    """Build CTEs that score cells by traversing each tree: `<name>_leaves` per tree, `<name>` per model and cell."""
    feature_value = (
        "CASE node.feature "
        + " ".join(f"WHEN '{column}' THEN {column}::DOUBLE" for column in FEATURES)
        + " END"
    )
    return f"""{name}_nodes AS MATERIALIZED (
    SELECT model_id, tree_id, round_no, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes) AS node
    FROM model_trees WHERE model_id IN (SELECT model_id FROM {models})
),
{name}_walk AS (
    SELECT cell_id, tree_id, place FROM {features}, {name}_nodes WHERE place = 0
    UNION ALL
    SELECT cell_id, tree_id,
        CASE WHEN coalesce({feature_value} <= node.threshold, node.missing_left) THEN node.left_child ELSE node.right_child END
    FROM {name}_walk JOIN {name}_nodes USING (tree_id, place) JOIN {features} USING (cell_id)
    WHERE node.feature IS NOT NULL
),
{name}_leaves AS (
    SELECT model_id, cell_id, round_no, node.leaf_value
    FROM {name}_walk JOIN {name}_nodes USING (tree_id, place) WHERE node.feature IS NULL
    UNION ALL
    SELECT model_id, cell_id, NULL, base_score FROM {features}, {models}
),
{name} AS (SELECT model_id, cell_id, fsum(leaf_value) AS prediction FROM {name}_leaves GROUP BY model_id, cell_id)"""


VIEW = f"""map_view AS (
    SELECT stored_features.*, {half_even("observed.avg_rsrp")} AS actual_rsrp, split,
        {half_even("prediction")} AS predicted_rsrp
    FROM stored_features
    LEFT JOIN stored_observations AS observed USING (cell_id)
    LEFT JOIN stored_predictions USING (cell_id)
)"""

DOMINANT_LABELS = f"""{label("dominant_tower_type_enc", TOWER_LABELS)} AS tower_type,
    {label("dominant_freq_band_enc", BAND_LABELS)} AS freq_band,
    {label("dominant_network_type_enc", NETWORK_LABELS)} AS network_type"""

LATEST_CHANGES = """last_changes AS (
    SELECT * FROM feature_change_log WHERE change_type IN ('insert', 'update_postimage', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY cell_id
        ORDER BY commit_version DESC, change_type = 'update_postimage' DESC, change_type = 'insert' DESC
    ) = 1
)"""
