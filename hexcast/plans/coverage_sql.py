"""DuckDB reference queries for the exact coverage reports."""

from hexcast.plans.inputs_sql import (
    CELLS,
    MEASUREMENTS,
    NETWORK_LABELS,
    label,
    nearest,
    with_cell,
    with_ctes,
)

_MEASUREMENTS_BY_RESOLUTION = "(SELECT latitude, longitude, rsrp, unnest([7, 8, 9, 10]) AS resolution FROM measurements)"

COVERAGE_BY_RESOLUTION = f"""{with_ctes(*MEASUREMENTS)}
SELECT resolution, cell_id, count(*) AS measurement_count, avg(rsrp) AS avg_rsrp, min(rsrp) AS min_rsrp,
    max(rsrp) AS max_rsrp
FROM ({with_cell(_MEASUREMENTS_BY_RESOLUTION, resolution="resolution")}) GROUP BY ALL"""

DOMINANT_NETWORK_BY_CELL = f"""{with_ctes(*MEASUREMENTS)}
SELECT cell_id, network_type_enc, {label("network_type_enc", NETWORK_LABELS)} AS network_type,
    n / sum(n) OVER (PARTITION BY cell_id) AS dominant_share, mean AS dominant_avg_rsrp,
    (count(*) OVER (PARTITION BY cell_id))::INT AS code_count
FROM (SELECT cell_id, network_type_enc, count(*) AS n, avg(rsrp) AS mean FROM measurements GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY n DESC, network_type_enc < 0, network_type_enc) = 1"""

SIGNAL_BY_WEEKDAY_HOUR = f"""{with_ctes(*MEASUREMENTS)}
SELECT {label("network_type_enc", NETWORK_LABELS)} AS network_type,
    (dayofweek(reading_time) + 1)::INT AS day_of_week, hour(reading_time)::INT AS hour_of_day,
    count(*) AS measurement_count, count(DISTINCT cell_id) AS cell_count, avg(rsrp) AS avg_rsrp,
    avg(wifi_rssi) AS avg_observed_wifi_rssi
FROM measurements WHERE reading_time IS NOT NULL GROUP BY 1, 2, 3"""

_GAPS = "gaps AS MATERIALIZED (SELECT * FROM cells WHERE avg_rsrp < -100 AND avg_tower_count_within_500m = 0)"

COVERAGE_GAPS = f"""{with_ctes(*CELLS, _GAPS, nearest("gaps", "nearest_to_gap"))}
SELECT cell_id, measurement_count, avg_rsrp, latitude, longitude, tower_id, distance_m
FROM gaps JOIN nearest_to_gap USING (latitude, longitude)"""

WEAK_SIGNAL_ZONES = f"""{with_ctes(*MEASUREMENTS)},
weak AS MATERIALIZED (
    SELECT cell_id, avg(rsrp) AS avg_rsrp, count(*) AS readings FROM measurements GROUP BY cell_id
    HAVING avg(rsrp) < -100
),
links AS MATERIALIZED (
    SELECT cell_id, cell_id + dq * 536870912 + dr AS neighbour
    FROM weak, (VALUES (1, 0), (0, 1), (1, -1), (-1, 0), (0, -1), (-1, 1)) AS steps(dq, dr)
    WHERE neighbour IN (SELECT cell_id FROM weak)
),
reached AS (
    SELECT cell_id, cell_id AS origin FROM weak
    WHERE cell_id NOT IN (SELECT cell_id FROM links WHERE neighbour < cell_id)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (cell_id) WHERE neighbour > origin
)
SELECT cell_id, avg_rsrp, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_cells,
    (sum(readings) OVER (PARTITION BY zone_id))::BIGINT AS zone_readings
FROM weak JOIN (SELECT cell_id, min(origin) AS zone_id FROM reached GROUP BY cell_id) USING (cell_id)"""
