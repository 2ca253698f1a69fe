"""DuckDB reference queries for the cleaning and indexing jobs."""

from hexcast.plans.inputs_sql import MEASUREMENTS, VALID_READINGS, number, with_ctes

CLEAN_READINGS = f"""{with_ctes(VALID_READINGS)}
SELECT signal_id, latitude, longitude, reading_time, rsrp, wifi_rssi, network_type, connectivity_type, cell_type,
    service_state
FROM usable"""

REJECTED_READINGS = f"""
WITH raw AS (SELECT *, count(*) AS copies FROM signal_points GROUP BY ALL),
checks AS (
    SELECT signal_id, copies, unnest([1, 2, 3]) AS turn, unnest(['rsrp', 'latitude', 'longitude']) AS bad_field,
        unnest([ed_environment_telephony_primarycell_cellsignalstrength_rsrp, latitude, longitude]) AS raw_value,
        unnest([NULL, 90, 180]) AS bound
    FROM raw
),
faults AS (
    SELECT *, CASE WHEN raw_value IS NULL THEN 'missing' WHEN {number("raw_value")} IS NULL THEN 'not_a_number'
        WHEN abs({number("raw_value")}) > bound THEN 'out_of_range' END AS reason
    FROM checks
)
SELECT signal_id, bad_field, reason, raw_value, copies FROM faults WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY turn) = 1"""

DEDUPE_READINGS = f"""{with_ctes(*MEASUREMENTS)}
SELECT signal_id, latitude, longitude, reading_time, rsrp, wifi_rssi, network_type, copies FROM measurements"""

ASSIGN_CELLS = f"""{with_ctes(VALID_READINGS)}
SELECT DISTINCT signal_id, cell_id, printf('%x', cell_id) AS cell_hex FROM usable"""

STAGE_COUNTS = f"""{with_ctes(*MEASUREMENTS)}
SELECT 'raw' AS stage, count(*) AS row_count FROM signal_points
UNION ALL SELECT 'usable', count(*) FROM usable
UNION ALL SELECT 'distinct', count(*) FROM measurements
UNION ALL SELECT 'cells', count(DISTINCT cell_id) FROM usable"""
