"""DuckDB reference queries for the final output of the streaming jobs that process readings."""

from hexcast.plans.inputs_sql import (
    CELLS,
    READINGS_WITH_TOWERS,
    NETWORK_LABELS,
    VALID_READINGS,
    label,
    scored,
    with_ctes,
)

ENRICHED_READINGS = f"""{with_ctes(*READINGS_WITH_TOWERS)}
SELECT DISTINCT signal_id, reading_time, rsrp, cell_id, tower_id, distance_m, tower_count AS tower_count_within_500m
FROM usable JOIN nearest USING (latitude, longitude)"""

CELL_FEATURES = f"""{with_ctes(*CELLS)}
SELECT * FROM cells"""

HOURLY_CELL_SIGNAL = f"""{with_ctes(VALID_READINGS)}
SELECT cell_id, date_trunc('hour', reading_time) AS hour_start, count(*) AS reading_count, avg(rsrp) AS avg_rsrp,
    min(rsrp) AS min_rsrp, max(rsrp) AS max_rsrp
FROM (SELECT DISTINCT * FROM usable WHERE reading_time IS NOT NULL) GROUP BY ALL"""

PREDICTION_ERROR = f"""{with_ctes(VALID_READINGS, scored())}
SELECT received_at::DATE AS received_date, {label("network_type_enc", NETWORK_LABELS)} AS network_type,
    count(*) AS reading_count, count(prediction) AS scored_count, avg(prediction - rsrp) AS mean_error,
    avg(abs(prediction - rsrp)) AS mae, sqrt(avg(pow(prediction - rsrp, 2))) AS rmse
FROM (SELECT DISTINCT * FROM usable) LEFT JOIN scored USING (cell_id) GROUP BY 1, 2"""
