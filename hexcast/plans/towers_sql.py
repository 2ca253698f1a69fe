"""DuckDB SQL reference queries for the tower jobs."""

from hexcast.plans.inputs_sql import (
    BAND_LABELS,
    DISTANCE,
    READINGS_WITH_TOWERS,
    VALID_TOWERS,
    TOWER_LABELS,
    VALID_READINGS,
    label,
    with_ctes,
)

_PAIRS = f"""pairs AS (
    SELECT signal_id, tower_id, {DISTANCE} AS distance_m
    FROM (SELECT DISTINCT signal_id, latitude, longitude FROM usable), placed
)"""

_SERVED = f"""served AS (
    SELECT cell_id, rsrp, tower_id, distance_m, {label("tower_type_enc", TOWER_LABELS)} AS tower_type,
        {label("freq_band_enc", BAND_LABELS)} AS freq_band
    FROM measurements JOIN nearest USING (latitude, longitude) WHERE tower_id IS NOT NULL
)"""

NEAREST_TOWER = f"""{with_ctes(*READINGS_WITH_TOWERS)}
SELECT DISTINCT signal_id, tower_id, distance_m, tower_type, freq_band
FROM usable JOIN nearest USING (latitude, longitude)"""

RANK_NEAREST_TOWERS = f"""{with_ctes(VALID_READINGS, VALID_TOWERS, _PAIRS)}
SELECT signal_id, generate_subscripts(best, 1)::INT AS tower_rank, unnest(best).id AS tower_id,
    unnest(best).metres AS distance_m
FROM (SELECT signal_id, min({{'metres': distance_m, 'id': tower_id}}, 3) AS best FROM pairs GROUP BY signal_id)"""

READING_TOWER_PAIRS = f"""{with_ctes(VALID_READINGS, VALID_TOWERS, _PAIRS)}
SELECT * FROM pairs WHERE distance_m <= 500"""

COUNT_TOWERS_WITHIN_500M = f"""{with_ctes(*READINGS_WITH_TOWERS)}
SELECT signal_id, tower_count, CASE WHEN reading_time IS NULL THEN 0 ELSE tower_count * copies END AS pair_count
FROM measurements JOIN nearest USING (latitude, longitude)"""

TOWER_SERVICE_SUMMARY = f"""{with_ctes(*READINGS_WITH_TOWERS, _SERVED)}
SELECT tower_id, count(rsrp) AS measurement_count, count(DISTINCT cell_id) AS cell_count,
    count(*) FILTER (distance_m <= 500) AS near_count, avg(rsrp) AS avg_rsrp, max(distance_m) AS max_distance_m
FROM placed LEFT JOIN served USING (tower_id) GROUP BY tower_id"""

TOWER_OUTAGE_IMPACT = f"""{with_ctes(*READINGS_WITH_TOWERS, _PAIRS)},
fallbacks AS (SELECT signal_id, min(distance_m, 2)[2] AS fallback_m FROM pairs GROUP BY signal_id),
served AS (FROM measurements JOIN nearest USING (latitude, longitude) JOIN fallbacks USING (signal_id))
SELECT tower_id, count(signal_id) AS measurement_count, count(*) FILTER (tower_count = 1) AS stranded_readings,
    count(DISTINCT cell_id) FILTER (tower_count = 1) AS stranded_cells,
    avg(fallback_m - distance_m) AS avg_extra_distance_m
FROM placed LEFT JOIN served USING (tower_id) GROUP BY tower_id"""

SIGNAL_BY_DISTANCE = f"""{with_ctes(*READINGS_WITH_TOWERS, _SERVED)}
SELECT tower_type, freq_band, least(floor(distance_m / 100) * 100, 2000)::INT AS from_m,
    count(*) AS measurement_count, avg(rsrp) AS avg_rsrp, median(rsrp) AS median_rsrp,
    stddev_samp(rsrp) AS stddev_rsrp
FROM served GROUP BY ALL"""

FIT_PATH_LOSS = f"""{with_ctes(*READINGS_WITH_TOWERS, _SERVED)},
in_range AS (SELECT *, log10(greatest(distance_m, 1)) AS x FROM served WHERE distance_m BETWEEN 1 AND 10000),
lines AS (
    SELECT tower_type, freq_band, regr_intercept(rsrp, x) AS intercept, regr_slope(rsrp, x) AS slope
    FROM in_range GROUP BY ALL HAVING count(*) >= 30 AND max(distance_m) - min(distance_m) >= 1
)
SELECT tower_type, freq_band, count(*) AS measurement_count, intercept, slope,
    sqrt(avg(pow(rsrp - intercept - slope * x, 2))) AS rmse
FROM in_range LEFT JOIN lines USING (tower_type, freq_band) GROUP BY tower_type, freq_band, intercept, slope"""
