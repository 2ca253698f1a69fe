"""DuckDB reference queries for the feature jobs."""

from hexcast.domain import FEATURES
from hexcast.plans.inputs_sql import (
    CELLS,
    FEATURE_LIST,
    LATEST_CHANGES,
    READINGS_WITH_TOWERS,
    SPLIT,
    cell_features,
    distinct_readings,
    with_ctes,
)

BUILD_CELL_FEATURES = f"""{with_ctes(*CELLS)}
SELECT *, {SPLIT} AS split FROM cells"""

BUILD_READING_FEATURES = f"""{with_ctes(*READINGS_WITH_TOWERS)}
SELECT signal_id, cell_id, rsrp, distance_m AS distance_to_nearest_tower, tower_type_enc AS nearest_tower_type_enc,
    freq_band_enc AS nearest_tower_freq_band_enc, tower_count AS tower_count_within_500m, network_type_enc,
    hour(reading_time)::INT AS hour_of_day, (dayofweek(reading_time) + 1)::INT AS day_of_week,
    coalesce(wifi_rssi, 0) AS wifi_rssi_filled
FROM measurements JOIN nearest USING (latitude, longitude)"""

REFRESH_CELL_FEATURES = f"""{with_ctes(*CELLS)},
actions AS (
    SELECT cell_id, CASE WHEN min(received_at) >= TIMESTAMP '2025-03-27' THEN 'inserted'
        WHEN max(received_at) < TIMESTAMP '2025-03-27' THEN 'kept' ELSE 'updated' END AS refresh_action
    FROM usable GROUP BY cell_id
)
SELECT * FROM cells JOIN actions USING (cell_id)"""

_BUILDS = (
    distinct_readings("old_readings", "received_at < TIMESTAMP '2025-03-28'"),
    distinct_readings("new_readings", "received_at >= TIMESTAMP '2025-03-02'"),
    cell_features("old_readings", "old_build"),
    cell_features("new_readings", "new_build"),
)
ANY_FEATURE_DIFFERS = " OR ".join(
    f"(a.{name} IS NULL) <> (b.{name} IS NULL)"
    f" OR abs(a.{name} - b.{name}) > 1e-12 * greatest(abs(a.{name}), abs(b.{name}))"
    for name in FEATURES
)

FEATURE_CHANGES = f"""{with_ctes(*READINGS_WITH_TOWERS, *_BUILDS)},
updated AS (SELECT cell_id FROM old_build AS a JOIN new_build AS b USING (cell_id) WHERE {ANY_FEATURE_DIFFERS})
SELECT cell_id, 'insert' AS change_type, {FEATURE_LIST} FROM new_build ANTI JOIN old_build USING (cell_id)
UNION ALL SELECT cell_id, 'delete', {FEATURE_LIST} FROM old_build ANTI JOIN new_build USING (cell_id)
UNION ALL SELECT cell_id, 'update_preimage', {FEATURE_LIST} FROM old_build SEMI JOIN updated USING (cell_id)
UNION ALL SELECT cell_id, 'update_postimage', {FEATURE_LIST} FROM new_build SEMI JOIN updated USING (cell_id)"""

APPLY_FEATURE_CHANGES = f"""{with_ctes(LATEST_CHANGES)}
SELECT cell_id, {FEATURE_LIST}, commit_version AS last_version FROM last_changes WHERE change_type <> 'delete'
UNION ALL SELECT cell_id, {FEATURE_LIST}, 0 FROM stored_features ANTI JOIN last_changes USING (cell_id)"""

FEATURE_DRIFT = f"""{with_ctes(*CELLS)},
pairs AS (
    SELECT unnest({list(FEATURES)}) AS feature, unnest(a.numbers) AS stored, unnest(b.numbers) AS fresh
    FROM (SELECT cell_id, [{FEATURE_LIST}] AS numbers FROM stored_features) AS a
    JOIN (SELECT cell_id, [{FEATURE_LIST}] AS numbers FROM cells) AS b USING (cell_id)
)
SELECT feature, count(fresh) AS cell_count, avg(stored) AS stored_mean, avg(fresh) AS fresh_mean,
    avg(abs(fresh - stored)) AS mean_abs_change
FROM (SELECT unnest({list(FEATURES)}) AS feature)
LEFT JOIN (SELECT * FROM pairs WHERE stored IS NOT NULL AND fresh IS NOT NULL) USING (feature)
GROUP BY feature"""
