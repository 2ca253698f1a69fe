"""DuckDB SQL reference queries for the batch scoring jobs."""

from hexcast.plans.inputs_sql import (
    CELLS,
    FEATURE_LIST,
    LATEST_CHANGES,
    VALID_TOWERS,
    VIEW,
    centre,
    champion,
    cell_edge_m,
    half_up,
    nearest,
    scored,
    to_degrees,
    with_cell,
    with_ctes,
)

SCORE_HOLDOUT_CELLS = f"""{with_ctes(scored())}
SELECT cell_id, avg_rsrp, {FEATURE_LIST}, prediction
FROM stored_observations LEFT JOIN stored_features USING (cell_id) LEFT JOIN scored USING (cell_id)
WHERE split = 'holdout'"""

SCORE_FRESH_CELLS = f"""{with_ctes(*CELLS, scored("cells"))}
SELECT cell_id, measurement_count, avg_rsrp, prediction FROM cells LEFT JOIN scored USING (cell_id)"""

SCORE_REMAINING_CELLS = f"""{with_ctes(VIEW, scored())}
SELECT cell_id, coalesce(map_view.predicted_rsrp, {half_up("prediction")}) AS predicted_rsrp,
    CASE WHEN map_view.predicted_rsrp IS NULL THEN 'fresh' ELSE 'stored' END AS origin
FROM map_view LEFT JOIN scored USING (cell_id)"""

_FINAL = "final AS (SELECT * FROM last_changes WHERE change_type <> 'delete')"

RESCORE_CHANGED_CELLS = f"""{with_ctes(LATEST_CHANGES, _FINAL, scored(), scored("final", "rescored"))},
images AS (
    SELECT cell_id, was.image AS old_image, becomes.image AS new_image
    FROM last_changes
    LEFT JOIN (SELECT cell_id, [{FEATURE_LIST}] AS image FROM stored_features) AS was USING (cell_id)
    LEFT JOIN (SELECT cell_id, [{FEATURE_LIST}] AS image FROM final) AS becomes USING (cell_id)
)
SELECT cell_id,
    CASE WHEN old_image IS NULL THEN 'inserted' WHEN new_image IS NULL THEN 'deleted' ELSE 'updated' END AS net_change,
    scored.prediction AS old_prediction, rescored.prediction AS new_prediction
FROM images LEFT JOIN scored USING (cell_id) LEFT JOIN rescored USING (cell_id)
WHERE old_image IS DISTINCT FROM new_image"""

_LONGITUDE, _LATITUDE = to_degrees(*centre("cell_id"))
_WRAPPED_TOWERS = """(
    SELECT tower_lat AS latitude, tower_lon + unnest([-360, 0, 360]) AS longitude,
        least(ceil(8 / cos(radians(tower_lat))), 140000)::INT + 5 AS width
    FROM placed
)"""

# Candidates come from a bounding box around each tower's cell that extends well beyond 500 m.
_CANDIDATES = f"""candidates AS MATERIALIZED (
    SELECT cell_id, {_LATITUDE} AS latitude, {_LONGITUDE} AS longitude
    FROM (
        SELECT DISTINCT own + unnest(range(-width, width + 1)) * 536870912 + dr AS cell_id
        FROM ({with_cell(_WRAPPED_TOWERS, "own")}), range(-7, 8) AS offsets(dr)
    )
    ANTI JOIN stored_features USING (cell_id)
    WHERE abs(longitude) <= 180 AND abs({centre("cell_id")[1]}) * {cell_edge_m()} * cos(radians(30)) <= 6371000
)"""

_UNMEASURED = """unmeasured AS MATERIALIZED (
    SELECT cell_id, latitude, longitude, distance_m AS avg_distance_to_nearest_tower,
        tower_type_enc AS dominant_tower_type_enc, freq_band_enc AS dominant_freq_band_enc,
        tower_count AS avg_tower_count_within_500m, NULL AS dominant_network_type_enc, NULL AS avg_hour_of_day,
        NULL AS avg_day_of_week, NULL AS avg_wifi_rssi, NULL AS measurement_count
    FROM candidates JOIN nearest USING (latitude, longitude) WHERE distance_m <= 500
)"""

_SITE_SCORES = scored("unmeasured", models=champion("site_rsrp"))

PREDICT_UNMEASURED_CELLS = f"""{with_ctes(VALID_TOWERS, _CANDIDATES, nearest("candidates"), _UNMEASURED, _SITE_SCORES)}
SELECT cell_id, latitude, longitude, avg_distance_to_nearest_tower AS distance_to_nearest_tower,
    dominant_tower_type_enc AS nearest_tower_type_enc, dominant_freq_band_enc AS nearest_tower_freq_band_enc,
    avg_tower_count_within_500m AS tower_count_within_500m, prediction
FROM unmeasured LEFT JOIN scored USING (cell_id)"""
