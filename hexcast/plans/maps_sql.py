"""DuckDB reference queries for the map jobs."""

from hexcast.plans.inputs_sql import (
    DOMINANT_LABELS,
    VIEW,
    error_band_case,
    corner,
    half_even,
    half_up,
    parse_hex_key,
    scored,
    with_cell,
    with_ctes,
)


def _clamped(value: str) -> str:
    return f"CASE WHEN {value} IS NOT NULL THEN greatest(0, least(1, {value})) END"


def _format_with_unit(value: str, unit: str) -> str:
    return f"coalesce({value}::VARCHAR::DECIMAL(38, 1) || ' {unit}', '--')"


_RECORDS = f"""records AS (
    SELECT printf('%x', cell_id) AS cell_hex, [[{", ".join(corner("drawn", "k"))}] FOR k IN range(7)] AS boundary,
        latitude, longitude,
        {half_even("avg_distance_to_nearest_tower", 1)} AS avg_distance_to_nearest_tower,
        {half_even("avg_tower_count_within_500m", 1)} AS avg_tower_count_within_500m,
        {half_even("avg_wifi_rssi", 1)} AS avg_wifi_rssi,
        measurement_count, actual_rsrp, split, predicted_rsrp, {DOMINANT_LABELS}
    FROM ({with_cell("map_view", "drawn")})
)"""

_FILLED = f"""filled AS (
    SELECT cell_id, split, actual_rsrp, coalesce(map_view.predicted_rsrp, {half_up("prediction")}) AS predicted_rsrp,
        CASE WHEN map_view.predicted_rsrp IS NULL THEN 'fresh' ELSE 'stored' END AS origin
    FROM map_view LEFT JOIN scored USING (cell_id)
)"""

_METRICS = """count(*) AS scored_cells, avg(abs(predicted_rsrp - actual_rsrp)) AS mae,
    sqrt(avg(pow(predicted_rsrp - actual_rsrp, 2))) AS rmse, avg(actual_rsrp) AS avg_actual,
    avg(predicted_rsrp) AS avg_predicted"""
_HAS_ACTUAL_AND_PREDICTED = "actual_rsrp IS NOT NULL AND predicted_rsrp IS NOT NULL"
_ERROR = half_up("predicted_rsrp - actual_rsrp")
_ERROR_TEXT = f"CASE WHEN {_ERROR} = 0 THEN '0.00 dBm' ELSE coalesce(printf('%+.2f dBm', {_ERROR}), '--') END"

EXPORT_MAP_VIEW = f"""{with_ctes(VIEW, _RECORDS)}
SELECT * FROM records"""

EXPORT_TOWER_LAYER = """
SELECT * EXCLUDE (color), color[1] AS red, color[2] AS green, color[3] AS blue, 230 AS alpha
FROM (SELECT *, CASE WHEN tower_type = 'macro' THEN [245, 158, 11] ELSE [139, 92, 246] END AS color FROM cell_towers)"""

CELL_BOUNDARIES = f"""
SELECT cell_id, k::INT AS vertex, {corner("cell_id", "k")[0]} AS longitude, {corner("cell_id", "k")[1]} AS latitude
FROM stored_features, range(7) AS corners(k)"""


def _color_channel(stops: list[int], no_signal_value: int) -> str:
    delta = f"({stops}[quarter + 2] - {stops}[quarter + 1])"
    interpolated = f"{stops}[quarter + 1] + sign({delta}) * floor((t - quarter / 4) * 4 * abs({delta}) + 0.5)"
    return f"(CASE WHEN shown_rsrp IS NULL THEN {no_signal_value} ELSE {interpolated} END)::INT"


MAP_LAYER = f"""{with_ctes(VIEW)},
scaled AS (
    SELECT *, coalesce(predicted_rsrp, actual_rsrp) AS shown_rsrp,
        {_clamped("(shown_rsrp - lo) / nullif(hi - lo, 0)")} AS t, least(floor(t * 4), 3)::INT AS quarter
    FROM map_view, (SELECT coalesce(min(actual_rsrp), -120) AS lo, coalesce(max(actual_rsrp), -60) AS hi FROM map_view)
)
SELECT cell_id, shown_rsrp,
    {_color_channel([128, 189, 252, 247, 34], 59)} AS red,
    {_color_channel([0, 38, 78, 178, 197], 130)} AS green,
    {_color_channel([0, 38, 28, 11, 94], 246)} AS blue,
    CASE WHEN predicted_rsrp IS NOT NULL THEN 190 WHEN actual_rsrp IS NOT NULL THEN 90 ELSE 40 END AS fill_alpha,
    CASE WHEN predicted_rsrp IS NOT NULL THEN 220 WHEN actual_rsrp IS NOT NULL THEN 110 ELSE 60 END AS line_alpha,
    CASE WHEN predicted_rsrp IS NULL THEN 0 WHEN hi > lo THEN 50 * greatest(0, (predicted_rsrp - lo) / (hi - lo)) END
        AS elevation
FROM scaled"""

FIXED_SCALE_COLORS = f"""
SELECT cell_id, t AS scale_position, floor(color[1] + 0.5)::INT AS red, floor(color[2] + 0.5)::INT AS green,
    floor(color[3] + 0.5)::INT AS blue, CASE WHEN t IS NULL THEN 100 ELSE 180 END AS alpha
FROM (
    SELECT cell_id, {_clamped("(avg_rsrp + 120) / 60")} AS t, CASE WHEN t < 0.5 THEN 2 * t ELSE 2 * t - 1 END AS s,
        CASE WHEN t IS NULL THEN [59, 130, 246]
            WHEN t < 0.5 THEN [239, 68 + 90 * s, 68 * (1 - s) + 11 * s]
            ELSE [245 * (1 - s) + 34 * s, 158 + 39 * s, 11 * (1 - s) + 94 * s] END AS color
    FROM stored_observations
)"""

MAP_SUMMARY = f"""{with_ctes(VIEW)}
SELECT * FROM
    (SELECT count(*) AS total_cells, count(predicted_rsrp) AS predicted_cells,
        count(*) - count(predicted_rsrp) AS unpredicted_cells, count(*) FILTER (split = 'train') AS train_cells,
        count(*) FILTER (split = 'holdout') AS holdout_cells FROM map_view),
    (SELECT count(*) AS tower_count FROM cell_towers),
    (SELECT {_METRICS} FROM map_view WHERE {_HAS_ACTUAL_AND_PREDICTED}),
    (SELECT coalesce(min(actual_rsrp), -120) AS range_lo, coalesce(max(actual_rsrp), -60) AS range_hi FROM map_view)"""

MAP_METRICS_BY_SPLIT = f"""{with_ctes(VIEW, scored(), _FILLED)}
SELECT split, origin, {_METRICS} FROM filled WHERE {_HAS_ACTUAL_AND_PREDICTED} GROUP BY split, origin"""

CLICKED_CELL_DETAILS = f"""{with_ctes(VIEW, scored(), _FILLED)},
clicks AS (
    SELECT {parse_hex_key("cell_hexes[1]")} AS cell_id, count(DISTINCT request_id) AS click_count
    FROM app_requests WHERE len(cell_hexes) = 1 GROUP BY 1
)
SELECT cell_id, click_count, actual_rsrp, predicted_rsrp, {_ERROR} AS signed_error, {error_band_case(_ERROR)} AS error_band,
    {_ERROR_TEXT} AS error_text,
    CASE WHEN {_HAS_ACTUAL_AND_PREDICTED} THEN {_clamped("(actual_rsrp + 120) / 60")} * 100 END AS actual_pct,
    CASE WHEN {_HAS_ACTUAL_AND_PREDICTED} THEN {_clamped("(predicted_rsrp + 120) / 60")} * 100 END AS predicted_pct
FROM clicks JOIN filled USING (cell_id)"""

CELL_TOOLTIPS = f"""{with_ctes(VIEW, _RECORDS)}
SELECT cell_hex, CASE WHEN predicted_rsrp IS NULL THEN 'Unpredicted' ELSE 'Predicted' END AS status,
    {_format_with_unit("actual_rsrp", "dBm")} AS actual_text, {_format_with_unit("predicted_rsrp", "dBm")} AS predicted_text,
    {_ERROR_TEXT} AS error_text, {error_band_case(_ERROR)} AS error_band,
    {_format_with_unit("avg_distance_to_nearest_tower", "m")} AS distance_text,
    {_format_with_unit("avg_tower_count_within_500m", "/ 500m")} AS density_text, {_format_with_unit("avg_wifi_rssi", "dBm")} AS wifi_text,
    coalesce(measurement_count::VARCHAR, '--') AS measurements_text, network_type, tower_type, freq_band, split
FROM records"""
