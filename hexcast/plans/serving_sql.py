"""DuckDB SQL reference queries for the serving jobs."""

from hexcast.plans.inputs_sql import (
    FEATURE_LIST,
    VIEW,
    champion,
    half_up,
    parse_hex_key,
    scored,
    to_utc,
    with_ctes,
)

_REQUEST_KEYS = f"""requests AS (SELECT DISTINCT * FROM app_requests),
request_keys AS (
    SELECT *, {parse_hex_key("key_text")} AS cell_id
    FROM (
        SELECT request_id, {to_utc("received_at")} AS received_at, (generate_subscripts(cell_hexes, 1) - 1)::INT AS pos,
            unnest(cell_hexes) AS key_text
        FROM requests
    )
)"""

_STATUSES = """statuses AS (
    SELECT request_id, CASE WHEN cell_hexes IS NULL OR list_count(cell_hexes) < len(cell_hexes) THEN 422
        WHEN len(cell_hexes) = 0 THEN 400
        WHEN request_id IN (SELECT request_id FROM request_keys WHERE cell_id IS NULL) THEN 500 ELSE 200 END AS status
    FROM requests
)"""

_REPLY_PREDICTIONS = """answers AS (
    SELECT cell_id, answer, reply_id, replied_at, pos
    FROM (SELECT *, generate_subscripts(predictions, 1) - 1 AS pos, unnest(predictions) AS answer FROM app_replies)
    JOIN request_keys USING (request_id, pos)
)"""
_IS_EARLIEST_REPLY = (
    "row_number() OVER (PARTITION BY cell_id ORDER BY replied_at, reply_id, pos) = 1"
)

CALL_KEYS = rf"""calls AS MATERIALIZED (
    SELECT DISTINCT call_id, {to_utc("received_at")} AS received_at,
        json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.dataframe_split') AS frame
    FROM endpoint_calls
),
entries AS (
    SELECT call_id, received_at, (generate_subscripts(listed, 1) - 1)::INT AS pos,
        TRY_CAST(regexp_extract(unnest(listed), '^\[(-?[0-9]+)\]$', 1) AS BIGINT) AS cell_id
    FROM (SELECT *, json_extract(frame, '$.data[*]')::VARCHAR[] AS listed FROM calls)
    WHERE json_extract(frame, '$.columns')::VARCHAR = '["cell_id"]'
),
call_keys AS (SELECT * FROM entries QUALIFY bool_and(cell_id IS NOT NULL) OVER (PARTITION BY call_id))"""

PUBLISH_ONLINE_FEATURES = f"""
SELECT *, (SELECT model_version::INT FROM {champion()}) AS served_version FROM stored_features"""

PROBE_SERVED_MODEL = f"""{with_ctes(scored())}
SELECT (row_number() OVER (ORDER BY cell_id) - 1)::INT AS pos, cell_id, avg_rsrp, prediction
FROM stored_observations LEFT JOIN scored USING (cell_id) WHERE split = 'holdout' QUALIFY pos < 5"""

SCORE_APP_REQUESTS = f"""{with_ctes(_REQUEST_KEYS, _STATUSES, scored())}
SELECT request_id, pos, status, cell_id, prediction
FROM statuses JOIN request_keys USING (request_id) LEFT JOIN scored USING (cell_id) WHERE status = 200
UNION ALL SELECT request_id, -1, status, NULL, NULL FROM statuses WHERE status <> 200"""

ANSWER_ENDPOINT_CALLS = f"""{with_ctes(CALL_KEYS, scored())},
answered AS (
    SELECT call_id, list(prediction ORDER BY pos) AS predictions, (count(*) - count(latitude))::INT AS unknown_keys
    FROM call_keys LEFT JOIN stored_features USING (cell_id) LEFT JOIN scored USING (cell_id) GROUP BY call_id
)
SELECT call_id, predictions IS NOT NULL AS is_valid, predictions, unknown_keys
FROM calls LEFT JOIN answered USING (call_id)"""

# Use the row number as a surrogate `cell_id` so that each change is scored independently.
_IMAGES = f"""images AS MATERIALIZED (
    SELECT row_number() OVER () AS cell_id, cell_id AS changed_cell, commit_version, change_type,
        {to_utc("committed_at")} AS committed_at, {FEATURE_LIST}
    FROM feature_change_log WHERE change_type IN ('insert', 'update_postimage', 'delete')
)"""

REPLAY_CALLS_AS_OF = f"""{with_ctes(CALL_KEYS, _IMAGES, scored(), scored("images", "rescored"))}
SELECT call_id, pos, call_keys.cell_id, coalesce(commit_version, 0) AS feature_version,
    CASE WHEN change_type IS NULL THEN scored.prediction WHEN change_type <> 'delete' THEN rescored.prediction END
        AS prediction,
    scored.prediction AS snapshot_prediction
FROM call_keys
LEFT JOIN scored ON scored.cell_id = call_keys.cell_id
LEFT JOIN images ON changed_cell = call_keys.cell_id AND committed_at <= received_at
LEFT JOIN rescored ON rescored.cell_id = images.cell_id
QUALIFY row_number() OVER (
    PARTITION BY call_id, pos
    ORDER BY commit_version DESC, change_type = 'update_postimage' DESC, change_type = 'insert' DESC
) = 1"""

PARSE_REQUEST_KEYS = f"""{with_ctes(_REQUEST_KEYS)}
SELECT request_id, pos, key_text, cell_id, printf('%015x', cell_id) AS cell_hex FROM request_keys"""

PACK_ENDPOINT_PAYLOADS = f"""{with_ctes(_REQUEST_KEYS, _STATUSES)}
SELECT request_id, count(*)::INT AS key_count,
    '{{"dataframe_split":{{"columns":["cell_id"],"data":['
    || string_agg('[' || cell_id || ']', ',' ORDER BY pos) || ']}}}}' AS payload
FROM statuses JOIN request_keys USING (request_id) WHERE status = 200 GROUP BY request_id"""

UNPACK_ENDPOINT_CALLS = f"""{with_ctes(CALL_KEYS)}
SELECT call_id, pos, cell_id, received_at FROM call_keys"""

LOOKUP_REQUESTED_CELLS = f"""{with_ctes(_REQUEST_KEYS)},
demand AS (
    SELECT cell_id, count(*) AS times_asked, count(DISTINCT request_id) AS request_count, max(received_at) AS last_asked
    FROM request_keys WHERE cell_id IS NOT NULL GROUP BY cell_id
)
SELECT demand.*, latitude IS NOT NULL AS has_features, latitude, longitude, observed.avg_rsrp AS actual_rsrp,
    prediction AS predicted_rsrp
FROM demand LEFT JOIN stored_features USING (cell_id) LEFT JOIN stored_observations AS observed USING (cell_id)
LEFT JOIN stored_predictions USING (cell_id)"""

MERGE_REPLY_PREDICTIONS = f"""{with_ctes(_REQUEST_KEYS, _REPLY_PREDICTIONS, VIEW)}
SELECT cell_id, coalesce(map_view.predicted_rsrp, {half_up("answer")}) AS predicted_rsrp,
    CASE WHEN map_view.predicted_rsrp IS NOT NULL THEN 'stored' WHEN answer IS NOT NULL THEN 'reply' ELSE 'none' END
        AS origin
FROM map_view LEFT JOIN (SELECT * FROM answers WHERE answer IS NOT NULL QUALIFY {_IS_EARLIEST_REPLY}) USING (cell_id)"""

APPEND_REPLY_PREDICTIONS = f"""{with_ctes(_REQUEST_KEYS, _REPLY_PREDICTIONS)}
SELECT cell_id, avg_rsrp, prediction, NULL::BIGINT AS reply_id FROM stored_predictions
UNION ALL
SELECT cell_id, {half_up("avg_rsrp")}, {half_up("answer")}, reply_id
FROM (SELECT * FROM answers QUALIFY {_IS_EARLIEST_REPLY})
JOIN stored_observations USING (cell_id) ANTI JOIN stored_predictions USING (cell_id)"""
