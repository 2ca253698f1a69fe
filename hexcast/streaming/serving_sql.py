"""DuckDB reference queries for the final output of the endpoint traffic and change feed streaming jobs."""

from hexcast.plans.features_sql import ANY_FEATURE_DIFFERS, APPLY_FEATURE_CHANGES
from hexcast.plans.inputs_sql import (
    FEATURE_LIST,
    READINGS_WITH_TOWERS,
    cell_features,
    distinct_readings,
    scored,
    with_ctes,
)
from hexcast.plans.serving_sql import CALL_KEYS

CALL_ANSWERS = f"""{with_ctes(CALL_KEYS, scored())}
SELECT call_id, pos, cell_id, prediction FROM call_keys LEFT JOIN scored USING (cell_id)"""

ONLINE_FEATURES = APPLY_FEATURE_CHANGES

_REBUILDS = (
    distinct_readings("readings_0", "received_at < TIMESTAMP '2025-03-22'"),
    distinct_readings(
        "readings_1",
        "received_at >= TIMESTAMP '2025-03-04' AND received_at < TIMESTAMP '2025-03-25'",
    ),
    distinct_readings("readings_2", "received_at >= TIMESTAMP '2025-03-07'"),
    *(cell_features(f"readings_{version}", f"build_{version}") for version in range(3)),
    *(f"""changed_{version} AS (
            SELECT cell_id FROM build_{version} AS b LEFT JOIN build_{version - 1} AS a USING (cell_id)
            WHERE {ANY_FEATURE_DIFFERS}
        )""" for version in (1, 2)),
)

REBUILT_ONLINE_FEATURES = f"""{with_ctes(*READINGS_WITH_TOWERS, *_REBUILDS)}
SELECT cell_id, {FEATURE_LIST},
    CASE WHEN cell_id IN (FROM changed_2) THEN 2 WHEN cell_id IN (FROM changed_1) THEN 1 ELSE 0 END::BIGINT
        AS last_version
FROM build_2"""

REQUEST_OUTCOMES = """
SELECT request.request_id,
    CASE WHEN reply_id IS NULL THEN 'unanswered' WHEN len(cell_hexes) = len(predictions) THEN 'answered'
        ELSE 'mismatched' END AS outcome,
    reply_id, (epoch_us(replied_at) - epoch_us(received_at)) // 1000 AS latency_ms
FROM app_requests AS request
LEFT JOIN app_replies AS reply
    ON reply.request_id = request.request_id AND epoch_us(replied_at) - epoch_us(received_at) BETWEEN 0 AND 60000000
QUALIFY row_number() OVER (PARTITION BY request.request_id ORDER BY replied_at, reply_id) = 1"""
