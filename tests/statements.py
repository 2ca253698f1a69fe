"""Reference SQL statements for jobs whose results can be expressed exactly in SQL."""

import importlib
import importlib.util

from hexcast.jobs import JOBS
from hexcast.streaming import readings_sql, serving_sql


def _batch_statement(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


BATCH_STATEMENTS = {name: sql for name in JOBS if (sql := _batch_statement(name))}
STREAMING_STATEMENTS = {
    "stream_enrich_readings": readings_sql.ENRICHED_READINGS,
    "stream_cell_features": readings_sql.CELL_FEATURES,
    "stream_hourly_cell_signal": readings_sql.HOURLY_CELL_SIGNAL,
    "stream_prediction_error": readings_sql.PREDICTION_ERROR,
    "stream_score_calls": serving_sql.CALL_ANSWERS,
    "stream_sync_online_features": serving_sql.ONLINE_FEATURES,
    "stream_rebuilds_to_online": serving_sql.REBUILT_ONLINE_FEATURES,
    "stream_match_replies": serving_sql.REQUEST_OUTCOMES,
}
STATEMENTS = BATCH_STATEMENTS | STREAMING_STATEMENTS
