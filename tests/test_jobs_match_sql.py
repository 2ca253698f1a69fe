"""Compare every job that has an exact expected result against a brute-force reference query run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hexcast.jobs import JOBS
from hexcast.sources.schemas import TABLE_SCHEMAS
from tests.statements import STATEMENTS
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows, copy_tables, run_sql


def _get_jobs_reading_table(table: str) -> list[str]:
    return [job for job, sql in STATEMENTS.items() if table in sql]


# Jobs that use a different code path when a table is too large to broadcast.
_SIZE_DEPENDENT = [
    "nearest_tower",
    "rank_nearest_towers",
    "reading_tower_pairs",
    "count_towers_within_500m",
    "coverage_gaps",
    "build_cell_features",
    "feature_changes",
    "weak_signal_zones",
    "refresh_cell_features",
    "probe_served_model",
    "score_app_requests",
    "answer_endpoint_calls",
    "merge_reply_predictions",
    "replay_calls_as_of",
    "stream_enrich_readings",
    "stream_prediction_error",
    "stream_match_replies",
]

CASES = [
    *(("small", job) for job in STATEMENTS),
    *(("odd", job) for job in STATEMENTS),
    *(("empty", job) for job in STATEMENTS),
    *(("as_if_large", job) for job in _SIZE_DEPENDENT),
    *(("no_towers", job) for job in _get_jobs_reading_table("cell_towers")),
    *(("no_models", job) for job in _get_jobs_reading_table("model_versions")),
]


@pytest.fixture(scope="module")
def sources(small, odd, tmp_path_factory):
    def create_variant(**table_overrides):
        return copy_tables(odd, tmp_path_factory.mktemp("variant"), **table_overrides)

    return {
        "small": small,
        "odd": odd,
        "as_if_large": odd,
        "empty": create_variant(**dict.fromkeys(TABLE_SCHEMAS, [])),
        "no_towers": create_variant(cell_towers=[(1, None, None, "macro", "n71")]),
        "no_models": create_variant(model_versions=[]),
    }


@pytest.fixture(scope="module")
def results(request, spark, sources):
    """Run the selected cases concurrently, since jobs this small leave most cores idle."""

    def run_case(source: str, job: str):
        session = spark.newSession()
        for name, value in (
            LARGE_INPUT_SETTINGS.items() if source == "as_if_large" else ()
        ):
            session.conf.set(name, value)
        return JOBS[job](session, str(sources[source])).toArrow(), run_sql(
            STATEMENTS[job], sources[source]
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_case, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql(results, case):
    assert_same_rows(*results.pop(case).result())
