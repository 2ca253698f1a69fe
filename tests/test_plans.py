"""Tests for the physical plan properties that determine how the jobs scale."""

import inspect
import re

import pytest

from hexcast.jobs import JOBS
from tests.support import get_physical_plan, settings

# Jobs that neither write nor train, so the plan of the returned DataFrame covers all of their work.
REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if not {"output", "params"} & set(inspect.signature(job).parameters)
]

# The JVM interprets larger methods instead of JIT-compiling them, which is about ten times slower.
MAX_JIT_METHOD_BYTES = 8_000


def get_generated_code(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "codegen"
    )


@pytest.mark.parametrize("job", REPORT_JOBS)
def test_plan_has_no_cross_joins_row_udfs_or_methods_over_jit_limit(spark, tiny, job):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        result_df = JOBS[job](spark, str(tiny))
        plan = get_physical_plan(result_df)
        code = get_generated_code(result_df)
    assert not re.findall("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        <= MAX_JIT_METHOD_BYTES
    )


def test_feature_build_prunes_columns_pushes_down_filters_and_shuffles_twice(
    spark, tiny
):
    plan = get_physical_plan(JOBS["score_fresh_cells"](spark, str(tiny)))
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "servicestate" not in read_schema and "received_at" not in read_schema
    assert "IsNotNull(latitude)" in re.search("PushedFilters: (.*)", plan)[1]
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2


def test_each_number_is_parsed_once(spark, tiny):
    assert (
        get_generated_code(JOBS["clean_readings"](spark, str(tiny))).count(
            "Double.valueOf"
        )
        == 4
    )


def test_split_filter_is_pushed_down_to_scan(spark, tiny):
    assert "EqualTo(split,train)" in get_physical_plan(
        JOBS["training_set"](spark, str(tiny))
    )


def test_worst_predicted_cells_applies_window_limit_before_shuffle(spark, tiny):
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_physical_plan(JOBS["worst_predicted_cells"](spark, str(tiny))),
    )


@pytest.mark.parametrize(
    "job", ["fit_path_loss", "tower_service_summary", "predict_unmeasured_cells"]
)
def test_nearest_tower_filter_does_not_repeat_search(spark, tiny, job):
    assert get_physical_plan(JOBS[job](spark, str(tiny))).count("search_towers(") == 1
