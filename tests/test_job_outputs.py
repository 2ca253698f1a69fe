"""Tests for job side effects (output tables and reported metrics) and rerun behaviour."""

import json
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest

from hexcast.jobs import JOBS
from hexcast.operators.grids import Grid, assign_cells
from hexcast.plans import (
    coverage,
    features,
    features_sql,
    maintenance,
    maps,
    readings,
    scoring,
    serving,
    workflow,
)
from hexcast.plans.inputs_sql import (
    READINGS_WITH_TOWERS,
    NETWORK_LABELS,
    VALID_READINGS,
    cell_features,
    label,
    with_ctes,
)
from hexcast.sources import Namespace
from hexcast.streaming.serving import stream_score_calls, stream_sync_online_features
from tests.statements import STATEMENTS
from tests.support import (
    to_sorted_tuples,
    assert_same_rows,
    copy_tables,
    raw_reading,
    read_table,
    run_sql,
    settings,
    split_randomly,
    write_table,
)


@pytest.fixture
def out(spark, tmp_path) -> Namespace:
    return Namespace(spark, str(tmp_path / "output"))


def read_json_records(namespace: Namespace, table: str) -> list[dict]:
    files = sorted(Path(namespace.path, table).rglob("part-*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_feature_job_writes_three_tables_and_reports_counts(spark, odd, out):
    cells_df = features.build_cell_features(spark, str(odd), out.path)
    assert_same_rows(out.read("cell_towers"), read_table(odd, "cell_towers"))
    assert_same_rows(
        out.table("stored_features").read(), cells_df.drop("avg_rsrp", "split")
    )
    assert_same_rows(
        out.read("stored_observations"), cells_df.select("cell_id", "avg_rsrp", "split")
    )
    assert out.table("stored_features").version().key == ["cell_id"]

    stage_counts = dict(to_sorted_tuples(run_sql(STATEMENTS["stage_counts"], odd)))
    split_counts = {
        f"{split}_cells": count
        for split, count in cells_df.groupBy("split").count().collect()
    }
    expected = {
        "raw_rows": stage_counts["raw"],
        "usable_rows": stage_counts["usable"],
        "cells": stage_counts["cells"],
    } | split_counts
    assert out.journal("build_cell_features").read() == expected


def test_legacy_features_match_sql_and_downstream_jobs_detect_grid(
    spark, odd, out, tmp_path
):
    readings.assign_h3_cells(spark, str(odd)).select(
        "signal_id", "h3_index"
    ).write.parquet(str(tmp_path / "h3"))
    legacy_ctes = f"""legacy AS (
        SELECT * REPLACE (h3_index AS cell_id) FROM measurements JOIN '{tmp_path}/h3/*.parquet' USING (signal_id)
    ),
    densities AS (
        SELECT cell_id, avg(if(reading_time IS NULL, 0, tower_count * copies)) AS density
        FROM legacy JOIN nearest USING (latitude, longitude) GROUP BY cell_id
    )"""
    expected_sql = f"""{with_ctes(*READINGS_WITH_TOWERS, legacy_ctes, cell_features("legacy"))}
        SELECT cells.* REPLACE (density AS avg_tower_count_within_500m) FROM cells JOIN densities USING (cell_id)"""
    assert_same_rows(
        features.build_legacy_features(spark, str(odd), out.path).drop("split"),
        run_sql(expected_sql, odd),
    )

    write_table(Path(out.path), "stored_predictions", [])
    # The mean longitude is meaningless for cells that cross the antimeridian.
    records = (
        maps.export_map_view(spark, out.path)
        .filter("abs(latitude + 16.5) > 1 AND abs(latitude) < 89")
        .collect()
    )
    assert all(
        np.allclose(
            np.mean(row.boundary, axis=0), (row.longitude, row.latitude), 0, 0.01
        )
        for row in records
    )
    verdict_counts = dict(
        maintenance.reindex_cells(spark, out.path).groupBy("verdict").count().collect()
    )
    assert verdict_counts["ok"] > 20 * verdict_counts["other"]


def test_key_repair_maps_all_old_keys_and_supports_grid_migration(spark, odd, out):
    repaired_df = maintenance.repair_swapped_keys(spark, str(odd), out.path, Grid.H3)
    reindexed_df = assign_cells(
        Namespace(spark, str(odd)).read("stored_features"), into="new", grid=Grid.H3
    )
    expected_mapping = to_sorted_tuples(reindexed_df.select("cell_id", "new"))
    assert to_sorted_tuples(out.read("key_mapping")) == expected_mapping
    assert to_sorted_tuples(repaired_df.select("cell_id")) == sorted(
        {(new_key,) for _, new_key in expected_mapping}
    )


@pytest.mark.parametrize(
    "job",
    [
        "refresh_cell_features",
        "apply_feature_changes",
        "score_remaining_cells",
        "merge_reply_predictions",
        "append_reply_predictions",
    ],
)
def test_merge_jobs_are_idempotent(spark, odd, out, job):
    JOBS[job](spark, str(odd), out.path)
    assert_same_rows(
        JOBS[job](spark, str(odd), out.path), run_sql(STATEMENTS[job], odd)
    )


def test_backlog_predictions_are_written_once_and_shown_until_superseded(
    spark, odd, out
):
    def count_unpredicted_cells() -> int:
        return maps.map_summary(spark, out.path).first().unpredicted_cells

    copy_tables(odd, Path(out.path))
    for _ in range(2):
        scoring.score_remaining_cells(spark, out.path, out.path)
        assert out.table("map_predictions").version().number == 2
    assert count_unpredicted_cells() == 0
    scoring.score_holdout_cells(spark, out.path, out.path)
    assert count_unpredicted_cells() > 0


def test_map_reflects_new_features_and_predictions_from_same_model(
    spark, odd, out, tmp_path
):
    copy_tables(odd, Path(out.path))
    for job in (
        "score_holdout_cells",
        "score_remaining_cells",
        "build_cell_features",
        "score_holdout_cells",
    ):
        JOBS[job](spark, out.path, out.path)
    table_names = "stored_features", "stored_observations", "stored_predictions"
    stored_tables = {name: out.read(name).toArrow() for name in table_names}
    snapshot_dir = copy_tables(odd, tmp_path / "current", **stored_tables)

    for job in ("export_map_view", "map_layer", "map_summary", "cell_tooltips"):
        assert_same_rows(
            JOBS[job](spark, out.path), run_sql(STATEMENTS[job], snapshot_dir)
        )
    stale_version = out.table("map_predictions").version().number
    for job in ("score_remaining_cells", "merge_reply_predictions"):
        out.table("map_predictions").restore(stale_version)
        assert_same_rows(
            JOBS[job](spark, out.path, out.path), run_sql(STATEMENTS[job], snapshot_dir)
        )


def test_refresh_upserts_only_affected_cells_and_rejects_changed_towers(
    spark, odd, out, tmp_path
):
    affected_df = features.refresh_cell_features(spark, str(odd), out.path).filter(
        "refresh_action != 'kept'"
    )
    for table in ("stored_features", "stored_observations"):
        upserts_df = spark.read.parquet(
            f"{out.path}/{table}/{out.table(table).version().folder}/upserts"
        )
        assert_same_rows(upserts_df.select("cell_id"), affected_df.select("cell_id"))

    fewer_towers_dir = copy_tables(
        odd, tmp_path / "source", cell_towers=read_table(odd, "cell_towers")[:20]
    )
    with pytest.raises(ValueError, match="other towers"):
        features.refresh_cell_features(spark, str(fewer_towers_dir), out.path)


def test_superseded_extreme_value_does_not_affect_refreshed_features(
    spark, odd, tmp_path
):
    later_timestamp = datetime(2025, 3, 28, tzinfo=UTC)
    rows = [
        raw_reading(1, 33.3, -111.87, rsrp=1e300, wifi=-1e300),
        raw_reading(2, 33.3, -111.87, None, rsrp=-80.5, wifi=-40),
        raw_reading(3, 33.3, -111.87, rsrp=-90, received=later_timestamp),
        raw_reading(4, 1, 1, received=later_timestamp),
    ]
    source_dir = copy_tables(odd, tmp_path, signal_points=rows)
    refreshed_df = features.refresh_cell_features(spark, str(source_dir))
    assert_same_rows(
        refreshed_df, run_sql(features_sql.REFRESH_CELL_FEATURES, source_dir)
    )


def test_replaying_written_change_feed_reproduces_next_table_version(spark, odd, out):
    features.feature_changes(spark, str(odd), out.path)
    expected_df = out.table("stored_features").read()
    out.table("stored_features").restore(1)
    assert_same_rows(
        features.apply_feature_changes(spark, out.path).drop("last_version"),
        expected_df,
    )
    assert_same_rows(
        stream_sync_online_features(spark, out.path).drop("last_version"), expected_df
    )


def test_change_feed_result_is_independent_of_batching(spark, odd, out, tmp_path):
    for run_index, batch in enumerate(
        split_randomly(read_table(odd, "feature_change_log"), 3)
    ):
        source_dir = copy_tables(
            odd, tmp_path / f"run-{run_index}", feature_change_log=batch
        )
        merged_df = features.apply_feature_changes(spark, str(source_dir), out.path)
    assert_same_rows(merged_df, run_sql(STATEMENTS["apply_feature_changes"], odd))


def test_catalog_job_overwrites_tables_from_previous_run(spark, odd, tiny):
    for source_dir in (tiny, odd):
        cells_df = workflow.maintain_catalog_tables(spark, str(source_dir), "warehouse")
    assert_same_rows(cells_df, run_sql(STATEMENTS["maintain_catalog_tables"], odd))
    assert_same_rows(
        spark.sql("SELECT * FROM warehouse.cell_towers"), read_table(odd, "cell_towers")
    )
    assert_same_rows(
        spark.table("warehouse.signal_features"),
        cells_df.drop("actual_rsrp", "split", "predicted_rsrp"),
    )


def test_key_column_name_is_configurable_for_tables_and_calls(spark, odd, tmp_path):
    keyed_tables = ("stored_features", "feature_change_log")
    renamed_tables = {
        name: read_table(odd, name).rename_columns({"cell_id": "h3_index"})
        for name in keyed_tables
    }
    calls = read_table(odd, "endpoint_calls")
    calls = calls.set_column(
        2, "payload", pc.replace_substring(calls["payload"], "cell_id", "h3_index")
    )
    source_dir = str(copy_tables(odd, tmp_path, endpoint_calls=calls, **renamed_tables))
    with settings(spark, {"spark.hexcast.cell_key": "h3_index"}):
        for job in ("replay_calls_as_of", "stream_sync_online_features"):
            assert_same_rows(
                JOBS[job](spark, source_dir), run_sql(STATEMENTS[job], odd)
            )
        assert (
            '"columns":["h3_index"]'
            in serving.pack_endpoint_payloads(spark, source_dir).first().payload
        )


def test_publish_overwrites_previous_snapshot(spark, odd, tiny, out):
    serving.publish_online_features(spark, str(tiny), out.path)
    published_df = serving.publish_online_features(spark, str(odd), out.path)
    assert_same_rows(published_df, run_sql(STATEMENTS["publish_online_features"], odd))


def test_union_of_quarantined_and_valid_rows_equals_raw_input(spark, odd, out):
    readings.rejected_readings(spark, str(odd), out.path)
    raw_df = Namespace(spark, str(odd)).read("signal_points")
    valid_df = raw_df.join(
        readings.clean_readings(spark, str(odd)), "signal_id", "left_semi"
    )
    assert_same_rows(
        out.read("rejected_readings").select(raw_df.columns).union(valid_df), raw_df
    )


def test_holdout_scoring_reports_metrics_of_stored_predictions(spark, odd, out):
    scoring.score_holdout_cells(spark, str(odd), out.path)
    expected_metrics = JOBS["holdout_metrics"](spark, out.path).first().asDict()
    assert out.journal("score_holdout_cells").read() == pytest.approx(
        {"model_version": 10} | expected_metrics
    )


def test_json_exports_are_sorted_by_key_and_include_null_fields(spark, odd, out):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        view_df, layer_df = (
            export(spark, str(odd), out.path)
            for export in (maps.export_map_view, maps.export_tower_layer)
        )
    cells = read_json_records(out, "map_view")
    towers = read_json_records(out, "tower_layer")
    assert [int(cell["cell_hex"], 16) for cell in cells] == sorted(
        read_table(odd, "stored_features")[0].to_pylist()
    )
    assert [tower["tower_id"] for tower in towers] == sorted(
        read_table(odd, "cell_towers")[0].to_pylist()
    )
    assert all(list(cell) == view_df.columns for cell in cells) and all(
        list(tower) == layer_df.columns for tower in towers
    )

    report = out.journal("export_map_view").read()
    predicted_count = sum(cell["predicted_rsrp"] is not None for cell in cells)
    assert (report["total_cells"], report["predicted_cells"]) == (
        len(cells),
        predicted_count,
    )


def test_each_request_gets_one_response_or_one_rejection(spark, odd, out):
    serving.score_app_requests(spark, str(odd), out.path)
    per_key_sql = f"({STATEMENTS['score_app_requests']})"
    responses_sql = f"SELECT request_id, list(prediction ORDER BY pos) AS predictions FROM {per_key_sql} WHERE status = 200"
    rejections_sql = f"SELECT request_id, status FROM {per_key_sql} WHERE status <> 200"
    responses_df = out.read("app_responses").select("request_id", "predictions")
    assert_same_rows(responses_df, run_sql(f"{responses_sql} GROUP BY request_id", odd))
    assert_same_rows(
        out.read("refused_requests").select("request_id", "status"),
        run_sql(rejections_sql, odd),
    )


def test_valid_calls_get_json_and_invalid_calls_are_quarantined_in_batch_and_stream(
    spark, odd, out
):
    serving.answer_endpoint_calls(spark, str(odd), out.path)
    stream_score_calls(spark, str(odd), out.path)
    responses_df = out.read("endpoint_responses")
    assert all(
        json.loads(row.response) == {"predictions": row.predictions}
        for row in responses_df.collect()
    )
    invalid_df = (
        Namespace(spark, str(odd))
        .read("endpoint_calls")
        .distinct()
        .join(responses_df, "call_id", "left_anti")
    )
    for table in ("invalid_calls", "unreadable_calls"):
        assert_same_rows(out.read(table), invalid_df)


@pytest.mark.parametrize("source", ["small", "odd"])
def test_approx_distinct_cell_counts_are_within_tolerance(spark, request, source):
    source_dir = request.getfixturevalue(source)
    exact_sql = f"""{with_ctes(VALID_READINGS)}, dated AS (SELECT received_at::DATE AS day, cell_id FROM usable)
        SELECT day, count(*), count(DISTINCT cell_id),
            (SELECT count(DISTINCT cell_id) FROM dated AS earlier WHERE earlier.day <= dated.day)
        FROM dated GROUP BY day"""
    estimates = to_sorted_tuples(coverage.approx_distinct_cells(spark, str(source_dir)))
    for approx_row, exact_row in zip(
        estimates, to_sorted_tuples(run_sql(exact_sql, source_dir)), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.02, abs=1)


@pytest.mark.parametrize("source", ["small", "odd"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, source
):
    source_dir = request.getfixturevalue(source)
    groups_sql = f"""{with_ctes(VALID_READINGS)} SELECT network, list(rsrp ORDER BY rsrp)
        FROM (SELECT unnest(['All', {label("network_type_enc", NETWORK_LABELS)}]) AS network, rsrp FROM usable)
        GROUP BY network"""
    estimates = to_sorted_tuples(coverage.approx_rsrp_quantiles(spark, str(source_dir)))
    for row, (network, values) in zip(
        estimates, to_sorted_tuples(run_sql(groups_sql, source_dir)), strict=True
    ):
        assert (*row[:3], row[-1]) == (network, len(values), values[0], values[-1])
        for quantile, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), row[3:-1]):
            min_rank, max_rank = (
                int((quantile + tolerance) * len(values))
                for tolerance in (-0.002, 0.002)
            )
            assert estimate in values[max(min_rank - 1, 0) : max_rank + 1]
