"""Tests for the training jobs, covering accuracy on held-out cells and persisted outputs."""

import numpy as np
import pyarrow.compute as pc
import pytest

from hexcast.domain import FEATURES
from hexcast.model import boosting
from hexcast.model.boosting import BoostingParams
from hexcast.model.registry import ModelRegistry
from hexcast.model.trees import Node
from hexcast.plans import evaluation, features_sql, training
from hexcast.plans.inputs_sql import (
    READINGS_WITH_TOWERS,
    cell_features,
    distinct_readings,
    scored,
    with_ctes,
)
from hexcast.plans.workflow import run_features_train_score, run_refresh_train_export
from hexcast.sources import Namespace
from tests.support import (
    DEFAULT_RECEIVED_AT,
    to_sorted_tuples,
    assert_same_rows,
    collected_bytes,
    copy_tables,
    read_table,
    run_sql,
    stopped_before_commit,
    write_table,
)

FAST_TRAINING_PARAMS = BoostingParams(rounds=6, learning_rate=0.5, max_leaves=4)


def root_mean_square(values) -> float:
    return np.sqrt(np.mean(np.square(values)))


def test_training_validates_registers_and_reports(spark, small, tmp_path):
    cells = training.train_rsrp_model(spark, str(small), str(tmp_path)).toArrow()
    expected_sql = """SELECT cell_id, avg_rsrp FROM stored_observations SEMI JOIN stored_features USING (cell_id)
        WHERE split = 'train' AND avg_rsrp IS NOT NULL"""
    assert_same_rows(
        cells.select(["cell_id", "avg_rsrp"]), run_sql(expected_sql, small)
    )

    cells = cells.to_pandas()
    validation = cells[cells.cell_role == "validation"]
    val_rmse = root_mean_square(validation.prediction - validation.avg_rsrp)
    assert len(validation) / len(cells) == pytest.approx(0.2, abs=0.03)
    assert val_rmse < 0.5 * validation.avg_rsrp.std()

    out = Namespace(spark, str(tmp_path))
    entry = ModelRegistry(out).champion_entry()
    report = out.journal("train_rsrp_model").read()
    assert set(cells.model_version) == {int(entry.model_version)} == {11}
    assert entry.val_rmse == report["val_rmse"] == pytest.approx(val_rmse)
    assert (
        out.read("model_versions").count()
        == read_table(small, "model_versions").num_rows + 1
    )
    assert (
        out.read("model_trees").count()
        == read_table(small, "model_trees").num_rows + 200
    )
    assert (report["fit_cells"], report["validation_cells"]) == (
        len(cells) - len(validation),
        len(validation),
    )
    assert report["target"]["p50"] == pytest.approx(cells.avg_rsrp.median())
    assert list(report["split_counts"].values()) == sorted(
        report["split_counts"].values(), reverse=True
    )


@pytest.mark.parametrize(
    "job", ["train_rsrp_model", "trained_feature_importance", "validation_curve"]
)
def test_low_cardinality_features_produce_small_histograms(spark, tmp_path, job):
    write_table(
        tmp_path,
        "stored_features",
        [(cell, *[cell % 5] * len(FEATURES)) for cell in range(300)],
    )
    write_table(
        tmp_path,
        "stored_observations",
        [(cell, cell % 5 - 90, "train") for cell in range(300)],
    )
    with collected_bytes() as sizes:
        getattr(training, job)(
            spark, str(tmp_path), params=BoostingParams(rounds=2, max_leaves=2)
        )
    assert len(sizes) == 2 and max(sizes) < 2_000


def assert_collect_size_bounded(spark, source_dir, job) -> None:
    """Assert that a run with 12+ tasks returns the same rows as a single-task run and collects under twice the bytes."""
    write_table(
        source_dir,
        "stored_features",
        [(cell, *[cell % 100] * len(FEATURES)) for cell in range(300)],
    )
    write_table(
        source_dir,
        "stored_observations",
        [(cell, cell % 100 - 140, "train") for cell in range(300)],
    )
    results, bytes_per_run = [], []
    for rows_per_task in (300, 20):
        with pytest.MonkeyPatch.context() as patch, collected_bytes() as sizes:
            patch.setattr(boosting, "_MAX_TASK_ROWS", rows_per_task)
            results.append(
                job(
                    spark,
                    str(source_dir),
                    params=BoostingParams(rounds=2, max_leaves=3),
                ).toArrow()
            )
        bytes_per_run.append(sum(sizes))
    assert_same_rows(*results)
    assert 0 < bytes_per_run[1] < 2 * bytes_per_run[0]


def test_training_collect_size_does_not_scale_with_task_count(spark, tmp_path):
    assert_collect_size_bounded(spark, tmp_path, training.train_rsrp_model)


def test_feature_importance_collect_size_does_not_scale_with_task_count(
    spark, tmp_path
):
    assert_collect_size_bounded(spark, tmp_path, training.trained_feature_importance)


def test_validation_curve_collect_size_does_not_scale_with_task_count(spark, tmp_path):
    assert_collect_size_bounded(spark, tmp_path, training.validation_curve)


def test_held_out_targets_do_not_leak_into_model(spark, tiny, tmp_path):
    baseline = (
        training.train_rsrp_model(spark, str(tiny), params=FAST_TRAINING_PARAMS)
        .drop("avg_rsrp")
        .toArrow()
    )
    observations = read_table(tiny, "stored_observations")
    is_fit_cell = pc.is_in(
        observations["cell_id"],
        baseline.filter(pc.field("cell_role") == "fit")["cell_id"],
    )
    corrupted_targets = pc.if_else(
        is_fit_cell,
        observations["avg_rsrp"],
        pc.multiply(observations["avg_rsrp"], -50),
    )
    source = copy_tables(
        tiny,
        tmp_path,
        stored_observations=observations.set_column(1, "avg_rsrp", corrupted_targets),
    )
    assert to_sorted_tuples(
        training.train_rsrp_model(spark, str(source), params=FAST_TRAINING_PARAMS).drop(
            "avg_rsrp"
        )
    ) == to_sorted_tuples(baseline)


def test_validation_curve_and_feature_importance_match_registered_model(
    spark, odd, tmp_path
):
    training.train_rsrp_model(spark, str(odd), str(tmp_path), FAST_TRAINING_PARAMS)
    report = Namespace(spark, str(tmp_path)).journal("train_rsrp_model").read()

    rounds, fit_rmse, val_rmse = zip(
        *to_sorted_tuples(
            training.validation_curve(spark, str(odd), FAST_TRAINING_PARAMS)
        )
    )
    assert rounds == (1, 2, 3, 4, 5, 6)
    assert list(fit_rmse) == sorted(fit_rmse, reverse=True)
    assert val_rmse[-1] == pytest.approx(report["val_rmse"])

    ranking = (
        training.trained_feature_importance(spark, str(odd), FAST_TRAINING_PARAMS)
        .orderBy("importance_rank")
        .collect()
    )
    assert [row[:2] for row in ranking] == list(report["split_counts"].items())
    assert [row.importance_rank for row in ranking] == list(range(1, len(FEATURES) + 1))
    assert sum(row.gain_share for row in ranking) == pytest.approx(1)


def test_reading_model_generalizes_to_unseen_cells(spark, small, tmp_path):
    readings = training.train_reading_model(spark, str(small), str(tmp_path)).toArrow()
    columns = ["signal_id", "cell_id", "rsrp"]
    assert_same_rows(
        readings.select(columns),
        run_sql(features_sql.BUILD_READING_FEATURES, small).select(columns),
    )

    readings = readings.to_pandas()
    holdout = readings[readings.split == "holdout"]
    squared_errors = (holdout.prediction - holdout.rsrp) ** 2
    assert (readings.groupby("cell_id").split.nunique() == 1).all()
    assert (readings.prediction.notna() == (readings.split == "holdout")).all()
    assert (
        np.sqrt(squared_errors.groupby(holdout.cell_id).mean().mean())
        < 0.7 * readings.rsrp.std()
    )

    out = Namespace(spark, str(tmp_path))
    assert out.journal("train_reading_model").read()["holdout_rmse"] == pytest.approx(
        np.sqrt(squared_errors.mean())
    )
    assert len(ModelRegistry(out).champion("reading_rsrp").trees.features) == 10


def test_end_to_end_workflow_predicts_holdout_cells(spark, small):
    cells = run_features_train_score(spark, str(small)).toArrow()
    columns = ["cell_id", "measurement_count", "avg_rsrp", "split"]
    assert_same_rows(
        cells.select(columns),
        run_sql(features_sql.BUILD_CELL_FEATURES, small).select(columns),
    )

    cells = cells.to_pandas()
    holdout = cells[cells.split == "holdout"]
    assert (cells.prediction.notna() == (cells.split == "holdout")).all()
    assert (
        root_mean_square(holdout.prediction - holdout.avg_rsrp)
        < 0.5 * holdout.avg_rsrp.std()
    )


def test_workflow_resumed_at_every_stage_matches_uninterrupted_run(
    spark, odd, tmp_path
):
    out = Namespace(spark, str(tmp_path))

    def run_workflow():
        return run_features_train_score(
            spark, str(odd), out.path, params=FAST_TRAINING_PARAMS
        )

    for table in (
        "stored_observations",
        "model_versions",
        "model_aliases",
        "stored_predictions",
    ):
        with stopped_before_commit(table):
            run_workflow()
        assert not out.has("stored_predictions")
    resumed = run_workflow().toArrow()
    assert out.read("model_versions").count() == 1
    assert out.read("model_trees").count() == FAST_TRAINING_PARAMS.rounds
    assert out.table("stored_observations").version().number == 1

    assert_same_rows(run_workflow(), resumed)
    assert ModelRegistry(out).champion().version == 2


def test_training_reading_model_then_cell_model_extends_source_registry(
    spark, tiny, tmp_path
):
    training.train_reading_model(spark, str(tiny), str(tmp_path), FAST_TRAINING_PARAMS)
    assert (
        training.train_rsrp_model(spark, str(tiny), str(tmp_path), FAST_TRAINING_PARAMS)
        .first()
        .model_version
        == 11
    )
    assert Namespace(spark, str(tmp_path)).read("model_versions").count() == 11


def test_compare_model_versions_handles_large_registry(spark, odd, tmp_path):
    versions = [
        (
            n,
            "cell_rsrp",
            str(n),
            DEFAULT_RECEIVED_AT,
            ["latitude"],
            -100.0 + n,
            None,
            None,
            None,
        )
        for n in range(1, 102)
    ]
    trees = [
        (200 * n + tree_index, n, tree_index + 1, [Node(leaf_value=0.05)])
        for n in range(1, 102)
        for tree_index in range(200)
    ]
    holdout = [
        (read_table(odd, "stored_features")["cell_id"][0].as_py(), -90.0, "holdout")
    ]
    source = copy_tables(
        odd,
        tmp_path,
        model_versions=versions,
        model_trees=trees,
        stored_observations=holdout,
    )
    comparison_df = evaluation.compare_model_versions(spark, str(source)).select(
        "model_id", "mae"
    )
    assert_same_rows(comparison_df, [(n, float(n)) for n in range(1, 102)])


def test_empty_training_set_registers_no_model(spark, odd, tmp_path):
    source = str(copy_tables(odd, tmp_path, stored_observations=[], signal_points=[]))
    output = str(tmp_path / "output")
    assert training.train_rsrp_model(spark, source, output).isEmpty()
    assert training.train_reading_model(spark, source, output).isEmpty()
    assert training.validation_curve(spark, source).isEmpty()
    assert run_features_train_score(spark, source, output).isEmpty()
    assert not Namespace(spark, output).has("model_versions")
    zero_importances = [
        (name, 0, 0.0, rank) for rank, name in enumerate(sorted(FEATURES), 1)
    ]
    assert (
        to_sorted_tuples(training.trained_feature_importance(spark, source))
        == zero_importances
    )


def test_refresh_workflow_updates_catalog_tables_without_stale_map_predictions(
    spark, odd
):
    with stopped_before_commit("cell_totals", after=1):
        run_refresh_train_export(
            spark, str(odd), "catalog:recurring", params=FAST_TRAINING_PARAMS
        )
    assert not spark.catalog.tableExists("recurring.map_view")
    cells_df = run_refresh_train_export(
        spark, str(odd), "catalog:recurring", params=FAST_TRAINING_PARAMS
    )

    initial_build_ctes = distinct_readings(
        "early", "received_at < TIMESTAMP '2025-03-27'"
    ), cell_features("early", "built")
    expected_sql = f"""{with_ctes(*READINGS_WITH_TOWERS, cell_features(), *initial_build_ctes, scored("built"))}
        SELECT cell_id, measurement_count, avg_rsrp, prediction AS old_prediction, 11 AS model_version
        FROM cells LEFT JOIN scored USING (cell_id)"""
    assert_same_rows(cells_df.drop("split", "prediction"), run_sql(expected_sql, odd))
    holdout_df = cells_df.filter("split = 'holdout'").select("cell_id", "prediction")
    assert_same_rows(
        spark.table("recurring.stored_predictions").select(holdout_df.columns).dropna(),
        holdout_df,
    )
    map_splits_df = spark.sql(
        "SELECT DISTINCT split, predicted_rsrp IS NULL FROM recurring.map_view"
    )
    assert to_sorted_tuples(map_splits_df) == [("holdout", False), ("train", True)]
