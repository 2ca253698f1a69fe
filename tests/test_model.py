"""Tests for model scoring, training and the model registry."""

import random
import subprocess
import sys
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, stddev

from hexcast.functions.metrics import rmse
from hexcast.model import binning, boosting, passes
from hexcast.model.binning import compute_bin_borders
from hexcast.model.boosting import BoostingParams, train_regressor
from hexcast.model.deployment import Deployment
from hexcast.model.registry import FeatureLookup, ModelRegistry
from hexcast.model.scoring import predict
from hexcast.model.trees import BinnedTree, BoostedTrees, Node
from hexcast.sources import Namespace
from hexcast.sources.schemas import create_local_df
from tests.models import leaf_of, reference_boosting, random_tree, reference_predict
from tests.support import assert_same_rows, collected_bytes, stopped_before_commit

FEATURE_COLUMNS = ("a", "b", "constant", "absent")
PARAMS = BoostingParams(rounds=20, learning_rate=0.3, max_leaves=8, min_leaf_rows=10)


def make_random_model(seed: int, leaf_counts: list[int]) -> BoostedTrees:
    rng = random.Random(seed)
    trees = [
        random_tree(rng, {"a": range(-5, 6), "b": [0.5, 1.5, 2]}, leaf_count)
        for leaf_count in leaf_counts
    ]
    return BoostedTrees(
        ["b", "unused", "a"], -90.0, trees, list(range(1, len(trees) + 1))
    )


@pytest.mark.parametrize(
    "sizes",
    [[], [1], [31, 32, 33, 2, 200]],
    ids=["no trees", "a bare leaf", "all sizes"],
)
def test_predictions_match_reference_tree_traversal(spark, sizes):
    model = make_random_model(1, sizes)
    a_values = [None, -1e300, 1e300, *(i / 2 for i in range(-12, 13))]
    rows = [
        {"a": a, "b": b, "unused": None} for a in a_values for b in (None, 0, 1, 2, 3)
    ]
    scored_df = create_local_df(
        spark, map(dict.values, rows), "a double, b int, unused long"
    ).withColumn("p", predict(model))
    assert_same_rows(
        scored_df, [(*row.values(), reference_predict(model, row)) for row in rows]
    )


@pytest.fixture(scope="module")
def examples() -> list[dict]:
    """Generate rows whose label is quadratic in `a` and has a large offset when `b` is null."""
    rng, rows = random.Random(2), []
    for _ in range(3_000):
        a = rng.uniform(-3, 3)
        b = rng.choice([None, 0, 1, 2])
        label = -90 + 3 * a * a + (-15 if b is None else 2 * b) + rng.gauss(0, 1)
        rows.append({"a": a, "b": b, "constant": 1, "absent": None, "label": label})
    return rows


def create_training_df(spark, rows: list[dict]):
    return create_local_df(
        spark,
        map(dict.values, rows),
        "a double, b int, constant long, absent double, label double",
    )


@pytest.fixture(scope="module")
def trained(spark, examples) -> BoostedTrees:
    return train_regressor(
        create_training_df(spark, examples[:2_000]), FEATURE_COLUMNS, "label", PARAMS
    )


def test_trained_model_generalizes_to_holdout_rows(spark, examples, trained):
    holdout_df = create_training_df(spark, examples[2_000:]).withColumn(
        "prediction", predict(trained)
    )
    holdout_rmse, label_stddev = holdout_df.agg(
        rmse(col("prediction") - col("label")), stddev("label")
    ).first()
    assert holdout_rmse < 0.25 * label_stddev
    assert list(trained.split_counts().items())[2:] == [("absent", 0), ("constant", 0)]


def test_leaf_values_fit_exact_residuals_of_previous_trees(examples, trained):
    rows = examples[:2_000]
    residuals = np.array([row["label"] - trained.base_score for row in rows])
    assert len(trained.trees) == PARAMS.rounds
    for tree in trained.trees:
        row_indices_by_leaf = defaultdict(list)
        for row_index, row in enumerate(rows):
            row_indices_by_leaf[leaf_of(tree, row)].append(row_index)
        assert (
            len(row_indices_by_leaf)
            == sum(node.feature is None for node in tree)
            <= PARAMS.max_leaves
        )
        for leaf, row_indices in row_indices_by_leaf.items():
            assert len(row_indices) >= PARAMS.min_leaf_rows
            assert tree[leaf].leaf_value == pytest.approx(
                PARAMS.learning_rate * residuals[row_indices].mean(), abs=1e-4
            )
            residuals[row_indices] -= tree[leaf].leaf_value


def test_split_gains_account_for_squared_error_reduction(examples, trained):
    rows = examples[:2_000]
    learning_rate = PARAMS.learning_rate
    initial_sse = sum((row["label"] - trained.base_score) ** 2 for row in rows)
    final_sse = sum(
        (row["label"] - reference_predict(trained, row)) ** 2 for row in rows
    )
    total_gain = sum(node.gain or 0 for tree in trained.trees for node in tree)
    assert total_gain * learning_rate * (2 - learning_rate) == pytest.approx(
        initial_sse - final_sse
    )


def test_training_matches_reference_booster_across_residual_checkpoints(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    features = rng.integers(60, size=(1_500, 3)).astype(float)
    labels = (
        np.sin(features[:, 0] / 6) * 9
        + features[:, 1] * features[:, 2] / 300
        + rng.normal(size=len(features))
    )
    params = BoostingParams(
        rounds=12, learning_rate=0.2, max_leaves=11, feature_fraction=1
    )
    monkeypatch.setattr(boosting, "_TREES_PER_WRITE", 5)
    train_df = create_local_df(
        spark,
        np.column_stack([features, labels]),
        "a double, b double, c double, label double",
    )
    model = train_regressor(train_df, "abc", "label", params)

    expected_predictions, expected_gains = reference_boosting(features, labels, params)
    assert [
        reference_predict(model, dict(zip("abc", row))) for row in features
    ] == pytest.approx(expected_predictions, abs=1e-6)
    actual_gains = [
        sum(node.gain for tree in model.trees for node in tree if node.feature == name)
        for name in "abc"
    ]
    assert actual_gains == pytest.approx(expected_gains)


def test_tree_reaches_max_leaves_regardless_of_depth(spark):
    exponential_df = spark.range(12).selectExpr("id AS a", "pow(10, id) AS label")
    (tree,) = train_regressor(
        exponential_df,
        ["a"],
        "label",
        BoostingParams(rounds=1, max_leaves=12, min_leaf_rows=1),
    ).trees
    assert sum(node.feature is None for node in tree) == 12


def test_fit_on_narrow_coordinate_range_is_translation_invariant(spark):
    train_df = spark.range(4_000).selectExpr(
        "id * 0.011d / 4000 AS near_zero", "sin(id / 200) * 12 AS label"
    )
    train_df = train_df.withColumn("far_west", col("near_zero") - 111.877)
    params = BoostingParams(rounds=3, learning_rate=1)
    assert len(compute_bin_borders(train_df, ["far_west"], params.max_bins)[0]) == 254
    errors = [
        train_df.agg(
            rmse(
                predict(train_regressor(train_df, [name], "label", params))
                - col("label")
            )
        ).first()[0]
        for name in ("near_zero", "far_west")
    ]
    assert errors[0] == pytest.approx(errors[1]) and errors[0] < 1


def test_outlier_label_does_not_reduce_precision_of_other_predictions(spark):
    train_df = spark.range(201).selectExpr(
        "id DIV 100 AS a", "CASE WHEN id = 200 THEN 1e12 ELSE id DIV 100 END AS label"
    )
    model = train_regressor(
        train_df,
        ["a"],
        "label",
        BoostingParams(rounds=3, learning_rate=1, min_leaf_rows=1),
    )
    assert [reference_predict(model, {"a": a}) for a in (0, 1)] == pytest.approx(
        [0, 1], abs=1e-3
    )


def test_stump_selects_highest_gain_split(spark, examples):
    def compute_squared_error(labels: list[float]) -> float:
        return np.var(labels) * len(labels) if labels else 0

    def compute_gain(split: Node) -> float:
        child_labels = [
            [
                row["label"]
                for row in examples
                if leaf_of([split, Node(), Node()], row) == child
            ]
            for child in (1, 2)
        ]
        return compute_squared_error(child_labels[0] + child_labels[1]) - sum(
            map(compute_squared_error, child_labels)
        )

    stump = train_regressor(
        create_training_df(spark, examples),
        ["b"],
        "label",
        BoostingParams(rounds=1, max_leaves=2),
    )
    best_gain = max(
        compute_gain(Node("b", threshold, default_left, 1, 2))
        for threshold in (0, 1, 2)
        for default_left in (False, True)
    )
    assert (
        stump.trees[0][0].gain
        == pytest.approx(best_gain)
        == compute_gain(stump.trees[0][0])
    )


def test_model_is_independent_of_row_order_and_task_count(
    spark, examples, trained, monkeypatch
):
    monkeypatch.setattr(boosting, "_MAX_TASK_ROWS", 300)
    monkeypatch.setattr(passes, "_FAN_IN", 3)
    unlabelled_row = examples[0] | {"label": None}
    assert (
        train_regressor(
            create_training_df(spark, [unlabelled_row, *examples[1_999::-1]]),
            FEATURE_COLUMNS,
            "label",
            PARAMS,
        )
        == trained
    )


def test_training_recovers_from_lost_cached_blocks_and_shuffle_files(
    spark, examples, trained, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def create_pass_after_executor_loss(**kwargs) -> passes.Pass:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return passes.Pass(**kwargs)

    monkeypatch.setattr(boosting, "Pass", create_pass_after_executor_loss)
    assert (
        train_regressor(
            create_training_df(spark, examples[:2_000]),
            FEATURE_COLUMNS,
            "label",
            PARAMS,
        )
        == trained
    )


def test_pass_aggregates_smaller_children_and_scores_only_recent_trees(
    spark, monkeypatch
):
    original_run = passes.Pass.run
    non_root_row_counts = []
    rescored_trees = []

    def spy_run(training_pass: passes.Pass, blocks) -> np.ndarray:
        histograms = original_run(training_pass, blocks)
        if (row_count := histograms[:, 0, 0].sum()) < 1_000:
            non_root_row_counts.append(row_count)
        rescored_trees.append(training_pass.recent)
        return histograms

    monkeypatch.setattr(passes.Pass, "run", spy_run)
    skewed_df = spark.range(1_000).selectExpr(
        "id AS a", "if(id < 100, 50, id % 3) AS label"
    )
    train_regressor(skewed_df, ["a"], "label", BoostingParams(rounds=7, max_leaves=3))
    assert len(non_root_row_counts) == 7 and max(non_root_row_counts) <= 500
    assert max(map(len, rescored_trees)) < 5


def test_tasks_send_only_existing_bins_regardless_of_row_count(spark):
    bytes_per_run = []
    for row_count in (400, 12_000):
        train_df = spark.range(row_count).selectExpr(
            "id % 4 AS a", "id % 5 AS b", "id % 20 AS label"
        )
        with collected_bytes() as result_sizes:
            train_regressor(
                train_df,
                "ab",
                "label",
                BoostingParams(rounds=1, max_leaves=2, feature_fraction=1),
            )
        bytes_per_run.append(sum(result_sizes))
    assert 0 < bytes_per_run[0] == bytes_per_run[1] < 1_000


def compute_root_histogram(spark, residuals: list[float]) -> np.ndarray:
    """Run a pass with one row per task, all in the first bin, and return that bin's row count and residual sum."""
    blocks = [
        (np.zeros((1, 1), np.uint8), np.array([residual])) for residual in residuals
    ]
    training_pass = passes.Pass(
        recent=(),
        growing=BinnedTree((), np.zeros(1)),
        wanted=[0],
        allowed=[0],
        bin_counts=[256],
    )
    return training_pass.run(spark.sparkContext.parallelize(blocks, len(blocks)))[
        0, :, 0, 0
    ]


@pytest.mark.parametrize("fan_in", [3, 64], ids=["several levels", "one level"])
def test_pass_collects_one_histogram_regardless_of_task_count(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(passes, "_FAN_IN", fan_in)
    with collected_bytes() as result_sizes:
        for task_count in (3, 24):
            assert compute_root_histogram(spark, [0.5] * task_count).tolist() == [
                task_count,
                task_count / 2,
            ]
    assert result_sizes[0] == result_sizes[1] < 5_000


def test_partial_sum_merge_is_independent_of_arrival_order():
    partial_sums = [
        (task_id, (np.ones(1, np.uint32), np.array([value])))
        for task_id, value in enumerate([1e17, -1e17, 1.0])
    ]
    for permuted_sums in permutations(partial_sums):
        ((first_task_id, (count, total)),) = passes._merge_partial_sums(permuted_sums)
        assert (first_task_id, count.item(), total.item()) == (0, 3, 1.0)
    assert not list(passes._merge_partial_sums([]))


def test_binned_tree_supports_leaf_indices_beyond_uint8():
    chained_splits = [(leaf, 0, leaf + 1, 255) for leaf in range(255)]
    tree = BinnedTree((*chained_splits, (0, 1, 1, 254)), np.zeros(257))
    bins = np.array([[0, 0, 0, 7, 255], [0, 9, 255, 9, 9]], np.uint8)
    assert tree.leaves(bins).tolist() == [0, 256, 0, 7, 255]


def test_pickled_scorer_runs_without_package_installed():
    script = "import pickle, sys; sys.modules['hexcast'] = None; print(pickle.load(sys.stdin.buffer)())"
    scorer = make_random_model(1, [1]).scorer
    pickled_task = cloudpickle.dumps(lambda: scorer.total(np.zeros((3, 1), int)).item())
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        capture_output=True,
        check=True,
    )
    assert float(result.stdout) == make_random_model(1, [1]).trees[0][0].leaf_value


def test_training_fits_constant_to_single_row_and_rejects_empty_input(spark, examples):
    params = BoostingParams(rounds=2, max_leaves=2)
    model = train_regressor(
        create_training_df(spark, examples[:1]), FEATURE_COLUMNS, "label", params
    )
    assert reference_predict(model, examples[1]) == pytest.approx(examples[0]["label"])
    with pytest.raises(ValueError, match="no row"):
        train_regressor(create_training_df(spark, []), FEATURE_COLUMNS, "label", params)


@pytest.mark.parametrize(
    "bad",
    [{"max_bins": 256}, {"rounds": 0}, {"max_leaves": 1}, {"feature_fraction": 1.1}],
)
def test_rejects_invalid_boosting_params(bad):
    with pytest.raises(ValueError):
        BoostingParams(**bad)


def test_bins_are_equal_frequency_and_isolate_frequent_values(spark):
    values_df = spark.range(-500, 500).selectExpr(
        "id * 1d AS even", "if(abs(id) < 250, 0d, id) AS lumpy"
    )
    uniform_borders, skewed_borders = compute_bin_borders(
        values_df, ["even", "lumpy"], max_bins=4
    )
    assert uniform_borders.tolist() == [-251, -1, 249, 499]
    assert {-250, 0} <= set(skewed_borders)


def test_bin_borders_are_exact_without_ranking_all_values(spark, monkeypatch):
    original_rank_values = binning.rank_values
    ranked_counts = []

    def spy_rank_values(values, *args, **kwargs):
        ranked_counts.append(values.count())
        return original_rank_values(values, *args, **kwargs)

    def compute_reference_borders(column: np.ndarray) -> list[float]:
        values, counts = np.unique(column[~np.isnan(column)], return_counts=True)
        bins = np.floor((counts.cumsum() - counts / 2) / counts.sum() * 16)
        return [values[bins == bin_index].max() for bin_index in np.unique(bins)] or [
            0.0
        ]

    monkeypatch.setattr(binning, "rank_values", spy_rank_values)
    df = spark.range(60_000).selectExpr(
        "sin(id) AS smooth",
        "if(id % 3 = 0, 0.5d, round(cos(id), 3)) AS lumpy",
        "CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN double('inf') ELSE -id END AS odd",
        "if(id % 20000 = 1, id * 1d, NULL) AS rare",
        "double(NULL) AS absent",
    )
    borders = compute_bin_borders(df, df.columns, max_bins=16)
    assert [column_borders.tolist() for column_borders in borders] == [
        compute_reference_borders(column.to_numpy()) for column in df.toArrow().columns
    ]
    assert ranked_counts[0] < 10_000


def test_registered_model_round_trips_and_is_served_only_after_promotion_and_deployment(
    spark, odd, tmp_path
):
    out = Namespace(spark, str(tmp_path))
    registry = ModelRegistry(out, starts_from=Namespace(spark, str(odd)))
    model = make_random_model(3, [5, 40])
    deployment = Deployment(out, registry)
    lookup = FeatureLookup("other_features", "other_key")
    registry.promote_highest()
    deployment.serve_champion()

    with stopped_before_commit("model_versions"):
        registry.register(
            "cell_rsrp", make_random_model(4, [3, 3, 3]), FeatureLookup(), {}
        )
    assert registry.register("cell_rsrp", model, lookup, {"val_rmse": 99.0}) == 11
    assert registry.champion().version == 10

    registry.promote_highest()
    champion = registry.champion()
    assert (champion.version, champion.trees, champion.lookup) == (11, model, lookup)
    assert len(deployment.served_model().trees.trees) == 6
    for _ in range(2):
        deployment.serve_champion()
    assert (deployment.served_version(), out.journal("served_model").last_number()) == (
        11,
        2,
    )
