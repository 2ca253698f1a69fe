"""Random tree generation and reference implementations of boosted tree prediction and training."""

import random
from collections.abc import Mapping, Sequence

import numpy as np

from hexcast.model.boosting import BoostingParams
from hexcast.model.trees import BoostedTrees, Node


def random_tree(
    rng: random.Random, thresholds: Mapping[str, Sequence[float]], num_leaves: int
) -> list[Node]:
    """Build a randomly shaped tree whose splits use the given per-feature thresholds."""
    nodes = [Node(leaf_value=rng.uniform(-2, 2))]
    for _ in range(num_leaves - 1):
        leaf_index = rng.choice(
            [index for index, node in enumerate(nodes) if node.feature is None]
        )
        feature = rng.choice(list(thresholds))
        split = feature, float(rng.choice(thresholds[feature])), rng.random() < 0.5
        nodes[leaf_index] = Node(
            *split, *rng.sample([len(nodes), len(nodes) + 1], 2), gain=rng.uniform(0, 9)
        )
        nodes += [Node(leaf_value=rng.uniform(-2, 2)) for _ in range(2)]
    return nodes


def leaf_of(tree: Sequence[Node], row: Mapping[str, float | None]) -> int:
    """Traverse the tree and return the index of the leaf that the row reaches."""
    index = 0
    while (node := tree[index]).feature is not None:
        value = row[node.feature]
        goes_left = node.missing_left if value is None else value <= node.threshold
        index = node.left_child if goes_left else node.right_child
    return index


def reference_predict(model: BoostedTrees, row: Mapping[str, float | None]) -> float:
    """Return the model's prediction for a single row."""
    return model.base_score + sum(
        tree[leaf_of(tree, row)].leaf_value for tree in model.trees
    )


def reference_boosting(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Train with an exhaustive split search and return the fitted values and total gain per feature."""
    predictions = np.full(len(labels), labels.mean())
    gains = np.zeros(features.shape[1])

    def squared_error(rows: np.ndarray) -> float:
        return (labels - predictions)[rows].var() * len(rows)

    def find_best_split(rows: np.ndarray) -> tuple:
        candidates = [(0, 0, [rows])]
        for feature, column in enumerate(features[rows].T):
            for threshold in np.unique(column):
                children = [rows[column <= threshold], rows[column > threshold]]
                if min(map(len, children)) >= params.min_leaf_rows:
                    candidates.append(
                        (
                            squared_error(rows) - sum(map(squared_error, children)),
                            feature,
                            children,
                        )
                    )
        return max(candidates, key=lambda candidate: candidate[0])

    for _ in range(params.rounds):
        leaves = [np.arange(len(labels))]
        while len(leaves) < params.max_leaves:
            ranked_splits = sorted(
                ((find_best_split(rows), rows) for rows in leaves),
                key=lambda item: -item[0][0],
            )
            max_splits = params.max_leaves - len(leaves)
            leaves = [rows for _, rows in ranked_splits[max_splits:]]
            for (gain, feature, children), _ in ranked_splits[:max_splits]:
                gains[feature] += gain
                leaves += children
        for rows in leaves:
            predictions[rows] += (
                params.learning_rate * (labels - predictions)[rows].mean()
            )
    return predictions, gains
