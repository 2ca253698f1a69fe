"""Histogram-based regression tree building. Uses only the histograms from training passes, never individual rows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hexcast.model.trees import BinnedTree, Node

_SIGNIFICANT_BITS = 30


def reduce_precision(values: np.ndarray | float) -> np.ndarray:
    """Round off the low-order bits, which vary with floating-point summation order."""
    mantissa, exponent = np.frexp(values)
    return np.ldexp(
        np.rint(np.ldexp(mantissa, _SIGNIFICANT_BITS)), exponent - _SIGNIFICANT_BITS
    )


class _SplitCandidate(NamedTuple):
    """The best split of a leaf. `goes_right` is the (feature index, first bin, last bin) routed to the right child."""

    node: Node
    goes_right: tuple[int, int, int]
    left_mean: float
    right_mean: float
    left_is_smaller: bool


class TreeBuilder:
    """Builds a tree from a single leaf, splitting only on the `allowed` feature indices at their bin `borders`.

    Each pass adds one level, with no depth limit, until `max_leaves` is reached or no split has positive gain. `wanted`
    lists the leaves that need histograms next (the smaller child of each new split) and is empty once the tree is done.
    """

    def __init__(
        self,
        features: Sequence[str],
        borders: Sequence[np.ndarray],
        allowed: Sequence[int],
        max_leaves: int,
        min_leaf_rows: int,
    ):
        self.features, self._borders = features, borders
        self._max_leaves = max_leaves
        self._min_leaf_rows = min_leaf_rows
        self.allowed = list(allowed)
        # Each feature has one bin per border, plus an overflow bin and a bin for missing values.
        self.bin_counts = [len(borders[feature]) + 2 for feature in allowed]
        self.wanted = [0]
        self._nodes = [Node()]
        self._leaves = [0]
        self._means = [0.0]
        self._splits: list[tuple[int, int, int, int]] = []
        self._before_split: dict[int, np.ndarray] = {}

    def nodes(self, learning_rate: float) -> list[Node]:
        """Return the tree's nodes. Each leaf value is its mean residual scaled by `learning_rate`."""
        nodes = list(self._nodes)
        for node_idx, value in zip(
            self._leaves, self.binned(learning_rate).values, strict=True
        ):
            nodes[node_idx] = Node(leaf_value=float(value))
        return nodes

    def binned(self, learning_rate: float) -> BinnedTree:
        """Return the tree for scoring binned rows, using the same leaf indices as `wanted`."""
        return BinnedTree(
            tuple(self._splits), learning_rate * reduce_precision(np.array(self._means))
        )

    def grow(self, histograms: np.ndarray) -> None:
        """Given the histograms of the `wanted` leaves, split them and their siblings in descending order of gain."""
        leaf_hists = self._with_siblings(histograms)
        candidates = zip(
            self._best_splits(np.stack(list(leaf_hists.values()))), leaf_hists
        )
        ranked_candidates = sorted(
            candidates, key=lambda candidate: -candidate[0].node.gain
        )

        self.wanted, self._before_split = [], {}
        for split, leaf in ranked_candidates[: self._max_leaves - len(self._leaves)]:
            if split.node.gain > 0:
                left = len(self._nodes)
                right = len(self._nodes) + 1
                self._nodes[self._leaves[leaf]] = split.node._replace(
                    left_child=left, right_child=right
                )
                self._nodes += [Node(), Node()]
                self._splits.append((leaf, *split.goes_right))
                self.wanted.append(leaf if split.left_is_smaller else len(self._leaves))
                self._leaves[leaf], self._means[leaf], self._before_split[leaf] = (
                    left,
                    split.left_mean,
                    leaf_hists[leaf],
                )
                self._leaves.append(right)
                self._means.append(split.right_mean)
        if len(self._leaves) == self._max_leaves:
            self.wanted = []

    def _with_siblings(self, histograms: np.ndarray) -> dict[int, np.ndarray]:
        """Return all leaf histograms of the latest level, left children first. Siblings are derived by subtraction."""
        if not self._before_split:
            return {0: histograms[0]}
        left_hists, right_hists = {}, {}
        splits = zip(self._before_split.items(), self.wanted, histograms)
        for right, ((left, parent), leaf, child) in enumerate(
            splits, len(self._leaves) - len(self.wanted)
        ):
            left_hists[left], right_hists[right] = (
                (child, parent - child) if leaf == left else (parent - child, child)
            )
        return left_hists | right_hists

    def _best_splits(self, histograms: np.ndarray) -> list[_SplitCandidate]:
        """Find the split that most reduces squared error for each leaf, along with each child's mean residual."""
        border_counts = np.array(self.bin_counts) - 2
        missing = histograms[:, :, np.arange(len(self.allowed)), border_counts + 1]
        is_border = np.arange(histograms.shape[-1]) < border_counts[:, None]
        missing_left, allowed_idx, border_idx = np.nonzero(
            [is_border, is_border & missing[:, 0].any(axis=0)[:, None]]
        )

        left = (
            histograms.cumsum(axis=3)[:, :, allowed_idx, border_idx]
            + missing[:, :, allowed_idx] * missing_left
        )
        right = histograms[:, :, 0].sum(axis=2, keepdims=True) - left
        left_mean, right_mean = (
            side[:, 1] / np.maximum(side[:, 0], 1) for side in (left, right)
        )
        gains = (
            (left_mean - right_mean) ** 2
            * left[:, 0]
            * right[:, 0]
            / (left[:, 0] + right[:, 0])
        )
        gains = reduce_precision(
            np.where(
                np.minimum(left[:, 0], right[:, 0]) >= self._min_leaf_rows, gains, 0
            )
        )

        splits = []
        for leaf, best in enumerate(gains.argmax(axis=1)):
            feature = self.allowed[allowed_idx[best]]
            has_missing = missing[leaf, 0, allowed_idx[best]] > 0
            # If the leaf had no missing values in training, route them to the larger child at prediction time.
            default_left = (
                missing_left[best]
                if has_missing
                else left[leaf, 0, best] >= right[leaf, 0, best]
            )
            rule = (
                self.features[feature],
                float(self._borders[feature][border_idx[best]]),
                bool(default_left),
            )
            last_bin = len(self._borders[feature]) + (0 if default_left else 1)
            node = Node(*rule, gain=float(gains[leaf, best]))
            goes_right = (feature, int(border_idx[best]) + 1, last_bin)
            means = left_mean[leaf, best], right_mean[leaf, best]
            splits.append(
                _SplitCandidate(
                    node, goes_right, *means, left[leaf, 0, best] < right[leaf, 0, best]
                )
            )
        return splits
