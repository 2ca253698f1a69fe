"""A boosted-tree model, and its evaluation on one batch of rows inside a task.

Trees are not walked row by row. Each leaf is a bit, and each bin of a feature has a mask of the leaves that a row
in this bin can still reach. ANDing one mask per feature leaves a single bit per tree, for all trees at once (after
Lucchese et al., "QuickScorer", SIGIR 2015). A tree takes one 32-bit word, or more if it has more leaves.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

_WORD_BITS = 32
_FULL_WORD_MASK = (1 << _WORD_BITS) - 1

# Rows are scored this many at a time, so that their masks stay in the processor's cache.
_ROWS_PER_CHUNK = 512

# A split's test, and the leaves in one word that lie to its left and to its right.
_SPLIT_DTYPE = np.dtype(
    [
        ("feature", "i2"),
        ("threshold", "f8"),
        ("missing_left", "?"),
        ("word", "i4"),
        ("left", "u4"),
        ("right", "u4"),
    ]
)


class Node(NamedTuple):
    """A leaf, or a split that sends a row left if its feature is at most `threshold`.

    A tree is a list of nodes with the root first; children are places in that list.
    """

    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    left_child: int | None = None
    right_child: int | None = None
    gain: float | None = None
    leaf_value: float | None = None


class FlatTree(NamedTuple):
    """A tree in words of 32 leaves: the bits in use, their values, and the bits on either side of each split."""

    words: list[int]
    values: np.ndarray
    splits: np.ndarray


def flatten(nodes: Sequence[Node], features: Sequence[str]) -> FlatTree:
    """Prepare a tree for a `Scorer` whose input has `features` in this order."""
    inner, leaves, waiting = [], [], [0]
    while waiting:
        node = nodes[place := waiting.pop()]
        if node.feature is None:
            leaves.append(place)
        else:
            inner.append(place)
            waiting += [node.left_child, node.right_child]

    # The extra column is the value of a word in which no bit is left.
    values = np.zeros((math.ceil(len(leaves) / _WORD_BITS), _WORD_BITS + 1))
    values[np.divmod(np.arange(len(leaves)), _WORD_BITS)] = [
        nodes[place].leaf_value for place in leaves
    ]

    def in_words(bits: int) -> list[int]:
        return [
            (bits >> shift) & _FULL_WORD_MASK
            for shift in range(0, len(leaves), _WORD_BITS)
        ]

    leaves_below = {place: 1 << bit for bit, place in enumerate(leaves)}
    splits = []
    for place in reversed(inner):
        node = nodes[place]
        left = leaves_below[node.left_child]
        right = leaves_below[node.right_child]
        leaves_below[place] = left | right
        test = features.index(node.feature), node.threshold, node.missing_left
        sides = enumerate(zip(in_words(left), in_words(right)))
        splits += [(*test, word, *bits) for word, bits in sides if any(bits)]
    return FlatTree(in_words(leaves_below[0]), values, np.array(splits, _SPLIT_DTYPE))


def to_bins(columns: Sequence[np.ndarray], borders: Sequence[np.ndarray]) -> np.ndarray:
    """For each feature and row, how many of the feature's borders lie below the value. NaN gets a last bin."""
    pairs = zip(columns, borders, strict=True)
    return np.stack(
        [
            np.where(np.isnan(column), len(own) + 1, np.searchsorted(own, column))
            for column, own in pairs
        ]
    )


class BinnedTree(NamedTuple):
    """A tree as training uses it. For one tree, comparing whole columns of bytes is much cheaper than using masks.

    All rows start in leaf 0. The n-th of the `splits` names a leaf, a feature and a first and last bin, and moves the
    rows of that leaf which lie in those bins to leaf n.
    """

    splits: tuple[tuple[int, int, int, int], ...]
    values: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row, from one-byte bins as features x rows."""
        leaves = np.zeros(bins.shape[1], np.min_scalar_type(len(self.splits)))
        for new_leaf, (leaf, feature, first, last) in enumerate(self.splits, 1):
            # Bins below the first wrap around, so one comparison tests both ends.
            moves = bins[feature] - np.uint8(first) <= last - first
            moves &= leaves == leaf
            leaves += moves.view(np.uint8) * leaves.dtype.type(new_leaf - leaf)
        return leaves


class Scorer:
    """Finds leaf values for rows that were binned by `borders`, which must hold every threshold of the trees."""

    def __init__(self, trees: Sequence[FlatTree], borders: Sequence[np.ndarray]):
        self.borders = borders
        self._words = np.array(
            [word for tree in trees for word in tree.words], np.uint32
        )
        self._first_words = np.cumsum([0, *(len(tree.words) for tree in trees)])[:-1]
        self._values = np.concatenate(
            [np.empty((0, _WORD_BITS + 1)), *(tree.values for tree in trees)]
        )
        self._splits = _concat_splits(trees)
        self._splits["word"] += np.repeat(
            self._first_words, [len(tree.splits) for tree in trees]
        )

    def leaf_values(self, bins: np.ndarray) -> np.ndarray:
        """The value reached in each tree, as rows x trees."""
        return np.concatenate(list(self._leaf_value_chunks(bins)))

    def total(self, bins: np.ndarray) -> np.ndarray:
        """The sum of each row's leaf values."""
        return np.concatenate(
            [values.sum(axis=1) for values in self._leaf_value_chunks(bins)]
        )

    @cached_property
    def _masks(self) -> list[np.ndarray]:
        """Per feature, the reachable leaves as bins x words. They are large, so each task builds its own."""
        masks = []
        for feature, borders in enumerate(self.borders):
            splits = self._splits[self._splits["feature"] == feature]
            last_left_bin = np.searchsorted(borders, splits["threshold"])
            word = splits["word"]
            # A split rules out its right leaves in all bins up to its threshold, and its left ones in all above.
            gone_left, gone_right = np.tile(self._words, (2, len(borders) + 2, 1))
            np.bitwise_and.at(gone_left, (last_left_bin, word), ~splits["right"])
            np.bitwise_and.at(gone_right, (last_left_bin + 1, word), ~splits["left"])
            mask = np.bitwise_and.accumulate(gone_left[::-1])[
                ::-1
            ] & np.bitwise_and.accumulate(gone_right)
            mask[-1] = self._words
            np.bitwise_and.at(
                mask[-1],
                word,
                ~np.where(splits["missing_left"], splits["right"], splits["left"]),
            )
            masks.append(mask)
        return masks

    def _leaf_value_chunks(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        word_starts = np.arange(len(self._words)) * (_WORD_BITS + 1)
        one_word_each = len(self._words) == len(self._first_words)
        for start in range(0, max(bins.shape[1], 1), _ROWS_PER_CHUNK):
            chunk = bins[:, start : start + _ROWS_PER_CHUNK]
            reached = self._masks[0].take(chunk[0], axis=0)
            for mask, feature_bins in zip(self._masks[1:], chunk[1:]):
                reached &= mask.take(feature_bins, axis=0)
            place_of_bit = np.bitwise_count(reached - np.uint32(1))
            values = self._values.take(place_of_bit + word_starts)
            yield (
                values
                if one_word_each
                else np.add.reduceat(values, self._first_words, axis=1)
            )


@dataclass(frozen=True)
class BoostedTrees:
    """A model that predicts `base_score` plus one leaf value of each tree. `rounds` numbers the trees."""

    features: Sequence[str]
    base_score: float
    trees: Sequence[Sequence[Node]]
    rounds: Sequence[int]

    def split_counts(self) -> dict[str, int]:
        """How often the trees split on each feature, with the most used first."""
        counts = Counter(node.feature for tree in self.trees for node in tree)
        return {
            name: counts[name]
            for name in sorted(self.features, key=lambda name: (-counts[name], name))
        }

    @cached_property
    def scorer(self) -> Scorer:
        """The compact form of the model that is sent to tasks."""
        flat = [flatten(tree, self.features) for tree in self.trees]
        splits = _concat_splits(flat)
        places = range(len(self.features))
        return Scorer(
            flat,
            [
                np.unique(splits["threshold"][splits["feature"] == place])
                for place in places
            ],
        )


def _concat_splits(trees: Sequence[FlatTree]) -> np.ndarray:
    return np.frombuffer(
        bytearray().join(tree.splits.tobytes() for tree in trees), _SPLIT_DTYPE
    )
