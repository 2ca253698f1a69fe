"""K-d tree search, run within a single task, for a batch of points against a bounded set of sites.

Positions are converted to unit vectors, so the poles and the antimeridian need no special handling. Euclidean
(chord) distances are only used to prune the search; the haversine distance determines the results.

Traversal is vectorized over the whole batch, using parallel arrays of `point` and `node` indices.
"""

from collections.abc import Callable, Iterator

import numpy as np

from hexcast.functions.geodesy import EARTH_RADIUS_M, TOLERANCE, unit_chord_length

_LEAF_SITES = 4

# Chunks with more (point, node) pairs than this are split in half to bound memory usage.
_MAX_PAIRS = 1 << 17

Prune = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray | None]


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert coordinates in degrees to a 3 x n array of unit vectors."""
    lat_rad = np.radians(lat)
    lon_rad = np.radians(lon)
    cos_lat = np.cos(lat_rad)
    return np.stack(
        [cos_lat * np.cos(lon_rad), cos_lat * np.sin(lon_rad), np.sin(lat_rad)]
    )


def _vector_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("i...,i...->...", vectors, vectors))


class KdTree:
    """K-d tree over `vectors` with `depth` levels of median splits. The root is 1; node n has children 2n and 2n + 1.

    Leaf i holds the vectors `order[bounds[i] : bounds[i + 1]]`.
    """

    def __init__(self, vectors: np.ndarray, depth: int):
        self.depth, self.leaves = depth, 1 << depth
        self._axis, self._cut = np.zeros(self.leaves, np.intp), np.zeros(self.leaves)
        self.order = np.arange(vectors.shape[1])
        self.bounds = np.arange(self.leaves + 1) * vectors.shape[1] // self.leaves
        for level in range(depth):
            nodes = np.arange(1 << level, 2 << level)
            stride = self.leaves >> level
            low, high = self._boxes(vectors, self.bounds[:-1:stride])
            self._axis[nodes] = (high - low).argmax(axis=0)
            vector_nodes = np.repeat(nodes, np.diff(self.bounds[::stride]))
            self.order = self.order[
                np.lexsort(
                    (vectors[self._axis[vector_nodes], self.order], vector_nodes)
                )
            ]
            median_idx = self.bounds[stride // 2 :: stride]
            self._cut[nodes] = vectors[
                self._axis[nodes], self.order[[median_idx - 1, median_idx]]
            ].mean(axis=0)
        self.set_leaf_boxes(*self._boxes(vectors, self.bounds[:-1]))

    def set_leaf_boxes(self, low: np.ndarray, high: np.ndarray) -> None:
        """Set the leaf bounding boxes from their min and max corners, given as two 3 x leaves arrays."""
        self._low, self._high = self.per_node(low, np.minimum), self.per_node(
            high, np.maximum
        )

    def per_node(self, leaf_values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate leaf values up the tree, applying `combine` to each node's two children."""
        values = np.tile(leaf_values, 2)
        for level in reversed(range(self.depth)):
            nodes = np.arange(1 << level, 2 << level)
            values[..., nodes] = combine(
                values[..., 2 * nodes], values[..., 2 * nodes + 1]
            )
        return values

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        point = np.arange(points.shape[1])
        node = np.ones_like(point)
        for _ in range(self.depth):
            node = 2 * node + (self._beyond_cut(points, point, node) > 0)
        return node - self.leaves

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray, prune: Prune | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded chunks of (point, leaf) pairs where the leaf's bounding box is within the point's radius.

        The `prune` callback receives (point, node) pairs and the distance to each box's farthest corner. It may
        shrink `radii` in place, or return a mask of the pairs it has already handled, which are then skipped.
        """
        num_points = points.shape[1]
        stack = [(np.arange(num_points), np.ones(num_points, np.intp), 0)]
        while stack:
            point, node, level = stack.pop()
            # Bounding box checks cost more than split plane checks, so defer them until the search fans out.
            if level == self.depth or len(point) > 3 * num_points:
                point, node = self._in_reach(points, radii, point, node, prune)
            if len(point) > _MAX_PAIRS:
                stack += [(point[half::2], node[half::2], level) for half in (0, 1)]
            elif level == self.depth:
                yield point, node - self.leaves
            else:
                offset = self._beyond_cut(points, point, node)
                near = 2 * node + (offset > 0)
                crossing = np.flatnonzero(np.abs(offset) <= radii.take(point))
                stack.append(
                    (
                        np.append(point, point[crossing]),
                        np.append(near, near[crossing] ^ 1),
                        level + 1,
                    )
                )

    def _boxes(
        self, vectors: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ordered = vectors[:, self.order]
        return np.minimum.reduceat(ordered, starts, axis=1), np.maximum.reduceat(
            ordered, starts, axis=1
        )

    def _beyond_cut(
        self, points: np.ndarray, point: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        return points.take(
            self._axis.take(node) * points.shape[1] + point
        ) - self._cut.take(node)

    def _in_reach(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        point: np.ndarray,
        node: np.ndarray,
        prune: Prune | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        coords = points.take(point, axis=1)
        low_gap = self._low.take(node, axis=1) - coords
        high_gap = coords - self._high.take(node, axis=1)
        pruned = (
            prune(point, node, _vector_norm(np.minimum(low_gap, high_gap)))
            if prune
            else None
        )
        in_radius = _vector_norm(
            np.maximum(np.maximum(low_gap, high_gap), 0)
        ) <= radii.take(point)
        candidate_idx = np.flatnonzero(
            in_radius if pruned is None else in_radius & ~pruned
        )
        return point[candidate_idx], node[candidate_idx]


class SiteTree:
    """Spatial index for k-nearest-neighbour and radius count queries. Sites must be in id order; lower ids win ties."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray, weight: np.ndarray, k: int):
        rows, weight = _collapse_colocated_sites(lat, lon, weight, k)
        vectors = unit_vectors(lat[rows], lon[rows])
        self.k = min(k, len(rows))
        self._lat = lat
        self._lon = lon
        # Every leaf holds at least k sites, so any leaf gives an upper bound on the k-th nearest distance.
        self._tree = tree = KdTree(
            vectors, max(len(rows) // max(k, _LEAF_SITES), 1).bit_length() - 1
        )

        # Store one column per leaf, padded to equal length. Padding slots have infinite distance and zero weight.
        slots = tree.bounds[:-1] + np.arange(np.diff(tree.bounds).max())[:, None]
        occupied = slots < tree.bounds[1:]
        site_idx = tree.order[np.where(occupied, slots, 0)]
        self._rows = rows[site_idx]
        self._vectors = np.ascontiguousarray(
            np.where(occupied, vectors[:, site_idx], np.inf)
        )
        self._weight = np.where(occupied, weight[site_idx], 0)
        self._node_weight = tree.per_node(self._weight.sum(axis=0), np.add)

    def nearest(
        self, lat: np.ndarray, lon: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of each point's nearest sites, as two points x k arrays."""
        points = unit_vectors(lat, lon)
        radii = (
            self._kth_least(self._chords(points, self._tree.leaf_of(points)))
            + TOLERANCE
        )

        def shrink_radii(
            point: np.ndarray, _: np.ndarray, upper_bound: np.ndarray
        ) -> None:
            np.minimum.at(radii, point, upper_bound + TOLERANCE)

        top_k = np.empty(0, np.intp), np.empty(0), np.empty(0, np.intp)
        for point, leaf in self._tree.leaves_within(points, radii, shrink_radii):
            chords = self._chords(points.take(point, axis=1), leaf)
            shrink_radii(point, leaf, self._kth_least(chords))
            slot, pair = np.nonzero(chords <= radii[point])
            point, row = point[pair], self._rows[slot, leaf[pair]]
            candidates = row, self._distance_m(lat[point], lon[point], row), point
            top_k = self._first_k(*map(np.append, top_k, candidates))
        return top_k[0].reshape(-1, self.k), top_k[1].reshape(-1, self.k)

    def count_within(
        self, lat: np.ndarray, lon: np.ndarray, radius_m: float
    ) -> np.ndarray:
        """Sum the site weights within `radius_m` (inclusive), without descending into fully contained nodes."""
        points = unit_vectors(lat, lon)
        chord_radius = unit_chord_length(radius_m)
        total = np.zeros(len(lat), np.int64)

        def count_inside(
            point: np.ndarray, node: np.ndarray, max_distance: np.ndarray
        ) -> np.ndarray:
            inside = max_distance < chord_radius - TOLERANCE
            np.add.at(total, point, self._node_weight[node] * inside)
            return inside

        for point, leaf in self._tree.leaves_within(
            points, np.full(len(lat), chord_radius + TOLERANCE), count_inside
        ):
            chords = self._chords(points.take(point, axis=1), leaf)
            inside = chords < chord_radius - TOLERANCE
            slot, pair = np.nonzero(~inside & (chords <= chord_radius + TOLERANCE))
            exact_distance_m = self._distance_m(
                lat[point[pair]], lon[point[pair]], self._rows[slot, leaf[pair]]
            )
            inside[slot, pair] = exact_distance_m <= radius_m
            np.add.at(
                total, point, (self._weight.take(leaf, axis=1) * inside).sum(axis=0)
            )
        return total

    def _chords(self, points: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        """Return the chord distance from each point to every slot in its leaf, as a slots x points array."""
        offsets = self._vectors.take(leaf, axis=2)
        offsets -= points[:, None]
        return _vector_norm(offsets)

    def _kth_least(self, chords: np.ndarray) -> np.ndarray:
        return (
            chords.min(axis=0) if self.k == 1 else np.sort(chords, axis=0)[self.k - 1]
        )

    def _first_k(
        self, row: np.ndarray, distance: np.ndarray, point: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the top `k` candidates per point, ordered by point, distance and row."""
        order = np.lexsort((row, distance, point))
        in_top_k = np.ones(len(order), bool)
        in_top_k[self.k :] = point[order[self.k :]] != point[order[: -self.k]]
        return tuple(values[order[in_top_k]] for values in (row, distance, point))

    def _distance_m(
        self, lat: np.ndarray, lon: np.ndarray, row: np.ndarray
    ) -> np.ndarray:
        site_lat = self._lat[row]
        site_lon = self._lon[row]
        north = np.sin(np.radians(site_lat - lat) / 2)
        east = np.sin(np.radians(site_lon - lon) / 2)
        half_chord = np.sqrt(
            north * north
            + np.cos(np.radians(lat)) * np.cos(np.radians(site_lat)) * (east * east)
        )
        return np.arcsin(np.minimum(half_chord, 1)) * (2 * EARTH_RADIUS_M)


def _collapse_colocated_sites(
    lat: np.ndarray, lon: np.ndarray, weight: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Keep the first `k` sites per position, as no others can be nearest. The first gets the total weight."""
    order = np.lexsort((lon, lat))
    is_group_start = np.append(
        True, (np.diff(lat[order]) != 0) | (np.diff(lon[order]) != 0)
    )
    group_starts = np.flatnonzero(is_group_start)
    group_weights = np.zeros(len(lat), np.int64)
    group_weights[group_starts] = np.add.reduceat(weight[order], group_starts)
    in_first_k = np.arange(len(lat)) - group_starts[np.cumsum(is_group_start) - 1] < k
    return order[in_first_k], group_weights[in_first_k]
