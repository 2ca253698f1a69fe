"""Tower search implemented as a shuffle join, for a tower table that is too large to broadcast.

1. Towers are partitioned into compact spatial blocks of bounded size. As in range partitioning, the boundaries come
   from a bounded sample (the landmarks). Results do not depend on which towers are sampled.
2. The distance to a point's nearest landmarks is an upper bound on the distance to its nearest towers. Each point
   is routed to every block within that distance, which is usually just one.
3. Each block is cogrouped with its routed points. Skewed blocks, such as one containing a busy building, are
   salted: their points are distributed over several tasks, and their towers are replicated to each.
4. Partial results are merged for the few points that were routed to multiple blocks.
"""

import math
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from hexcast.domain import SEED
from hexcast.functions.geodesy import TOLERANCE, unit_chord_length, unit_vector
from hexcast.operators.kdtree import KdTree, SiteTree, unit_vectors
from hexcast.sources.scratch import materialize

POSITION_COLUMNS = ["tower_lat", "tower_lon"]

_TOWERS_PER_LANDMARK = 16
_MIN_LANDMARKS = 256
_MAX_LANDMARKS = 500_000
_POINTS_PER_SEARCH = 10_000


class SearchSpec(NamedTuple):
    """The results a search should compute: the nearest towers, the tower count within a radius, or both."""

    nearest: bool
    radius_m: float | None


class TowerBlock:
    """In-memory index of a bounded set of towers. Each row has a position, ID, `weight` and passthrough columns."""

    def __init__(self, towers: pa.Table, k: int):
        towers = towers.sort_by("tower_id")
        self._tree = SiteTree(
            *(towers[name].to_numpy() for name in (*POSITION_COLUMNS, "weight")), k
        )
        self._details = (
            towers.drop_columns([*POSITION_COLUMNS, "weight"])
            .combine_chunks()
            .to_batches()[0]
        )

    def search(
        self, latitudes: pa.Array, longitudes: pa.Array, spec: SearchSpec
    ) -> pa.StructArray:
        """Return `neighbours` and `tower_count` for each position, considering only this block's towers."""
        # Deduplicate positions so that each is searched once per batch.
        positions, inverse = np.unique(
            latitudes.to_numpy() + 1j * longitudes.to_numpy(), return_inverse=True
        )
        lat, lon = positions.real, positions.imag
        empty_result = np.empty((len(lat), 0), np.intp), np.empty((len(lat), 0))
        (indices, distances), radius_m = (
            self._tree.nearest(lat, lon) if spec.nearest else empty_result
        ), spec.radius_m
        nearest = self._details.take(indices.ravel()).add_column(
            0, "distance_m", pa.array(distances.ravel())
        )
        neighbours = pa.ListArray.from_arrays(
            np.arange(len(lat) + 1) * indices.shape[1], nearest.to_struct_array()
        )
        counts = (
            np.zeros(len(lat), np.int64)
            if radius_m is None
            else self._tree.count_within(lat, lon, radius_m)
        )
        return pa.StructArray.from_arrays(
            [neighbours, pa.array(counts)], ["neighbours", "tower_count"]
        ).take(inverse)


class PortableBroadcast:
    """A broadcast variable serialized with its class definition, so executors do not need to import the class."""

    def __init__(self, spark: SparkSession, value: object):
        self._packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def get(self):
        """Deserialize the broadcast value within a task."""
        return pickle.loads(self._packed.value)


class BlockSearch:
    """Shuffle-based search with about `block_towers` towers per block and up to about `block_points` points per task."""

    def __init__(self, towers: DataFrame, k: int, block_towers: int, block_points: int):
        self._k, self._block_points = k, block_points
        sites = materialize(_collapse_colocated_towers(towers, k))
        site_count = sites.count()

        sample_size = min(
            max(site_count // _TOWERS_PER_LANDMARK, _MIN_LANDMARKS * k),
            _MAX_LANDMARKS,
            site_count,
        )
        sample = (
            sites.sample(sample_size / site_count, seed=SEED)
            .select(POSITION_COLUMNS)
            .toArrow()
        )
        lat, lon = (column.to_numpy() for column in sample.columns)
        landmarks = SiteTree(lat, lon, np.ones(len(lat), np.int64), k)
        depth = min(
            (math.ceil(site_count / block_towers) - 1).bit_length(),
            len(lat).bit_length() - 1,
        )
        block_tree = KdTree(unit_vectors(lat, lon), depth)

        self._sites = materialize(sites.withColumn("_block", _assign_block(block_tree)))
        block_tree.set_leaf_boxes(
            *_block_bounding_boxes(self._sites, block_tree.leaves)
        )
        self._router = PortableBroadcast(towers.sparkSession, (landmarks, block_tree))

    def search(
        self, points: DataFrame, spec: SearchSpec, result_schema: StructType
    ) -> DataFrame:
        """Add the fields of `result_schema` to `points`. See `SiteIndex.search`."""
        # Materialize to keep row IDs stable across task retries. Partition by the number of candidate blocks
        # (zero, one or several) so that each point is read back only once.
        routing_columns = {
            "_blocks": _candidate_blocks(self._router, spec),
            "_row": monotonically_increasing_id(),
        }
        fanout = least(size("_blocks"), lit(2))
        routed = materialize(
            points.withColumns(routing_columns).withColumn("_reached", fanout),
            "_reached",
        )
        # Safe to broadcast: there is one row per block, and there are no more blocks than landmarks.
        loads = (
            routed.select(explode("_blocks").alias("_block"))
            .groupBy("_block")
            .agg(count("*").alias("_load"))
        )
        loads = broadcast(materialize(loads))
        no_block, single_block, multi_block = (
            routed.filter(col("_reached") == n).drop("_reached") for n in range(3)
        )

        merged = (
            self._visit(multi_block, loads, spec, result_schema)
            .groupBy("_row")
            .agg(
                *(first(name).alias(name) for name in points.columns),
                F.slice(
                    sort_array(flatten(collect_list("neighbours"))), 1, self._k
                ).alias("neighbours"),
                F.sum("tower_count").alias("tower_count"),
            )
        )
        results = (
            self._visit(single_block, loads, spec, result_schema)
            .unionByName(merged)
            .drop("_row")
        )
        return results.unionByName(
            with_empty_search_result(no_block.select(points.columns), result_schema)
        )

    def _visit(
        self,
        routed: DataFrame,
        loads: DataFrame,
        spec: SearchSpec,
        result_schema: StructType,
    ) -> DataFrame:
        """Search each point's candidate blocks, returning one row per (point, block) pair."""
        k, group_keys = self._k, ["_block", "_salt"]
        probes = routed.withColumn("_block", explode("_blocks")).drop("_blocks")
        num_salts = ceil(col("_load") / self._block_points)
        probes = (
            probes.join(loads, "_block")
            .withColumn("_salt", pmod(xxhash64("_row"), num_salts))
            .drop("_load")
        )
        sites = self._sites.join(loads, "_block").withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )

        point_schema = probes.drop(*group_keys).schema
        output_schema = StructType(
            [*point_schema, StructField("_found", result_schema)]
        )
        arrow_schema = to_arrow_schema(output_schema)

        def search_block(points: pa.Table, towers: pa.Table) -> pa.Table:
            if not points.num_rows:
                return arrow_schema.empty_table()
            block = TowerBlock(towers.drop_columns([*group_keys, "_load"]), k)
            batches = points.to_batches(_POINTS_PER_SEARCH)
            results = [
                block.search(batch["latitude"], batch["longitude"], spec)
                for batch in batches
            ]
            return (
                points.drop_columns(group_keys)
                .append_column("_found", pa.chunked_array(results))
                .cast(arrow_schema)
            )

        searched = (
            probes.groupBy(group_keys)
            .cogroup(sites.groupBy(group_keys))
            .applyInArrow(search_block, output_schema)
        )
        return searched.select(*point_schema.names, "_found.*")


def with_empty_search_result(points: DataFrame, result_schema: StructType) -> DataFrame:
    """Add empty `neighbours` and a zero `tower_count` to points that have no tower in range."""
    return points.withColumn(
        "_found", struct(array(), lit(0)).cast(result_schema)
    ).select(*points.columns, "_found.*")


def _collapse_colocated_towers(towers: DataFrame, k: int) -> DataFrame:
    """Keep at most `k` towers per position, since spatial partitioning cannot split co-located towers.

    The first tower's `weight` is the original tower count at that position; the others have weight 0.
    """
    # The rank filter lets Spark keep only each task's top k towers per position before the shuffle.
    rank = row_number().over(Window.partitionBy(POSITION_COLUMNS).orderBy("tower_id"))
    top_k = towers.withColumn("_rank", rank).filter(col("_rank") <= k)
    position_counts = towers.groupBy(POSITION_COLUMNS).agg(count("*").alias("_crowd"))
    weight = when(col("_rank") == 1, col("_crowd")).otherwise(0)
    return top_k.join(position_counts, POSITION_COLUMNS).select(
        *towers.columns, weight.alias("weight")
    )


def _assign_block(block_tree: KdTree) -> Column:
    @arrow_udf("long")
    def find_block_id(lat: pa.Array, lon: pa.Array) -> pa.Array:
        return pa.array(
            block_tree.leaf_of(unit_vectors(lat.to_numpy(), lon.to_numpy()))
        )

    return find_block_id(*POSITION_COLUMNS)


def _block_bounding_boxes(
    sites: DataFrame, block_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper corners of each block's bounding box. An empty block's box is never in range."""
    axes = unit_vector(lat="tower_lat", lon="tower_lon")
    boxes = sites.groupBy("_block").agg(*map(F.min, axes), *map(F.max, axes)).toArrow()
    block_ids, *bounds = (column.to_numpy() for column in boxes.columns)
    lower = np.full((3, block_count), np.inf)
    upper = np.full((3, block_count), -np.inf)
    lower[:, block_ids], upper[:, block_ids] = bounds[:3], bounds[3:]
    return lower, upper


def _candidate_blocks(router: PortableBroadcast, spec: SearchSpec) -> Column:
    @arrow_udf("array<long>")
    def find_blocks_in_range(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        landmarks, block_tree = router.get()
        for batch in batches:
            lat, lon = (column.to_numpy() for column in batch)
            max_distance_m = (
                landmarks.nearest(lat, lon)[1][:, -1]
                if spec.nearest
                else np.zeros(len(lat))
            )
            search_radius = (
                unit_chord_length(np.maximum(max_distance_m, spec.radius_m or 0))
                + TOLERANCE
            )
            chunks = block_tree.leaves_within(unit_vectors(lat, lon), search_radius)
            point_ids, block_ids = (np.concatenate(parts) for parts in zip(*chunks))
            order = np.argsort(point_ids, kind="stable")
            yield pa.ListArray.from_arrays(
                np.searchsorted(point_ids[order], np.arange(len(lat) + 1)),
                block_ids[order],
            )

    return find_blocks_in_range("latitude", "longitude")
