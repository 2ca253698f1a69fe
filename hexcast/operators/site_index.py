"""Exact nearest-tower search with no distance limit, for a tower table of any size.

The strategy depends on the table's estimated size. A small table is indexed once and broadcast, so points are
searched without a shuffle. A large table is shuffle-joined with the points by block (see `site_blocks`).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    concat_ws,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from hexcast.functions.geodesy import is_valid_position
from hexcast.operators.site_blocks import (
    POSITION_COLUMNS,
    BlockSearch,
    PortableBroadcast,
    TowerBlock,
    SearchSpec,
    with_empty_search_result,
)

_INDEX_BYTES_PER_TOWER = 160


@dataclass(frozen=True)
class SearchLimits:
    """The broadcast size threshold, and approximate per-task limits for the shuffle-based search used above it."""

    broadcast_bytes: int = 64 << 20
    block_towers: int = 50_000
    block_points: int = 250_000

    @classmethod
    def of(cls, spark: SparkSession) -> "SearchLimits":
        """The limits of a session. Settings such as `spark.hexcast.search.block_towers` replace the defaults."""
        defaults = vars(cls()).items()
        return cls(
            *(
                int(spark.conf.get(f"spark.hexcast.search.{name}", str(value)))
                for name, value in defaults
            )
        )


def filter_valid_towers(towers: DataFrame) -> DataFrame:
    """Keep towers with valid coordinates, since distances are undefined for the rest."""
    return towers.filter(is_valid_position(lat="tower_lat", lon="tower_lon"))


class SiteIndex:
    """A reusable k-nearest-neighbour index over towers with valid coordinates.

    `fingerprint` is a hash of the towers, used to check whether two indexes return the same results.
    """

    def __init__(self, towers: DataFrame, carry: Sequence[str] = (), k: int = 1):
        if k < 1:
            raise ValueError("k must be at least 1")
        limits = SearchLimits.of(towers.sparkSession)
        towers = filter_valid_towers(towers).select(
            *POSITION_COLUMNS, "tower_id", *carry
        )
        neighbour_schema = StructType(
            [StructField("distance_m", DoubleType()), *towers.schema[2:]]
        ).toNullable()
        self._found = (
            StructType()
            .add("neighbours", ArrayType(neighbour_schema))
            .add("tower_count", LongType())
        )

        passthrough_bytes = octet_length(
            concat_ws("", *(col(name).cast("string") for name in carry))
        )
        aggregations = F.sum(passthrough_bytes + _INDEX_BYTES_PER_TOWER), bit_xor(
            xxhash64(*towers.columns)
        )
        estimated_bytes, self.fingerprint = towers.agg(*aggregations).first()
        if estimated_bytes is None:
            self._strategy = _EmptySearch()
        elif estimated_bytes <= limits.broadcast_bytes:
            self._strategy = _BroadcastSearch(towers, k)
        else:
            self._strategy = BlockSearch(
                towers, k, limits.block_towers, limits.block_points
            )

    def search(
        self, points: DataFrame, radius_m: float | None = None, nearest: bool = True
    ) -> DataFrame:
        """Add `neighbours` and `tower_count` to `points`. Every point must have a valid `latitude` and `longitude`.

        `neighbours` lists `distance_m`, `tower_id` and the `carry` columns of the nearest towers, ordered by distance
        and then by ID; it is empty if `nearest` is False. `tower_count` is the number of towers within `radius_m`
        (inclusive), or 0 if no radius is given.
        """
        return self._strategy.search(points, SearchSpec(nearest, radius_m), self._found)


class _EmptySearch:
    def search(
        self, points: DataFrame, spec: SearchSpec, result_schema: StructType
    ) -> DataFrame:
        return with_empty_search_result(points, result_schema)


class _BroadcastSearch:
    def __init__(self, towers: DataFrame, k: int):
        self._block = PortableBroadcast(
            towers.sparkSession,
            TowerBlock(towers.withColumn("weight", lit(1)).toArrow(), k),
        )

    def search(
        self, points: DataFrame, spec: SearchSpec, result_schema: StructType
    ) -> DataFrame:
        broadcast_block = self._block

        @arrow_udf(result_schema)
        def search_towers(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            block = broadcast_block.get()
            for lat, lon in batches:
                yield block.search(lat, lon, spec)

        # Mark the UDF as nondeterministic so the optimizer does not duplicate it in a downstream filter on its result.
        searched = points.withColumn(
            "_found", search_towers.asNondeterministic()("latitude", "longitude")
        )
        return searched.select(*points.columns, "_found.*")
