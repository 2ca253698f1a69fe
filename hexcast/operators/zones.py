"""Connected components (zones) of neighbouring cells.

Label propagation needs as many iterations as a zone's diameter. The grid allows a hierarchical approach instead:
zones are merged within square tiles first, then across tile boundaries within tiles 16 times as wide, and so on,
for at most six levels. A task processes only the edges inside one small tile, or along the internal boundaries of a
large one, so its input is bounded by the tile geometry regardless of zone size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_set, explode, when

from hexcast.domain import CELL_KEY
from hexcast.functions.hexgrid import AXIS_BITS, NEIGHBOUR_STEPS
from hexcast.operators.joins import join_skewed
from hexcast.sources.scratch import materialize

_TILE_BITS_PER_LEVEL = 4


def label_zones(cells: DataFrame, tile_bits: int = 9) -> DataFrame:
    """Add `zone_id`, the minimum `cell_id` in each cell's connected component within `cells`.

    The smallest tiles are `2**tile_bits` cells wide.
    """
    labelled = materialize(cells.withColumn("zone_id", col(CELL_KEY)))
    edges = materialize(
        _neighbour_edges(
            labelled, [*range(tile_bits, AXIS_BITS, _TILE_BITS_PER_LEVEL), AXIS_BITS]
        )
    )
    levels = sorted(edges.agg(collect_set("bits")).first()[0])
    for bits in levels:
        level_edges = edges.filter(col("bits") == bits).select(
            _tile_id("one", bits).alias("tile"), "one", "other"
        )
        if bits != levels[0]:
            level_edges = _cross_zone_edges(level_edges, labelled)
        zone_mapping = level_edges.groupBy("tile").applyInArrow(
            _connected_components, "zone_id long, merged long"
        )
        joined = join_skewed(
            labelled, zone_mapping, ["zone_id"], "left", spread_by=[CELL_KEY]
        )
        labelled = materialize(
            joined.select(
                *cells.columns, coalesce("merged", "zone_id").alias("zone_id")
            )
        )
    return labelled


def _tile_id(cell_column: str, bits: int) -> Column:
    """Return a tile ID shared by all cells that differ only in the lowest `bits` bits of each coordinate."""
    mask = (1 << bits) - 1
    return col(cell_column).bitwiseOR(mask << AXIS_BITS | mask)


def _neighbour_edges(cells: DataFrame, levels: list[int]) -> DataFrame:
    """Return one edge per pair of adjacent cells, with the `bits` of the smallest tile containing both."""
    cell = col(CELL_KEY)
    neighbour = explode(array(*(cell + offset for offset in NEIGHBOUR_STEPS)))
    edges = cells.select(cell.alias("one"), neighbour.alias("other")).join(
        cells.select(cell.alias("other")), "other"
    )
    shared_tile_bits = [
        when(_tile_id("one", bits) == _tile_id("other", bits), bits) for bits in levels
    ]
    return edges.withColumn("bits", coalesce(*shared_tile_bits))


def _cross_zone_edges(links: DataFrame, labelled: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        zones = labelled.select(col(CELL_KEY).alias(endpoint), "zone_id")
        links = (
            links.join(zones, endpoint)
            .drop(endpoint)
            .withColumnRenamed("zone_id", endpoint)
        )
    return links


def _connected_components(links: pa.Table) -> pa.Table:
    """Map each zone ID to the minimum ID in its connected component, omitting unchanged IDs."""
    zones, edges = np.unique(
        [links["one"].to_numpy(), links["other"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(zones))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    changed = zones[parent] != zones
    return pa.table({"zone_id": zones[changed], "merged": zones[parent][changed]})
