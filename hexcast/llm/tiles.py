"""Blockwise document comparison within LSH buckets, so no bucket has to fit in one task and no pair table is built.

A *tile* compares a block of *probe* rows (members outside the bucket's largest component) with a block of *build*
rows (drawn from all members of the bucket).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from hexcast.llm.minhash import MinHash

_TILE_KEY = ("bucket", "row", "column")


def assign_tiles(members_df: DataFrame, tile_rows: int) -> DataFrame:
    """Explode members into one row per tile assignment, with `seeks` marking the probe side.

    `members_df` must contain each member's `component`, and its bucket's `size` and `largest` component.
    """
    n_probe_blocks = ceil((col("size") - col("largest.count")) / tile_rows)
    n_build_blocks = ceil(col("size") / tile_rows)

    def hash_to_block(n_blocks: Column) -> Column:
        return pmod(xxhash64("id"), n_blocks)

    def make_assignment(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("seeks")
        )

    build_side = transform(
        sequence(lit(0), n_probe_blocks - 1),
        lambda i: make_assignment(i, hash_to_block(n_build_blocks), False),
    )
    probe_side = transform(
        sequence(lit(0), n_build_blocks - 1),
        lambda i: make_assignment(hash_to_block(n_probe_blocks), i, True),
    )
    assignments = when(
        col("component") == col("largest.component"), build_side
    ).otherwise(concat(build_side, probe_side))
    return members_df.select("*", inline(assignments))


def filter_candidates(
    assignments_df: DataFrame, minhash: MinHash, threshold: float
) -> DataFrame:
    """Keep assignments whose MinHash signature has a candidate match with another component in the same tile."""
    min_estimate = minhash.lowest_estimate(threshold)

    @arrow_udf("array<boolean>")
    def has_candidate(buckets: pa.Array, tiles: pa.Array) -> pa.Array:
        fields = tiles.flatten().flatten()
        is_probe, components, _, sizes = (
            field.to_numpy(zero_copy_only=False) for field in fields[:4]
        )
        signatures, bands = (
            field.flatten().to_numpy().reshape(len(is_probe), -1)
            for field in fields[4:]
        )
        candidate_mask = np.zeros(len(is_probe), bool)
        for bucket, (probe_idx, build_idx) in zip(
            buckets.to_pylist(), _split_probe_and_build(tiles, is_probe)
        ):
            rows, columns = np.nonzero(
                minhash.estimate_block(signatures[probe_idx], signatures[build_idx])
                >= min_estimate
            )
            left, right = probe_idx[rows], build_idx[columns]
            size_ratios = np.minimum(sizes[left], sizes[right]) / np.maximum(
                sizes[left], sizes[right]
            )
            # A pair can collide in many buckets, so deduplicate by keeping only its first shared bucket.
            is_first_bucket = (
                bands[left, (bands[left] == bands[right]).argmax(axis=1)] == bucket
            )
            is_candidate_pair = (
                is_first_bucket
                & (size_ratios >= threshold)
                & (components[left] != components[right])
            )
            candidate_mask[left[is_candidate_pair]] = candidate_mask[
                right[is_candidate_pair]
            ] = True
        return pa.ListArray.from_arrays(tiles.offsets, candidate_mask)

    tiles_df = _group_by_tile(assignments_df, "id", "n_shingles", "signature", "bands")
    flagged_df = tiles_df.select(
        *_TILE_KEY,
        "seats.seeks",
        "seats.id",
        has_candidate("bucket", "seats").alias("promising")
    )
    return flagged_df.select(
        *_TILE_KEY, inline(arrays_zip("seeks", "id", "promising"))
    ).filter("promising")


def verify_links(
    assignments_df: DataFrame, minhash: MinHash, threshold: float
) -> DataFrame:
    """Return links between components, verified on the full shingle sets. Each tile emits only a spanning forest."""

    @arrow_udf("array<struct<id: long, partner: long>>")
    def find_spanning_links(tiles: pa.Array) -> pa.Array:
        *fields, texts = tiles.flatten().flatten()
        is_probe, components = (
            field.to_numpy(zero_copy_only=False) for field in fields
        )
        links = []
        for probe_idx, build_idx in _split_probe_and_build(tiles, is_probe):
            rows, columns = np.nonzero(
                minhash.similarity_block(texts.take(probe_idx), texts.take(build_idx))
                >= threshold
            )
            links.append(
                _spanning_links(
                    components[probe_idx[rows]], components[build_idx[columns]]
                )
            )
        return pa.array(
            links, pa.list_(pa.struct({"id": pa.int64(), "partner": pa.int64()}))
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again to filter out empty arrays.
    links = find_spanning_links.asNondeterministic()("seats").alias("links")
    return _group_by_tile(assignments_df, "text").select(links).select(inline("links"))


def _group_by_tile(assignments_df: DataFrame, *columns: str) -> DataFrame:
    assignments = collect_list(struct("seeks", "component", *columns)).alias("seats")
    return assignments_df.repartition(*_TILE_KEY).groupBy(*_TILE_KEY).agg(assignments)


def _split_probe_and_build(
    tiles: pa.ListArray, is_probe: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's probe-side and build-side indices into the flattened assignments."""
    for bounds in pairwise(tiles.offsets.to_pylist()):
        indices = np.arange(*bounds)
        yield indices[is_probe[indices]], indices[~is_probe[indices]]


def _spanning_links(src_ids: np.ndarray, dst_ids: np.ndarray) -> list[tuple[int, int]]:
    """Reduce links to a spanning forest that connects each id to the minimum id in its connected component."""
    ids, endpoints = np.unique([src_ids, dst_ids], return_inverse=True)
    labels, endpoints = np.arange(len(ids)), endpoints.reshape(2, -1)
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(
            labels, endpoints.ravel(), np.tile(labels[endpoints].min(axis=0), 2)
        )
        labels = labels[labels]
    return [
        link for link in zip(ids.tolist(), ids[labels].tolist()) if link[0] != link[1]
    ]
