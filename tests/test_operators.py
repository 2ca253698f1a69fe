"""Tests for operators that must return complete results under heavy key skew."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from hexcast.operators import changes
from hexcast.operators.features import (
    cell_features,
    build_tower_index,
    reading_features,
)
from hexcast.operators.grids import assign_cells
from hexcast.operators.joins import join_skewed, prefilter_by_batch
from hexcast.operators.readings import (
    FEATURE_INPUTS,
    distinct_readings,
    parse_valid_readings,
)
from hexcast.operators.statistics import describe
from hexcast.operators.zones import label_zones
from hexcast.sources import materialize
from hexcast.sources.schemas import TABLE_SCHEMAS, create_local_df
from tests.support import (
    LARGE_INPUT_SETTINGS,
    to_sorted_tuples,
    assert_same_rows,
    get_physical_plan,
    raw_reading,
    settings,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


def get_max_partition_row_count(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_salts_hot_key_and_matches_regular_join(spark, how):
    join_key = (
        when(col("id") < 3_000, 7)
        .when(col("id") < 4_000, None)
        .otherwise(col("id") % 500)
    )
    facts_df = spark.range(6_000).withColumn("key", join_key)
    dimension_df = spark.range(400).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    with settings(spark, LARGE_INPUT_SETTINGS | MANY_PARTITIONS_CONF):
        joined_df = join_skewed(facts_df, dimension_df, ["key"], how, spread_by=["id"])
        assert_same_rows(joined_df, facts_df.join(dimension_df, "key", how))
        assert get_max_partition_row_count(joined_df) < 900


def test_skewed_join_salts_hot_key_on_right_side(spark):
    left_df = spark.range(40).selectExpr("id", "id % 4 AS key")
    right_df = spark.range(300).selectExpr(
        "id AS partner", "if(id < 280, 1, id % 5) AS key"
    )
    with settings(spark, LARGE_INPUT_SETTINGS | MANY_PARTITIONS_CONF):
        joined_df = join_skewed(
            left_df,
            right_df,
            ["key"],
            "inner",
            spread_by=["id"],
            spread_partners_by=["partner"],
        )
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        assert get_max_partition_row_count(joined_df) < 500


def test_skewed_join_rejects_join_type_that_would_duplicate_unmatched_rows(spark):
    with pytest.raises(ValueError, match="full join"):
        join_skewed(spark.range(1), spark.range(1), ["id"], "full", spread_by=["id"])


def test_quantiles_are_exact_across_partitions(spark):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(-90, 9, 3_001).tolist(),
        "few values": rng.integers(-3, 3, 2_000).astype(float).tolist(),
        "two": [1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    rows += [("one", 5.0), (None, None)]
    expected = [
        (name, len(values), len(values) + 1, *pd.Series(values).describe().tolist()[1:])
        for name, values in groups.items()
    ]
    expected += [("one", 1, 1, 5.0, None, *[5.0] * 5), (None, 0, 1, *[None] * 7)]
    with settings(spark, MANY_PARTITIONS_CONF):
        assert_same_rows(
            describe(
                create_local_df(spark, rows, "name string, x double"), ["name"], "x"
            ),
            expected,
        )


def flood_fill(cells: set[tuple[int, int]]) -> list[tuple[int, int]]:
    def encode_cell_id(q: int, r: int) -> int:
        return (10 << 58) + (q + 2**28 << 29) + r + 2**28

    zone_by_cell = {}
    for start in sorted(cells):
        stack = [start]
        while stack:
            q, r = stack.pop()
            if (q, r) in cells and (q, r) not in zone_by_cell:
                zone_by_cell[q, r] = start
                stack += [
                    (q + 1, r),
                    (q - 1, r),
                    (q, r + 1),
                    (q, r - 1),
                    (q + 1, r - 1),
                    (q - 1, r + 1),
                ]
    return [
        (encode_cell_id(*cell), encode_cell_id(*zone))
        for cell, zone in zone_by_cell.items()
    ]


@pytest.mark.parametrize("tile_bits", [2, 9])
def test_zone_labels_match_flood_fill(spark, tile_bits):
    rng = random.Random(3)
    random_cells = {
        (q, r) for q in range(-40, 40) for r in range(-40, 40) if rng.random() < 0.48
    }
    u_shaped_zone = {(q, r) for q in range(-3_000, 3_000) for r in (50, 52)} | {
        (2_999, 51)
    }
    non_adjacent_diagonal_cells = {(100, 100), (101, 101)}
    expected = flood_fill(random_cells | u_shaped_zone | non_adjacent_diagonal_cells)
    cells_df = create_local_df(spark, [row[:1] for row in expected], "cell_id long")
    assert_same_rows(label_zones(cells_df, tile_bits), expected)


def test_applying_change_feed_to_old_table_reproduces_new_table(spark):
    schema = "key long, mean double, code int"
    old_df = create_local_df(
        spark,
        [(1, 0.3, 1), (2, None, 1), (3, 1.0, None), (4, 1.0, 1), (6, None, None)],
        schema,
    )
    new_df = create_local_df(
        spark,
        [(1, 0.1 + 0.2, 1), (2, 0.0, 1), (3, 1.0, 2), (5, None, None), (6, None, None)],
        schema,
    )
    change_feed_df = changes.feature_changes(old_df, new_df, "key")
    assert [row[:2] for row in to_sorted_tuples(change_feed_df)] == [
        *[
            (key, change_type)
            for key in (2, 3)
            for change_type in ("update_postimage", "update_preimage")
        ],
        (4, "delete"),
        (5, "insert"),
    ]
    latest_changes_df = changes.last_changes(
        change_feed_df.withColumn("commit_version", lit(1)), "key", ["mean", "code"]
    )
    assert_same_rows(
        old_df.join(latest_changes_df, "key", "left_anti").union(
            latest_changes_df.filter("NOT deleted").select(old_df.columns)
        ),
        new_df,
    )


@pytest.mark.parametrize("values", [0, 3, 1_500])
def test_large_table_is_prefiltered_to_batch_keys_for_any_batch_size(spark, values):
    table_df = materialize(spark.range(10_000))
    batch_df = spark.range(0, values * 5, 5)
    with settings(spark, LARGE_INPUT_SETTINGS):
        filtered_df = prefilter_by_batch(table_df, batch_df.union(batch_df), "id")
        assert_same_rows(filtered_df, batch_df)
        assert ("PushedFilters: [In(id" in get_physical_plan(filtered_df)) == (
            values == 3
        )


@pytest.mark.parametrize(("wifi_fill", "mean_wifi"), [(0.0, -20.0), (None, -60.0)])
def test_single_cell_features_match_hand_computed_values(spark, wifi_fill, mean_wifi):
    position = 33.3050, -111.8735
    raw_rows = [
        raw_reading(
            1, *position, "2025-03-02T23:10:00Z", rsrp=-90, wifi=-10, network="LTE"
        ),
        raw_reading(
            2,
            *position,
            "2025-03-02T16:10:00-07:00",
            rsrp=-93,
            wifi=-60,
            network="HSPA",
        ),
        raw_reading(3, *position, "2025-03-08T01:10:00Z", rsrp=-80, network="NR"),
        raw_reading(4, *position, None, rsrp=-70, network=None),
    ]
    towers = [
        (3, 33.3045, -111.874, "small_cell", "n41"),
        (4, 33.3078, -111.875, "macro", "B2"),
        (5, 34, -111, "", ""),
    ]
    deduplicated_df = distinct_readings(
        parse_valid_readings(
            create_local_df(spark, raw_rows, TABLE_SCHEMAS["signal_points"])
        ),
        FEATURE_INPUTS,
    )
    readings_df = reading_features(
        deduplicated_df,
        build_tower_index(create_local_df(spark, towers, TABLE_SCHEMAS["cell_towers"])),
        wifi_fill,
    )
    feature_row = cell_features(assign_cells(readings_df)).drop("cell_id").first()
    assert tuple(feature_row) == pytest.approx(
        (*position, 72.458, 1, 2, 2, 1, 12, 4, mean_wifi, 3, -81), abs=1e-3
    )
