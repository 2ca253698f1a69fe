"""Update cell features incrementally from new readings, without a full rebuild."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    every,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    log10,
    shiftright,
    some,
    struct,
    when,
)

from hexcast.domain import CELL_KEY
from hexcast.functions import utc
from hexcast.operators.features import (
    features_from_totals,
    reading_features,
    total_aggregates,
)
from hexcast.operators.grids import Grid, assign_cells
from hexcast.operators.readings import MEASUREMENT_KEY, dedupe_sort_key
from hexcast.operators.site_index import SiteIndex
from hexcast.sources.scratch import materialize
from hexcast.sources.table import Table

# Sentinel `day` partition for readings with a null timestamp.
_NULL_DAY = -(2**31)

# Ids with the same prefix above these bits form a region: a strip 1,024 equal-area cells wide, or an H3 cell at
# resolution 2.
_REGION_SHIFT_BITS = 39

# Values are summed in separate magnitude buckets, each spanning this many digits, so that retracting a very large
# value leaves no floating-point error in the sum of the smaller ones.
_DIGITS_PER_MAGNITUDE = 4

_TOTALS_KEY = [CELL_KEY, "rsrp_magnitude", "wifi_rssi_magnitude"]
_NON_ADDITIVE_COLUMNS = [*_TOTALS_KEY, "region", "sign", "created_by", "touched_by"]


class IncrementalFeatures:
    """Maintains cell features that match a full build of all ingested readings, regardless of order or duplicates.

    `ledger`, partitioned by day, records the reading retained for each measurement after deduplication. An incoming
    reading is compared only with its own day's partition. It is then added to its cell's row in `totals` (partitioned
    by region), replaces the reading it supersedes, or is ignored. An increment therefore reads only the affected days
    and regions and writes only the affected cells. The towers and grid must not change for the lifetime of the tables.
    """

    def __init__(
        self,
        totals: Table,
        ledger: Table,
        towers: SiteIndex,
        grid: Grid = Grid.EQUAL_AREA,
    ):
        self.totals = totals
        self._ledger = ledger
        self._towers = towers
        self._grid = grid
        self._basis = {"grid": grid, "towers": towers.fingerprint}

    def build(
        self,
        readings_df: DataFrame,
        increment_id: str,
        publish: Callable[[DataFrame], None],
    ) -> None:
        """Rebuild both tables from valid readings, and pass the features and target of all cells to `publish`."""
        ledger = self._ledger.replace(
            _prepare_incoming_readings(readings_df), partition_by="day"
        )
        # All signs are +1, so each key already has a single row of totals and needs no further aggregation.
        totals_df = self._totals_of(ledger.read().withColumn("sign", lit(1)))
        audit_cols = (
            lit(increment_id).alias(name) for name in ("created_by", "touched_by")
        )
        output_df = materialize(
            totals_df.select(
                *_TOTALS_KEY,
                "region",
                *totals_df.drop(*_NON_ADDITIVE_COLUMNS).columns,
                *audit_cols,
            )
        )
        publish(_cell_features(output_df))
        properties = {"basis": self._basis, "ledger_version": ledger.version().number}
        self.totals.replace(
            output_df,
            _TOTALS_KEY,
            "Totals per cell.",
            partition_by="region",
            grouped=True,
            **properties,
        )

    def take_in(
        self,
        readings_df: DataFrame,
        increment_id: str,
        publish: Callable[[DataFrame], None],
    ) -> None:
        """Ingest valid readings, and pass the features and target of the affected cells to `publish`.

        The upsert to `totals` runs last and is the commit point. Retrying an interrupted run republishes the same cells.
        """
        if self.totals.get_property("basis") != self._basis:
            raise ValueError(
                f"{self.totals.path} was built with other towers or another grid; build it anew"
            )
        # Roll back any ledger writes left by an interrupted run.
        self._ledger.restore(self.totals.get_property("ledger_version"))
        joined_df = materialize(
            self._beside_held_readings(
                materialize(_prepare_incoming_readings(readings_df))
            )
        )
        supersedes = col("reading") < col("held")
        is_accepted = isnull("held") | supersedes
        self._ledger.append(joined_df.filter(is_accepted))

        # A discarded duplicate gets a sign of 0, so it still marks its cell as touched.
        deltas = array(
            _signed_delta("reading", is_accepted.cast("int")),
            when(supersedes, _signed_delta("held", lit(-1))),
        )
        deltas_df = materialize(
            self._totals_of(
                joined_df.select(*MEASUREMENT_KEY, inline(array_compact(deltas)))
            )
        )
        existing_df = (
            self.totals.read_partitions(deltas_df)
            .join(deltas_df, CELL_KEY, "left_semi")
            .withColumn("sign", lit(1))
        )
        merged_df = materialize(
            _sum_signed_totals(
                existing_df.unionByName(deltas_df, allowMissingColumns=True),
                increment_id,
            )
        )
        publish(_cell_features(merged_df))
        self.totals.upsert(
            merged_df, grouped=True, ledger_version=self._ledger.version().number
        )

    def cells(self) -> DataFrame:
        """Return the features and target of all cells."""
        return _cell_features(self.totals.read())

    def actions(self, increment_id: str) -> DataFrame:
        """Return each cell's `refresh_action` for the given increment: `inserted`, `updated` or `kept`."""
        is_new = every(col("created_by") == increment_id)
        is_touched = some(col("touched_by") == increment_id)
        action = when(is_new, "inserted").when(is_touched, "updated").otherwise("kept")
        return self.totals.read().groupBy(CELL_KEY).agg(action.alias("refresh_action"))

    def _beside_held_readings(self, incoming_df: DataFrame) -> DataFrame:
        """Add the ledger's current reading for each incoming measurement as `held` (null for a new measurement)."""
        join_condition = [
            col(f"arrival.{name}").eqNullSafe(col(f"entry.{name}"))
            for name in MEASUREMENT_KEY
        ]
        ledger_df = self._ledger.read_partitions(incoming_df).alias("entry")
        existing_df = _dedupe_by_measurement(
            ledger_df.join(incoming_df.alias("arrival"), join_condition, "left_semi")
        )
        joined_df = incoming_df.alias("arrival").join(
            existing_df.alias("entry"), join_condition, "left"
        )
        return joined_df.select("arrival.*", col("entry.reading").alias("held"))

    def _totals_of(self, signed_df: DataFrame) -> DataFrame:
        """Aggregate ledger rows into totals per cell, magnitude bucket and `sign`."""
        readings_df = reading_features(
            signed_df.select(*MEASUREMENT_KEY, "reading.*", "sign"), self._towers
        )
        magnitudes = _magnitude("rsrp"), _magnitude("wifi_rssi")
        grouped = assign_cells(readings_df, grid=self._grid).groupBy(
            CELL_KEY, *magnitudes, "sign"
        )
        region = shiftright(CELL_KEY, _REGION_SHIFT_BITS)
        return grouped.agg(*total_aggregates()).withColumns(
            {"region": region, "created_by": lit(None).cast("string")}
        )


def _prepare_incoming_readings(readings_df: DataFrame) -> DataFrame:
    deduped_df = _dedupe_by_measurement(
        readings_df.select(*MEASUREMENT_KEY, dedupe_sort_key().alias("reading"))
    )
    return deduped_df.withColumn(
        "day", coalesce(utc.epoch_day("reading_time"), lit(_NULL_DAY))
    )


def _dedupe_by_measurement(df: DataFrame) -> DataFrame:
    return df.groupBy(*MEASUREMENT_KEY).agg(F.min("reading").alias("reading"))


def _magnitude(column: str) -> Column:
    digits = log10(greatest(F.abs(column), lit(1.0)))
    return floor(digits / _DIGITS_PER_MAGNITUDE).alias(f"{column}_magnitude")


def _signed_delta(reading_col: str, sign: Column) -> Column:
    return struct(col(reading_col).alias("reading"), sign.alias("sign"))


def _sum_signed_totals(signed_df: DataFrame, increment_id: str) -> DataFrame:
    """Sum signed totals into one row per key. Keys with no readings left are reset to 0 to clear rounding error."""
    additive_cols = signed_df.drop(*_NON_ADDITIVE_COLUMNS).columns
    sums = [
        expr(f"if(sum(readings * sign) = 0, 0, sum({name} * sign)) AS {name}")
        for name in additive_cols
    ]
    created_by = coalesce(F.max("created_by"), lit(increment_id)).alias("created_by")
    return signed_df.groupBy(*_TOTALS_KEY, "region").agg(
        *sums, created_by, lit(increment_id).alias("touched_by")
    )


def _cell_features(totals_df: DataFrame) -> DataFrame:
    sums = [
        expr(f"sum({name}) AS {name}")
        for name in totals_df.drop(*_NON_ADDITIVE_COLUMNS).columns
    ]
    return (
        totals_df.groupBy(CELL_KEY).agg(*sums).select(CELL_KEY, *features_from_totals())
    )
