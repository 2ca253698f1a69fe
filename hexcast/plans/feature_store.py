"""Write operations for `stored_features`, the single feature table in a namespace.

Full builds overwrite it, incremental loads upsert into it, and change feeds are merged into it. Training, scoring
and the map all read it, together with the targets in `stored_observations`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, now

from hexcast.domain import CELL_KEY, FEATURES, TARGET
from hexcast.functions.splits import assign_split
from hexcast.operators import changes
from hexcast.operators.features import build_tower_index
from hexcast.operators.grids import Grid
from hexcast.operators.increments import IncrementalFeatures
from hexcast.sources import Namespace, Table

FEATURE_TABLE_DESCRIPTION = "Position, tower, network and time features per hexagonal cell, for predicting RSRP."


def write_features(out: Namespace, cells: DataFrame, grid: Grid, **options) -> Table:
    """Overwrite `stored_features` with the key and features of `cells`. `options` are passed to `Table.replace`."""
    features = cells.select(CELL_KEY, *FEATURES)
    return out.table("stored_features").replace(
        features, [CELL_KEY], FEATURE_TABLE_DESCRIPTION, grid=grid, **options
    )


def write_training_tables(
    out: Namespace, cells: DataFrame, grid: Grid = Grid.EQUAL_AREA, **options
) -> None:
    """Write cell features to `stored_features` and targets to `stored_observations`.

    The target is stored separately so that feature lookups by key cannot cause target leakage.
    """
    write_features(out, cells, grid, **options)
    observations = _observations(cells).sortWithinPartitions("split")
    out.table("stored_observations").replace(
        observations, [CELL_KEY], "Mean RSRP and split per cell.", grouped=True
    )


def merge_changes(table: Table, change_feed: DataFrame, **properties) -> Table:
    """Apply upserts and deletes from a change feed. Older changes never overwrite newer ones, even across calls."""
    latest_changes = changes.last_changes(change_feed, CELL_KEY, FEATURES)
    return table.upsert(
        latest_changes,
        col("deleted"),
        rank_by=changes.CHANGE_ORDER,
        grouped=True,
        **properties
    )


def _observations(cells: DataFrame) -> DataFrame:
    return cells.select(CELL_KEY, TARGET, assign_split(col(CELL_KEY)).alias("split"))


class LiveFeatures:
    """Maintains the feature and target tables in `out` incrementally from batches of valid readings."""

    def __init__(self, tables: Namespace, out: Namespace, grid: Grid):
        self._out, self._grid = out, grid
        state_tables = out.working_table("cell_totals"), out.working_table(
            "measurement_ledger"
        )
        self.increments = IncrementalFeatures(
            *state_tables, build_tower_index(tables.read("cell_towers")), grid
        )

    def is_live(self) -> bool:
        """Return whether the feature table was initialized by `build` and no other job has overwritten it since."""
        return self.increments.totals.exists() and bool(
            self._out.get_property("stored_features", "live")
        )

    def build(self, readings: DataFrame, increment_id: str) -> None:
        """Rebuild the feature and target tables from `readings`."""
        self.increments.build(readings, increment_id, self._replace)

    def take_in(self, readings: DataFrame, increment_id: str) -> None:
        """Upsert the cells affected by `readings`. The first increment runs a full build."""
        if not self.increments.totals.exists():
            self.build(readings, increment_id)
            return
        if not self.is_live():
            self._replace(self.increments.cells())
        self.increments.take_in(readings, increment_id, self._upsert)

    def read(self) -> DataFrame:
        """Return each cell's stored features joined with its stored target."""
        targets = self._out.read("stored_observations").drop("split")
        return self._out.read("stored_features").join(targets, CELL_KEY)

    def _replace(self, cells: DataFrame) -> None:
        write_training_tables(self._out, cells, self._grid, grouped=True, live=True)

    def _upsert(self, cells: DataFrame) -> None:
        self._out.table("stored_features").upsert(cells, grouped=True)
        self._out.table("stored_observations").upsert(
            _observations(cells), grouped=True
        )


class FeatureFeed:
    """Writes versioned feature builds to `out` and publishes the differences between them as a change feed.

    The feed, `feature_change_log`, is plain append-only Parquet, so it can be used as a streaming source. Each commit
    is journaled before its rows are written. Interrupted writes are replayed on restart, and readers deduplicate
    the repeated rows.
    """

    def __init__(self, out: Namespace):
        self._out = out
        self._features = out.table("stored_features")
        self._journal = out.journal("feature_change_log")
        self._write_pending_changes()

    def last_build(self) -> str | None:
        """Return the name of the latest build, or None if there is none."""
        return (self._journal.read() or {}).get("build")

    def add_build(self, cells: DataFrame, build_name: str, grid: Grid) -> int:
        """Write one row per cell as the next table version and return its `commit_version`, starting at 0."""
        previous_commit = self._journal.read() or {"commit_version": -1, "new": None}
        commit = {
            "commit_version": previous_commit["commit_version"] + 1,
            "old": previous_commit["new"],
            "new": write_features(self._out, cells, grid, grouped=True)
            .version()
            .number,
            "build": build_name,
        }
        self._journal.add(commit | {"pending": commit["old"] is not None})
        self._write_pending_changes()
        return commit["commit_version"]

    def _write_pending_changes(self) -> None:
        commit = self._journal.read()
        if commit and commit["pending"]:
            old_snapshot = self._features.read(commit["old"])
            new_snapshot = self._features.read(commit["new"])
            commit_metadata = {
                "commit_version": lit(commit["commit_version"]).cast("long"),
                "committed_at": now(),
            }
            change_rows = changes.feature_changes(
                old_snapshot, new_snapshot, CELL_KEY
            ).withColumns(commit_metadata)
            self._out.append_to_feed("feature_change_log", change_rows)
            self._journal.add(commit | {"pending": False})
