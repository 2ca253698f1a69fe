"""Model registry backed by a few small tables in a namespace.

`model_versions` has one row per model and `model_trees` one per tree. `model_lookups` maps each model to its feature
table, and `model_aliases` records the Champion version of each model name. If those two are absent, features default
to the cell feature table and the highest version is the Champion.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, when

from hexcast.domain import CELL_KEY, CELL_MODEL
from hexcast.model.trees import BoostedTrees, Node
from hexcast.sources import Namespace, in_few_files
from hexcast.sources.schemas import (
    TABLE_SCHEMAS,
    get_declared_schema,
    create_local_df,
    create_empty_df,
)

CHAMPION = "Champion"
LOGGED_METRICS = ("val_rmse", "val_mae", "val_r2")

# Loaded models are sent to every task, so a large registry is loaded in groups of about this many trees and models.
TREES_PER_GROUP = 5_000
MODELS_PER_GROUP = 32


@dataclass(frozen=True)
class FeatureLookup:
    """A model's feature table and lookup key, so callers only need to supply keys."""

    table_name: str = "stored_features"
    lookup_key: str = CELL_KEY


@dataclass(frozen=True)
class RegisteredModel:
    """A model loaded from the registry. If it was not found, `version` and `trees` are None and it predicts null."""

    version: int | None = None
    trees: BoostedTrees | None = None
    lookup: FeatureLookup = FeatureLookup()


def version_number() -> Column:
    """Cast the `model_version` string to an integer so versions sort numerically (10 after 9)."""
    return col("model_version").cast("int")


def champion_version(versions_df: DataFrame) -> DataFrame:
    """Return the highest version of each model name with its id and logged metrics, plus the `version_count`."""
    entry = struct(
        version_number().alias("champion_version"), "model_id", *LOGGED_METRICS
    )
    latest_df = versions_df.groupBy("model_name").agg(
        F.max(entry).alias("entry"), count("*").alias("version_count")
    )
    return latest_df.select("model_name", "entry.*", "version_count")


def trees_to_dataframe(
    spark: SparkSession, model: BoostedTrees, model_id: int, first_tree_id: int = 1
) -> DataFrame:
    """Convert a model's trees to a DataFrame with the `model_trees` schema."""
    indexed_trees = enumerate(zip(model.rounds, model.trees), first_tree_id)
    rows = [
        (tree_id, model_id, round_no, nodes)
        for tree_id, (round_no, nodes) in indexed_trees
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["model_trees"])


class ModelRegistry:
    """Loads, registers and promotes the models in a namespace.

    Reads fall back to the optional `starts_from` namespace for tables that do not exist in `namespace` yet.
    """

    def __init__(self, namespace: Namespace, starts_from: Namespace | None = None):
        self._namespace = namespace
        self._homes = [namespace, starts_from] if starts_from else [namespace]

    def champion_entry(self, name: str = CELL_MODEL) -> Row | None:
        """Return the `model_versions` row for the named model's Champion, if any."""
        versions_df = self._read("model_versions").filter(col("model_name") == name)
        if self._home_of("model_aliases"):
            aliases_df = self._read("model_aliases").filter(col("alias") == CHAMPION)
            versions_df = versions_df.join(aliases_df, "model_id", "left_semi")
        return versions_df.orderBy(version_number().desc(), desc("model_id")).first()

    def champion(self, name: str = CELL_MODEL) -> RegisteredModel:
        """Load the Champion version of the named model."""
        return self._load(self.champion_entry(name))

    def load(self, name: str, version: int | None) -> RegisteredModel:
        """Load a specific version of the named model."""
        condition = (col("model_name") == name) & (version_number() == version)
        return self._load(self._read("model_versions").filter(condition).first())

    def load_in_groups(self) -> Iterator[dict[int, BoostedTrees]]:
        """Yield all registered models in groups of bounded size, keyed by model id."""
        tree_counts_df = self._read("model_trees").groupBy("model_id").count()
        versions_df = (
            self._read("model_versions")
            .join(tree_counts_df, "model_id", "left")
            .fillna(0, ["count"])
        )
        group, num_trees = [], 0
        for entry in versions_df.toLocalIterator():
            if group and (
                num_trees + entry["count"] > TREES_PER_GROUP
                or len(group) == MODELS_PER_GROUP
            ):
                yield self._trees_of(group)
                group, num_trees = [], 0
            group.append(entry.asDict())
            num_trees += entry["count"]
        if group:
            yield self._trees_of(group)

    def next_version(self, name: str) -> int:
        """Return the next version number for the named model."""
        return self._next(
            "model_versions", when(col("model_name") == name, version_number())
        )

    def register(
        self,
        name: str,
        model: BoostedTrees,
        lookup: FeatureLookup,
        metrics: Mapping[str, float],
    ) -> int:
        """Register a model as the next version of `name` and return that version. Older versions are retained.

        The `model_versions` row is written last and commits the registration. Any rows left under the same model id
        by an interrupted attempt are overwritten by the next one.
        """
        spark = self._namespace.spark
        model_id = self._next("model_versions", col("model_id"))
        version = self.next_version(name)
        entry = (
            model_id,
            name,
            str(version),
            datetime.now(UTC),
            list(model.features),
            model.base_score,
        )
        metric_values = tuple(metrics.get(metric) for metric in LOGGED_METRICS)
        new_rows_by_table = {
            "model_trees": trees_to_dataframe(
                spark, model, model_id, self._next("model_trees", col("tree_id"))
            ),
            "model_lookups": create_local_df(
                spark, [(model_id, *astuple(lookup))], TABLE_SCHEMAS["model_lookups"]
            ),
            "model_versions": create_local_df(
                spark, [entry + metric_values], TABLE_SCHEMAS["model_versions"]
            ),
        }
        for table, new_df in new_rows_by_table.items():
            existing_df = self._read(table).filter(col("model_id") != model_id)
            self._namespace.table(table).replace(
                in_few_files(existing_df.unionByName(new_df))
            )
        return version

    def adopt(self) -> None:
        """Copy the tables still read from `starts_from` into this namespace, so jobs do not need the fallback."""
        if self._home_of("model_versions") is not self._namespace:
            for table in (
                "model_trees",
                "model_lookups",
                "model_aliases",
                "model_versions",
            ):
                if self._home_of(table):
                    self._namespace.table(table).replace(self._read(table))

    def promote_highest(self) -> DataFrame:
        """Point each model's Champion alias at its highest version, regardless of metrics, and return the aliases."""
        aliases_df = champion_version(self._read("model_versions")).withColumn(
            "alias", lit(CHAMPION)
        )
        return self._namespace.table("model_aliases").replace(aliases_df).read()

    def _home_of(self, table: str) -> Namespace | None:
        return next(
            (namespace for namespace in self._homes if namespace.has(table)), None
        )

    def _read(self, table: str) -> DataFrame:
        source = self._home_of(table)
        return (
            source.read(table)
            if source
            else create_empty_df(self._namespace.spark, get_declared_schema(table))
        )

    def _next(self, table: str, sequence_col: Column) -> int:
        return (self._read(table).agg(F.max(sequence_col)).first()[0] or 0) + 1

    def _load(self, entry: Row | None) -> RegisteredModel:
        if entry is None:
            return RegisteredModel()
        lookup = None
        if self._home_of("model_lookups"):
            lookups_df = self._read("model_lookups").filter(
                col("model_id") == entry.model_id
            )
            lookup = lookups_df.select("table_name", "lookup_key").first()
        trees = self._trees_of([entry.asDict()])[entry.model_id]
        return RegisteredModel(
            int(entry.model_version),
            trees,
            FeatureLookup(*lookup) if lookup else FeatureLookup(),
        )

    def _trees_of(self, entries: Sequence[dict]) -> dict[int, BoostedTrees]:
        condition = col("model_id").isin([entry["model_id"] for entry in entries])
        tree_rows = self._read("model_trees").filter(condition).toArrow().to_pylist()
        rounds = defaultdict(list)
        trees = defaultdict(list)
        for row in sorted(tree_rows, key=lambda row: (row["round_no"], row["tree_id"])):
            rounds[row["model_id"]].append(row["round_no"])
            trees[row["model_id"]].append([Node(**node) for node in row["nodes"]])
        return {
            entry["model_id"]: BoostedTrees(
                entry["feature_names"],
                entry["base_score"],
                trees[entry["model_id"]],
                rounds[entry["model_id"]],
            )
            for entry in entries
        }
