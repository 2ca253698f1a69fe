"""Model serving state: a published feature snapshot and a pinned model version."""

from pyspark.sql import DataFrame

from hexcast.domain import CELL_KEY, CELL_MODEL
from hexcast.model.registry import ModelRegistry, RegisteredModel
from hexcast.operators.changes import with_initial_version
from hexcast.operators.joins import prefilter_by_batch
from hexcast.sources import Namespace
from hexcast.sources.table import range_partition_by_key


class Deployment:
    """Manages the serving state stored in `namespace` for a model in `registry`."""

    def __init__(
        self,
        namespace: Namespace,
        registry: ModelRegistry,
        model_name: str = CELL_MODEL,
    ):
        self.features = namespace.table("online_features")
        self._served = namespace.journal("served_model")
        self._registry = registry
        self._model_name = model_name

    def publish_snapshot(self, features_df: DataFrame) -> None:
        """Overwrite the online feature table, range-partitioned by key for lookups."""
        partitioned_df = range_partition_by_key(
            with_initial_version(features_df), [CELL_KEY]
        )
        self.features.replace(
            partitioned_df, [CELL_KEY], "Cell features laid out for lookups by key."
        )

    def features_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the online features, prefiltered for a lookup of the `cell_id` values in `keys_df`."""
        return prefilter_by_batch(self.features.read(), keys_df, CELL_KEY)

    def serve_champion(self) -> None:
        """Pin the current Champion, unless it is already being served."""
        entry = self._registry.champion_entry(self._model_name)
        version = int(entry.model_version) if entry else None
        if version != self.served_version():
            self._served.add({"model_name": self._model_name, "version": version})

    def served_version(self) -> int | None:
        """Return the pinned version, if any. A newer Champion is not served until `serve_champion` is called."""
        return (self._served.read() or {}).get("version")

    def served_model(self) -> RegisteredModel:
        """Load the pinned model version."""
        return self._registry.load(self._model_name, self.served_version())
