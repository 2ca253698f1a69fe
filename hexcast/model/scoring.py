"""Model inference on DataFrames. Rows are scored in Arrow batches within their existing partitions."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit

from hexcast.model.registry import RegisteredModel
from hexcast.model.trees import BoostedTrees, Scorer, to_bins
from hexcast.operators.joins import lookup_features


def binned(columns: Iterable[pa.Array], scorer: Scorer) -> np.ndarray:
    """Convert a batch of numeric feature columns to the bin indices that `scorer` expects."""
    return to_bins(
        [column.to_numpy(zero_copy_only=False) for column in columns], scorer.borders
    )


def predict(
    model: BoostedTrees | None, within: str | None = None, where: Column | None = None
) -> Column:
    """Return a prediction column, reading features by name from top-level columns or from the `within` struct.

    Null features follow each split's default direction. The prediction is null, and no trees are evaluated, if the
    model is None, the struct is null, or the row does not satisfy `where`.
    """
    if model is None:
        return lit(None).cast("double")
    scorer = model.scorer
    base_score = model.base_score

    @arrow_udf("double")
    def boosted_trees(*columns: pa.Array) -> pa.Array:
        mask, *features = columns
        scores = base_score + scorer.total(
            binned((feature.filter(mask) for feature in features), scorer)
        )
        return pc.replace_with_mask(
            pa.nulls(len(mask), pa.float64()), mask, pa.array(scores)
        )

    should_score = lit(True) if where is None else where
    if within is None:
        return boosted_trees(should_score, *model.features)
    return boosted_trees(
        should_score & isnotnull(within),
        *(f"{within}.{name}" for name in model.features),
    )


def score_batch(
    model: RegisteredModel, keys_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Add the features, `has_features` and `prediction` to `keys_df`. Unmatched keys get a null prediction."""
    joined_df = lookup_features(keys_df, features_df, model.lookup.lookup_key)
    return joined_df.withColumn(
        "prediction", predict(model.trees, where=col("has_features"))
    )


def score_repeated_keys(
    model: RegisteredModel,
    keys_df: DataFrame,
    features_df: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add `has_features` and `prediction` to rows with duplicate keys, scoring each distinct key once.

    `keys_df` is scanned twice. See `lookup_features` for `spread_by`.
    """
    key = model.lookup.lookup_key
    matched_df = features_df.join(keys_df.select(key).distinct(), key, "left_semi")
    return lookup_features(
        keys_df,
        matched_df.select(key, predict(model.trees).alias("prediction")),
        key,
        spread_by,
    )
