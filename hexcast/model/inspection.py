"""Model inspection: error per boosting round and feature importance."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    inline,
    row_number,
    sqrt,
    try_divide,
)

from hexcast.model.scoring import binned
from hexcast.model.trees import BoostedTrees
from hexcast.sources.schemas import create_local_df

_ROUND_SUMS_SCHEMA = "round_no int, rows bigint, squared double, absolute double"


def error_by_round(model: BoostedTrees | None, df: DataFrame, label: str) -> DataFrame:
    """Compute `n_scored`, `rmse` and `mae` on the labelled rows for the model truncated at each `round_no`.

    All rounds are evaluated in a single pass, with each batch pre-aggregated to one row of sums per round.
    """
    last_tree_idx = {
        round_no: tree_idx
        for tree_idx, round_no in enumerate(model.rounds if model else ())
    }
    sums_df = create_local_df(
        df.sparkSession,
        [(round_no, 0, 0.0, 0.0) for round_no in last_tree_idx],
        _ROUND_SUMS_SCHEMA,
    )
    if last_tree_idx:
        scorer = model.scorer
        base_score = model.base_score

        def sum_errors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                actual, *features = batch.columns
                staged = scorer.leaf_values(binned(features, scorer)).cumsum(axis=1)[
                    :, list(last_tree_idx.values())
                ]
                error = staged + (base_score - actual.to_numpy())[:, None]
                yield pa.record_batch(
                    {
                        "round_no": pa.array(last_tree_idx, pa.int32()),
                        "rows": np.full(len(last_tree_idx), batch.num_rows),
                        "squared": np.square(error).sum(axis=0),
                        "absolute": np.abs(error).sum(axis=0),
                    }
                )

        labelled_df = df.dropna(subset=label).select(label, *model.features)
        sums_df = sums_df.unionByName(
            labelled_df.mapInArrow(sum_errors, _ROUND_SUMS_SCHEMA)
        )
    return sums_df.groupBy("round_no").agg(
        F.sum("rows").alias("n_scored"),
        sqrt(try_divide(F.sum("squared"), F.sum("rows"))).alias("rmse"),
        try_divide(F.sum("absolute"), F.sum("rows")).alias("mae"),
    )


def feature_importance(versions: DataFrame, trees: DataFrame) -> DataFrame:
    """Compute `split_count`, `total_gain` and `importance_rank` for every feature in each model's `feature_names`."""
    grouped_nodes = trees.select("model_id", inline("nodes")).groupBy(
        "model_id", "feature"
    )
    stats_df = grouped_nodes.agg(
        count("*").alias("split_count"), F.sum("gain").alias("total_gain")
    )
    features_df = versions.select("model_id", explode("feature_names").alias("feature"))
    importance_df = features_df.join(stats_df, ["model_id", "feature"], "left").fillna(
        0, ["split_count", "total_gain"]
    )
    rank_window = Window.partitionBy("model_id").orderBy(desc("split_count"), "feature")
    return importance_df.withColumn("importance_rank", row_number().over(rank_window))
