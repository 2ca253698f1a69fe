"""Distributed connected components on Spark DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from hexcast.llm.frames import checkpoint_to_scratch


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `id` in a two-column edge list with the minimum id of its `component`, omitting that minimum node.

    Each iteration links a node's other neighbours to its smallest neighbour and points each node at its grandparent
    (pointer jumping), until only star graphs remain. Long paths halve with each iteration. Iterations use partial
    aggregates and joins of checkpointed tables, whose skewed keys Spark splits, so no task has to hold an entire
    component, however large.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(col(src) != col(dst))
    edges = checkpoint_to_scratch(
        edges.select(greatest(src, dst).alias("id"), least(src, dst).alias("component"))
    )
    while True:
        parents = checkpoint_to_scratch(
            edges.groupBy("id").agg(F.min("component").alias("parent"))
        )
        joined = edges.join(parents, "id").join(
            parents.toDF("component", "above"), "component", "left"
        )
        is_parent = col("component") == col("parent")
        endpoints = when(is_parent, col("id")).otherwise(col("parent")), coalesce(
            "above", "component"
        )
        edges = checkpoint_to_scratch(
            joined.groupBy(
                greatest(*endpoints).alias("id"), least(*endpoints).alias("component")
            ).agg(bool_or(~is_parent | col("above").isNotNull()).alias("moved"))
        )
        converged = edges.filter("moved").count() == 0
        edges = edges.filter(col("id") != col("component")).drop("moved")
        if converged:
            return edges
