"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of n nodes converges in about log2(n) iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest reachable id.

    The smallest node of each component is omitted from the result.
    """
    current_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    current_edges = materialize(current_edges.filter("high <> low").distinct())
    while True:
        node_stats_df = _compute_node_stats(current_edges)
        if node_stats_df.filter("lowest < node AND degree > 1").isEmpty():
            return current_edges.toDF("node", "component")
        current_edges = materialize(
            _small_star(_large_star(current_edges, node_stats_df))
        )


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each node's degree and the minimum id among the node and its neighbours."""
    endpoints_df = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints_df.groupBy("node").agg(
        F.min("low").alias("lowest"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, node_stats_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbours_df = node_stats_df.filter("lowest < node").select(
        col("node").alias("low"), "lowest"
    )
    return lookup_join(edges, min_neighbours_df, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    new_edges = lookup_join(edges, min_neighbours_df, ["high"]).select(
        new_high.alias("high"), col("lowest").alias("low")
    )
    return new_edges.distinct()
