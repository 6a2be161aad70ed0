"""Connected components of undirected graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node in the edge list `(a, b)` with `component`, the ID of a representative node in its component.

    Each iteration merges nodes into a neighbour chosen by a reseeded hash, which shrinks the graph by a constant factor
    regardless of topology (randomised contraction; Bögeholz, Brand and Todor, 2020). The iteration count is therefore
    logarithmic in the longest path, and no component is ever collected in a single task. Nodes whose only edge
    is a self-loop are omitted.
    """
    contractions: list[DataFrame] = []
    edges_df = _materialize_edges(edges_df)
    while not edges_df.isEmpty():
        contraction_df = materialize(
            _merge_neighbours(edges_df, seed=len(contractions))
        )
        contractions.append(contraction_df)
        relabelled_df = edges_df.withColumn("edge", F.xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            relabelled_df = _relabel(
                relabelled_df,
                endpoint,
                contraction_df,
                spread_by="edge",
                keys_like=edges_df,
            )
        edges_df = _materialize_edges(relabelled_df)

    if not contractions:
        return edges_df.toDF("node", "component")
    labels_df = contractions.pop()
    for contraction_df in reversed(contractions):
        labels_df = materialize(
            _relabel(
                contraction_df,
                "component",
                labels_df,
                spread_by="node",
                keys_like=contraction_df,
            )
        )
    return labels_df


def with_components(
    nodes_df: DataFrame, edges_df: DataFrame, node_col: str
) -> DataFrame:
    """Add `component` to a DataFrame with one row per node. An isolated node is its own component."""
    labels_df = connected_components(edges_df).withColumnRenamed("node", node_col)
    return nodes_df.join(labels_df, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def build_star_edges(
    memberships_df: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Connect nodes with the same `group_col` value to the group's minimum node, rather than building all pairs."""
    hubs_df = (
        memberships_df.groupBy(group_col)
        .agg(F.min(node_col).alias("b"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    return skew_join(memberships_df, hubs_df, group_col, spread_by=node_col).select(
        F.col(node_col).alias("a"), "b"
    )


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    no_self_loops_df = edges_df.filter(F.col("a") != F.col("b"))
    return materialize(
        no_self_loops_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _merge_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour or that node's min-hash neighbour, whichever has the lower hash."""

    def hash_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"), F.col(node_col).alias("id")
        )

    symmetric_edges_df = (
        edges_df.select("a", "b")
        .union(edges_df.select("b", "a"))
        .toDF("node", "neighbour")
    )
    min_neighbours_df = symmetric_edges_df.groupBy("node").agg(
        F.min(hash_sort_key("neighbour"))["id"].alias("first")
    )
    two_hop_df = skew_join(
        min_neighbours_df,
        min_neighbours_df.toDF("first", "second"),
        "first",
        spread_by="node",
    )
    return two_hop_df.select(
        "node",
        F.least(hash_sort_key("first"), hash_sort_key("second"))["id"].alias(
            "component"
        ),
    )


def _relabel(
    df: DataFrame,
    node_col: str,
    labels_df: DataFrame,
    spread_by: str,
    keys_like: DataFrame,
) -> DataFrame:
    """Replace the nodes in `node_col` with their component labels, leaving unlabelled nodes unchanged."""
    mapping_df = labels_df.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    joined_df = skew_join(
        df, mapping_df, node_col, "left", spread_by=spread_by, keys_like=keys_like
    )
    return joined_df.withColumn(node_col, F.coalesce("_label", node_col)).select(
        df.columns
    )
