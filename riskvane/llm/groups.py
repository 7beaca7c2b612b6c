"""Skew-tolerant operations on groups of rows, where one group may hold a large share of the table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskvane.storage.scratch import materialize


def join_group_aggregate(
    df: DataFrame, aggregates: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join each row to the aggregate of its group.

    A window would put a whole group in one task, and so would a join that reuses the partitioning of the
    aggregation. Rebalancing the aggregates lets adaptive execution split a skewed key across many tasks.
    """
    return df.join(aggregates.hint("rebalance"), key, how)


def partition_into_tiles(
    df: DataFrame,
    group_col: str,
    block: Column,
    num_partners: Column,
    *payload_cols: str
) -> DataFrame:
    """Replicate each row to the tiles that pair its `block` with the first `num_partners` blocks of its group.

    The rows of a `tile` are contiguous within one partition. Their `side` is -1 or 1, or 0 when a block is
    paired with itself. A task therefore holds only two blocks at a time, regardless of group size.
    """
    own_block = F.col("own")
    other_block = F.col("other")
    block_pairs = df.withColumns(
        {"own": block, "other": F.explode(F.sequence(F.lit(0), num_partners - 1))}
    )
    tile_key = F.struct(
        group_col, F.least(own_block, other_block), F.greatest(own_block, other_block)
    ).cast("string")
    tiles = block_pairs.select(
        tile_key.alias("tile"),
        F.signum(own_block - other_block).alias("side"),
        *payload_cols
    )
    return tiles.repartition("tile").sortWithinPartitions("tile")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute connected components from edges between nodes `a` and `b` of any orderable type.

    Returns each `node` with the smallest node reachable from it as `component`, omitting the smallest nodes
    themselves. Each iteration makes every node's smallest neighbour its parent and moves the edges to the
    parents of their endpoints, until only star graphs remain (Liu and Tarjan, 2019). Paths shorten by a
    constant factor per iteration, and the edge count never grows.
    """
    edges = input_edges.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    )
    edges = materialize(edges)
    while True:
        parents = edges.groupBy("node").agg(F.min("component").alias("parent"))
        edges_with_parent = join_group_aggregate(edges, parents, "node")
        upper = F.when(F.col("component") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        lower = F.coalesce("lower_parent", "component")
        edges = materialize(
            join_group_aggregate(
                edges_with_parent,
                parents.toDF("component", "lower_parent"),
                "component",
                "left",
            )
            .filter(upper != lower)
            .groupBy(
                F.greatest(upper, lower).alias("upper"),
                F.least(upper, lower).alias("lower"),
            )
            .agg(
                F.max((upper != F.col("node")) | (lower != F.col("component"))).alias(
                    "moved"
                )
            )
            .toDF("node", "component", "moved")
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
