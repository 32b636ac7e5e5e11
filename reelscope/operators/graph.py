"""Connected components and PageRank using joins and aggregations, so no task holds a full adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from reelscope.operators.joins import join_summary
from reelscope.sources.scratch import truncate_lineage, materialize

LINKS_PER_SHARD = 50_000
_STEPS_PER_CHECKPOINT = 5


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run a large-star step followed by a small-star step. Neither adds edges or changes connectivity."""
    large_star_df = join_summary(edges, _min_neighbours(edges, "low"), "low", "left")
    large_star_df = large_star_df.selectExpr("high", "coalesce(smallest, low) AS low")
    small_star_df = join_summary(
        large_star_df, _min_neighbours(large_star_df, "high"), "high"
    )
    return small_star_df.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(points_down) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given edges with `low` < `high`.

    Root nodes have no row of their own. Implements Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of iterations grows logarithmically with the length of the longest path.
    """
    edges = materialize(edges.select("high", "low"))
    while not _is_star_forest(edges):
        edges = materialize(_contract_stars(edges))
    return edges.selectExpr("high AS node", "low AS root")


def pagerank(edges: DataFrame, num_iterations: int, damping: float) -> DataFrame:
    """Compute the `degree` and PageRank `value` of each `node` from undirected edges (`low`, `high`, `weight`).

    The edges are partitioned once and cached, so each iteration shuffles only the ranks. The edges of a
    high-degree node are split into shards, and its rank is replicated to each shard.
    """
    directed_edges = materialize(edges).selectExpr(
        "stack(2, low, high, high, low) AS (node, neighbour)", "weight"
    )
    degrees = directed_edges.groupBy("node").agg(
        count("*").alias("degree"), F.sum("weight").alias("strength")
    )
    # Materialize to make the generated ids stable, so iterations can shuffle numeric ids instead of names.
    nodes = materialize(
        degrees.selectExpr(
            "*",
            "monotonically_increasing_id() AS id",
            f"ceil(degree / {LINKS_PER_SHARD}) AS shards",
        )
    )
    transitions = (
        directed_edges.join(nodes, "node")
        .selectExpr(
            "id",
            "pmod(xxhash64(neighbour), shards) AS shard",
            "neighbour",
            "weight / strength AS share",
        )
        .join(
            nodes.selectExpr(
                "node AS neighbour", "id AS target", "shards AS target_shards"
            ),
            "neighbour",
        )
        .drop("neighbour")
        .repartition("id", "shard")
        .sortWithinPartitions("id", "shard")
        .persist()
    )
    uniform_rank = 1 / max(nodes.count(), 1)
    updated_rank = (1 - damping) * uniform_rank + damping * F.sum(
        col("value") * col("share")
    )
    try:
        # Populate the cache first, otherwise the planner cannot see its partitioning.
        transitions.count()
        ranks = nodes.select("id", "shards", lit(uniform_rank).alias("value"))
        for iteration in range(1, num_iterations + 1):
            shard_ranks = ranks.selectExpr(
                "id", "explode(sequence(0, shards - 1)) AS shard", "value"
            )
            contributions = transitions.join(
                shard_ranks.hint("merge"), ["id", "shard"]
            ).groupBy("target", "target_shards")
            ranks = contributions.agg(updated_rank).toDF("id", "shards", "value")
            if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == num_iterations:
                ranks = truncate_lineage(ranks)
    finally:
        transitions.unpersist()
    return nodes.join(ranks, "id").select("node", "degree", "value")
