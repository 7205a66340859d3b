"""Connected components of a bipartite link table.

Nodes are linked through shared keys (for example voter ids through one
hashed tax number).  Each key first becomes a star: every node of the key is
joined to the key's smallest node, which gives at most one edge per link and
never all pairs of a key.  The node graph is then reduced with the
alternating Large-Star / Small-Star operations of Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii ("Connected Components in MapReduce and
Beyond", SoCC 2014), which turn every component into a star around its
smallest node in O(log² n) rounds:

* Large-Star: every node links its larger neighbours to the smallest node of
  its closed neighbourhood;
* Small-Star: every node links itself and its smaller neighbours to the
  smallest of them.

Each step is one grouped ``min`` (partially aggregated before the shuffle)
and one join.  The edge table of every step is written to the shared
checkpoint folder and read back: the lineage is cut (a lost executor is
recovered from the last step) and the next step plans with fresh size
statistics.  Three folders rotate, so a step never overwrites a table that is
still read (the step's input, or the round's starting edges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.session import work_dir


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.join(smallest, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v"))
    smallest = directed.groupBy("u").agg(F.min("v").alias("m"))
    linked = directed.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (linked.unionByName(smallest.select("u", F.col("m").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())


def connected_components(spark: SparkSession, nodes: DataFrame, links: DataFrame,
                         max_rounds: int = 100, rounds_used: list | None = None) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``links`` has columns ``node`` and
    ``key`` (nodes sharing a key are linked).  Returns ``node``, ``label``.
    Raises when ``max_rounds`` rounds do not converge; the number of rounds
    run is appended to ``rounds_used`` when given.
    """
    links = links.select("node", "key").distinct()
    key_min = links.groupBy("key").agg(F.min("node").alias("v"))
    stars = (links.join(key_min, "key").where(F.col("node") != F.col("v"))
             .select(F.col("node").alias("u"), "v"))
    to_center = edge_components(spark, stars, max_rounds, rounds_used)
    return (nodes.select("node").distinct().join(to_center, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))


def edge_components(spark: SparkSession, edges: DataFrame, max_rounds: int = 100,
                    rounds_used: list | None = None) -> DataFrame:
    """Label the nodes of an edge table ``u``, ``v`` (either direction, repeats allowed).

    Returns ``node``, ``label`` for every node that is not the smallest of its
    component; all other nodes are their own label.
    """
    run = work_dir(spark, "connected_components")
    step = 0

    def materialize(df: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        path = f"{run}/edges-{step % 3}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    edges = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .where(F.col("u") != F.col("v")).distinct())
    for round_no in range(max_rounds + 1):
        if _is_star_forest(edges):
            if rounds_used is not None:
                rounds_used.append(round_no)
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
        large = materialize(_large_star(edges))
        edges = materialize(_small_star(large))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def _is_star_forest(edges: DataFrame) -> bool:
    """Every edge points from a node to a smaller root (a node without a
    parent) and no node has two parents: each component is then a star
    around its smallest node, which is every member's label."""
    # Both conditions in one query, so the edges are computed once (the
    # shared exchange is reused) and one job answers.
    per_node = edges.groupBy("u").count()
    two_parents = per_node.where(F.col("count") > 1).select(F.col("u").alias("x"))
    chained = edges.join(per_node.select(F.col("u").alias("v")), "v", "left_semi").select(
        F.col("v").alias("x"))
    return two_parents.unionByName(chained).limit(1).count() == 0
