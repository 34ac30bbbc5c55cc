"""Edges of an undirected graph whose loss would split it, found in rounds that grow with the logarithm of its size.

1. A **spanning forest** is built by Borůvka's method: every part of the graph takes its smallest edge to another part, until no part
   has any. Edges left out close a cycle.
2. Every edge left out gets a **random label**, and every node the XOR of the labels at it. Over one side of a forest edge, labels of
   edges with both ends there cancel out. What is left is the XOR of the labels that cross, which is zero if
   none does: the forest edge is the only way.
3. Each tree becomes one closed **tour** along both directions of its edges. The far side of an edge is the stretch of the tour between
   its two directions, so its nodes and labels are differences of sums up to the tour's end. Pointer doubling gives these sums.

Labels are 64-bit hashes of the edges' ids, so a wrong answer is less likely than one in 10^9 even for a graph with 10^9 edges.
Every step is a join or an aggregation on single edges or nodes, so neither a long chain nor a place with very many routes ends in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.operators.graph import min_label_components
from haulage.operators.keys import with_dense_key
from haulage.session import ensure_checkpoint_dir, scratch_path


def spanning_forest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edge, src, dst) of a spanning forest, and (node, part) with the tree's smallest node. ``edges`` has unique ids and no loops."""
    ensure_checkpoint_dir(edges.sparkSession)
    parts = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("part", F.col("node")).checkpoint()
    between = edges.select("edge", F.col("src").alias("a"), F.col("dst").alias("b"))  # edges between different parts
    taken = []
    while True:
        between = between.checkpoint()
        if between.isEmpty():
            break
        ends = between.select("edge", F.explode(F.array("a", "b")).alias("part"))
        picked = ends.groupBy("part").agg(F.min("edge").alias("edge")).select("edge").distinct()
        links = between.join(picked, "edge").checkpoint()
        taken.append(links.select("edge"))
        merged = min_label_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).checkpoint()

        def now(column: str) -> DataFrame:
            return merged.select(F.col("node").alias(column), F.col("component").alias(f"new_{column}"))

        between = between.join(now("a"), "a").join(now("b"), "b").where("new_a <> new_b").select(
            "edge", F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        parts = parts.join(now("part"), "part", "left").select("node", F.coalesce("new_part", "part").alias("part")).checkpoint()
    chosen = edges.select("edge").limit(0)
    for links in taken:
        chosen = chosen.unionByName(links)
    return edges.join(chosen, "edge").select("edge", "src", "dst"), parts


def _summed_to_the_end(tour: DataFrame) -> DataFrame:
    """Add to (id, next, steps, label) the sums of ``steps`` and ``label`` (by XOR) from each row to the end of its list.

    Rounds are stored as files: a checkpointed table keeps what Spark has inferred about its columns, which would double every round.
    """
    spark = tour.sparkSession
    while True:
        path = scratch_path(spark, "tour")
        tour.write.parquet(path)
        tour = spark.read.parquet(path)
        if tour.where("next IS NOT NULL").isEmpty():
            return tour
        ahead = tour.select(F.col("id").alias("next"), F.col("next").alias("_next"), F.col("steps").alias("_steps"), F.col("label").alias("_label"))
        tour = tour.join(ahead, "next", "left").select(
            "id", F.col("_next").alias("next"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            F.col("label").bitwiseXOR(F.coalesce("_label", F.lit(0))).alias("label"))


def critical_edges(edges: DataFrame) -> DataFrame:
    """(edge, nodes_cut_off) for each edge of (edge, src, dst) that is the only way between two parts of its graph.

    ``nodes_cut_off`` counts the nodes of the smaller part. Edges have unique ids; their direction doesn't matter, and several may join
    the same nodes.
    """
    edges = edges.where("src <> dst").checkpoint()
    forest, parts = spanning_forest(edges)
    forest = forest.checkpoint()
    spare = edges.join(forest.select("edge"), "edge", "left_anti").select(F.xxhash64("edge").alias("label"), F.explode(F.array("src", "dst")).alias("src"))
    labels = spare.groupBy("src").agg(F.bit_xor("label").alias("label"))

    ways = forest.unionByName(forest.select("edge", F.col("dst").alias("src"), F.col("src").alias("dst")))
    ways = with_dense_key(ways, ["src", "edge"], "id").checkpoint()
    first = ways.groupBy("src").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    # After the way from u to v comes v's next way after the one back to u. A tree's tour ends before the first way of its smallest node.
    back = ways.join(first, "src").select(
        "edge", F.col("src").alias("dst"), F.when(F.col("id") < F.col("last"), F.col("id") + 1).otherwise(F.col("first")).alias("next"))
    starts = first.join(parts.where("node = part").select(F.col("node").alias("src")), "src").select(F.col("first").alias("next"), F.lit(True).alias("start"))
    own = first.join(labels, "src").select(F.col("first").alias("id"), "label")  # a node's label stands on one of its ways
    tour = (ways.join(back, ["edge", "dst"]).join(starts, "next", "left").join(own, "id", "left")
            .select("id", "edge", "src", F.when(F.col("start").isNull(), F.col("next")).alias("next"), F.lit(1).cast("bigint").alias("steps"),
                    F.coalesce("label", F.lit(0)).alias("label"))).checkpoint()
    sums = _summed_to_the_end(tour.select("id", "next", "steps", "label")).select("id", "steps", F.col("label").alias("rest"))
    sides = tour.select("id", "edge", "src", "label").join(sums, "id").groupBy("edge").agg(
        F.bit_xor(F.col("label").bitwiseXOR(F.col("rest"))).alias("crossing"), F.min("src").alias("node"),
        ((F.max("steps") - F.min("steps") + 1) / 2).cast("bigint").alias("side"))
    sizes = parts.groupBy("part").agg(F.count("*").alias("nodes"))
    return (sides.where("crossing = 0").join(parts, "node").join(sizes, "part")
            .select("edge", F.least("side", F.col("nodes") - F.col("side")).alias("nodes_cut_off")))
