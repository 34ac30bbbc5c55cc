"""Graph search over the route network as iterated DataFrame joins.

Each round is one join of the current frontier with the edge list and one
aggregation, so the work per round grows with the frontier, not with the
whole graph. The loop on the driver only decides whether to run another
round. The de-duplicated edge list is stored once before the first round,
so no round repeats its shuffle. The rows that changed in a round are checkpointed to the shared
checkpoint folder (they are tested for emptiness and then extended, so they
are read twice), and the accumulated state every few rounds, so the plan and
the recomputation after a lost executor do not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.session import ensure_checkpoint_dir

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, step: int = 0) -> DataFrame:
    """Checkpoint ``df`` on every ``CHECKPOINT_EVERY``-th step (step 0 always)."""
    if step % CHECKPOINT_EVERY == 0:
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def fewest_hops(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first search from every source.

    ``sources``: (source, node) start points; ``edges``: (src, dst) directed.
    Returns (source, node, hops) for every node reachable by one or more
    edges, with the fewest edges. A start node appears only when a cycle
    leads back to it.
    """
    edges = _cut(edges.select("src", "dst").distinct())
    frontier = sources.select("source", F.col("node"))
    seen = None
    hops = 0
    while True:
        hops += 1
        reached = (frontier.join(edges, frontier["node"] == edges["src"])
                   .select("source", F.col("dst").alias("node")).distinct())
        new = reached if seen is None else reached.join(seen.select("source", "node"), ["source", "node"], "left_anti")
        new = _cut(new.withColumn("hops", F.lit(hops)))
        if new.isEmpty():
            break
        seen = new if seen is None else _cut(seen.unionByName(new), hops)
        frontier = new.select("source", "node")
    if seen is None:
        spark = sources.sparkSession
        return spark.createDataFrame([], "source string, node string, hops int")
    return seen.select("source", "node", F.col("hops").cast("int"))


def least_cost(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Least total weight from every source along paths of one or more edges.

    ``edges``: (src, dst, weight) with weight >= 0; parallel edges keep the
    least weight. Bellman-Ford relaxation: each round extends only the
    distances that improved in the round before, and stops when none does.
    """
    edges = _cut(edges.groupBy("src", "dst").agg(F.min("weight").alias("weight")))
    first = (sources.join(edges, sources["node"] == edges["src"])
             .groupBy("source", F.col("dst").alias("node")).agg(F.min("weight").alias("cost")))
    best = _cut(first, CHECKPOINT_EVERY)
    changed = best
    step = 0
    while not changed.isEmpty():
        step += 1
        cand = (changed.join(edges, changed["node"] == edges["src"])
                .groupBy("source", F.col("dst").alias("node"))
                .agg(F.min(F.col("cost") + F.col("weight")).alias("cand")))
        better = (cand.join(best, ["source", "node"], "left")
                  .where(F.col("cost").isNull() | (F.col("cand") < F.col("cost")))
                  .select("source", "node", F.col("cand").alias("cost")))
        better = _cut(better)
        best = _cut(best.join(better.select("source", "node"), ["source", "node"], "left_anti")
                    .unionByName(better), step)
        changed = better
    return best


def without_passing_nodes(edges: DataFrame, ends: DataFrame) -> DataFrame:
    """(src, dst, weight) of a smaller network with the same least costs between all nodes in ``ends``.

    ``edges`` hold both directions of every way. A node outside ``ends`` with at most three neighbours is replaced by direct edges between
    them, so the number of edges never grows. Of neighbours that could both go, the one with the lower hash goes first, so half of a long
    chain goes in few rounds. What remains grows with ``ends`` and the junctions, not with all nodes.
    """
    edges = _cut(edges.where("src <> dst").groupBy("src", "dst").agg(F.min("weight").alias("weight")))
    while True:
        turn = F.struct(F.xxhash64("node").alias("hash"), "node").alias("turn")
        passing = (edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("n")).where("n <= 3")
                   .join(ends.select("node"), "node", "left_anti").select("node", turn))
        later = (edges.join(passing.select(F.col("node").alias("src"), F.col("turn").alias("own")), "src")
                 .join(passing.select(F.col("node").alias("dst"), "turn"), "dst").where("turn < own").select(F.col("src").alias("node")))
        gone = _cut(passing.select("node").join(later, "node", "left_anti"))
        if gone.isEmpty():
            return edges
        # At most three neighbours each, so they fit one row.
        around = (edges.join(gone.withColumnRenamed("node", "src"), "src", "left_semi").groupBy("src")
                  .agg(F.collect_list(F.struct("dst", "weight")).alias("ends")))
        direct = (around.select("ends", F.explode("ends").alias("a")).select("a", F.explode("ends").alias("b")).where("a.dst <> b.dst")
                  .select(F.col("a.dst").alias("src"), F.col("b.dst").alias("dst"), (F.col("a.weight") + F.col("b.weight")).alias("weight")))
        kept = (edges.join(gone.withColumnRenamed("node", "src"), "src", "left_anti")
                .join(gone.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst", "weight"))
        edges = _cut(kept.unionByName(direct).groupBy("src", "dst").agg(F.min("weight").alias("weight")))


def nearest_sources(sources: DataFrame, edges: DataFrame, most: int) -> DataFrame:
    """(kind, node, source, cost): the ``most`` nearest sources of each kind for every node, ties in the order of ``source``.

    ``sources``: (kind, source), each a node; ``edges`` hold both directions of every way. A node's nearest sources are among those of its
    neighbours, so no node ever keeps or passes on more than ``most``.
    """
    here = sources.select("kind", "source", F.col("source").alias("node"), F.lit(0).cast("bigint").alias("cost"))
    changed = best = _cut(here)
    order = Window.partitionBy("kind", "node").orderBy("cost", "source")
    while not changed.isEmpty():
        reached = (changed.join(edges, changed["node"] == edges["src"])
                   .select("kind", "source", F.col("dst").alias("node"), (F.col("cost") + F.col("weight")).alias("cost")))
        found = (best.select("kind", "source", "node", "cost", F.col("cost").alias("known"))
                 .unionByName(reached.withColumn("known", F.lit(None).cast("bigint")))
                 .groupBy("kind", "source", "node").agg(F.min("cost").alias("cost"), F.min("known").alias("known"))
                 .withColumn("place", F.row_number().over(order)).where(F.col("place") <= most))
        found = _cut(found.select("kind", "source", "node", "cost", (F.col("known").isNull() | (F.col("cost") < F.col("known"))).alias("new")))
        best = found.drop("new")
        changed = found.where("new").drop("new")
    return best


def without_slower(rides: DataFrame) -> DataFrame:
    """The rides that no other one between the same places beats by leaving no earlier and arriving no later.

    Rides of a pair are compared within a day, and with the best of all later days from a table with one row a day, so
    the busiest route is never sorted in one task.
    """
    rides = rides.groupBy("src", "dst", "leaves").agg(F.min("reaches").alias("reaches")).withColumn("day", F.to_date("leaves"))
    days = rides.groupBy("src", "dst", "day").agg(F.min("reaches").alias("best"))
    later = Window.partitionBy("src", "dst").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("src", "dst", "day", F.min("best").over(later).alias("best_later"))
    same_day = Window.partitionBy("src", "dst", "day").orderBy(F.desc("leaves")).rowsBetween(Window.unboundedPreceding, -1)
    rides = rides.withColumn("best_after", F.min("reaches").over(same_day)).join(days, ["src", "dst", "day"])
    beaten = F.coalesce(F.least("best_after", "best_later") <= F.col("reaches"), F.lit(False))
    return rides.where(~beaten).select("src", "dst", "leaves", "reaches")


def earliest_times(sources: DataFrame, rides: DataFrame) -> DataFrame:
    """(source, node, arrival, direct): the earliest arrival at every node by rides from each source, and by a single ride.

    ``sources``: (source, node, since); ``rides``: (src, dst, leaves, reaches) with ``reaches`` after ``leaves``. A ride can be taken by whoever is at its
    ``src`` when it leaves. A source's own node appears only if rides lead back to it. As in ``least_cost``, each round extends only the
    arrivals that improved in the round before.
    """
    rides = _cut(without_slower(rides))

    def onwards(there: DataFrame) -> DataFrame:
        return (there.join(rides, there["node"] == rides["src"]).where(F.col("leaves") >= F.col("arrival"))
                .groupBy("source", F.col("dst").alias("node")).agg(F.min("reaches").alias("arrival")))

    changed = direct = best = _cut(onwards(sources.withColumnRenamed("since", "arrival")))
    step = 0
    while not changed.isEmpty():
        step += 1
        known = best.select("source", "node", F.col("arrival").alias("known"))
        changed = _cut(onwards(changed).join(known, ["source", "node"], "left").where(F.col("known").isNull() | (F.col("arrival") < F.col("known")))
                       .select("source", "node", "arrival"))
        best = _cut(best.join(changed.select("source", "node"), ["source", "node"], "left_anti").unionByName(changed), step)
    return best.join(direct.select("source", "node", F.col("arrival").alias("direct")), ["source", "node"], "left")


def min_label_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: (node, component) with the smallest node id.

    Label propagation (each node takes the smallest label among itself and
    its neighbours) alternated with pointer jumping (each node takes the
    label of its label), which shortens long chains quickly. Stops when no
    label changes.
    """
    both = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
            .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())
    both = _cut(both)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_m")) \
        .select("node", F.least("node", "_m").alias("label"))
    labels = _cut(labels, CHECKPOINT_EVERY)
    step = 0
    while True:
        step += 1
        spread = (both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("nl").alias("nl")))
        prop = labels.join(spread, "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label"))
        jumped = (prop.join(prop.select(F.col("node").alias("label"), F.col("label").alias("ll")), "label", "left")
                  .select("node", F.least("label", F.coalesce("ll", "label")).alias("label")))
        jumped = _cut(jumped)
        moved = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = jumped
        if moved.isEmpty():
            break
    return labels.select("node", F.col("label").alias("component"))
