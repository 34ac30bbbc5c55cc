"""A Merkle manifest of a document table: one root that changes with any value, and a proof for every row.

Every row is hashed to a leaf. The leaves of a language, by ascending id, are hashed in runs of ``ARITY`` until one node is left,
its subroot; the subroots of all languages, by language, are hashed in the same way to the root. A row's proof is the
siblings of the nodes on its way up. Whoever holds the row and its proof can compute the root again without the other rows.

**Blocks.** The tree is cut into aligned subtrees of ``BLOCK_LEVELS`` levels. One task builds a block from its leaves, at most
``ARITY ** BLOCK_LEVELS`` of them, and the roots of all blocks are the leaves of the next, far smaller round. So a
language with a third of all rows is as many blocks as it needs.

**Layout.** A block is stored as one array of digests in van Emde Boas order: the upper half of its levels first, then each subtree
below it, every part laid out in the same way. A path from leaf to root touches few memory blocks, whatever
their size. ``address`` finds a node by arithmetic, both when a block is built and when siblings are read.

Nulls in any column have a leaf of their own. Languages come in binary order, null first. Rows with the same id follow each other by
their leaf, and repeated rows are leaves of their own. An empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.texts import read_table
from haulage.operators.keys import with_dense_key
from haulage.session import ensure_checkpoint_dir

BITS = 3
ARITY = 1 << BITS
BLOCK_LEVELS = 4
DIGEST = 64

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(nodes: str) -> str:
    return sha256(nodes.encode()).hexdigest()


def leaf(columns: dict[str, Column]) -> Column:
    """The leaf of a row: the digest of its values, each with its length, so that no two rows read the same."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(columns[c]) for c in COLUMNS]), 256)


def levels(count: int) -> int:
    """How often ``count`` nodes are hashed in runs until one is left."""
    height = 0
    while count > 1:
        count, height = -(-count // ARITY), height + 1
    return height


def nodes_in(height: int) -> int:
    """The nodes of a full subtree with ``height`` levels."""
    return (ARITY ** height - 1) // (ARITY - 1)


def address(height: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of level ``depth`` (0: the root) stand in a subtree with ``height`` levels."""
    if height == 1:
        return np.zeros_like(index)
    top = height // 2
    if depth < top:
        return address(top, depth, index)
    below = BITS * (depth - top)
    return nodes_in(top) + (index >> below) * nodes_in(height - top) + address(height - top, depth - top, index & ((1 << below) - 1))


def build(leaves: list[str], height: int) -> np.ndarray:
    """The subtree over ``leaves`` with ``height`` levels of runs above them; nodes that do not exist are empty."""
    tree = np.full(nodes_in(height + 1), "", f"U{DIGEST}")
    for depth in range(height, -1, -1):
        tree[address(height + 1, depth, np.arange(len(leaves)))] = leaves
        leaves = [digest("".join(leaves[i:i + ARITY])) for i in range(0, len(leaves), ARITY)]
    return tree


def siblings(tree: np.ndarray, height: int, index: int) -> Iterator[tuple[str, str]]:
    """The nodes before and after the path from leaf ``index`` in its runs, level by level upwards."""
    for depth in range(height, 0, -1):
        first = index - index % ARITY
        run = tree[address(height + 1, depth, np.arange(first, first + ARITY))]
        yield "".join(run[:index - first]), "".join(run[index - first + 1:])
        index //= ARITY


def fold(node: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings give."""
    for before, after in path:
        node = digest(before + node + after)
    return node


def _blocks(items: DataFrame, block_levels: int) -> DataFrame:
    """Build the blocks of (part, place, count, node): one row (part, block, count, node, tree) with the root of each."""
    def built(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        count = table["count"][0].as_py()
        tree = build(table["node"].to_pylist(), min(block_levels, levels(count)))
        return pa.table({"part": table["part"][:1], "block": table["block"][:1], "count": table["count"][:1], "node": [str(tree[0])],
                         "tree": pa.array(["".join(x.ljust(DIGEST) for x in tree.tolist())])})

    return (items.withColumn("block", F.shiftright("place", BITS * block_levels)).select("part", "block", "place", "count", "node")
            .groupBy("part", "block").applyInArrow(built, "part bigint, block bigint, count bigint, node string, tree string"))


def _trees(items: DataFrame, block_levels: int) -> list[DataFrame]:
    """The blocks of every round, from the leaves up; the last has one block for each part, whose node is the part's root."""
    ensure_checkpoint_dir(items.sparkSession)
    rounds, size = [], ARITY ** block_levels
    most = items.agg(F.max("count")).first()[0] or 0
    while True:
        rounds.append(_blocks(items, block_levels).checkpoint())
        if most <= size:
            return rounds
        most = -(-most // size)
        items = rounds[-1].select("part", F.col("block").alias("place"), "node",
                                  F.ceil(F.col("count") / size).cast("bigint").alias("count"))


def _siblings_of(places: pa.ChunkedArray, block: pa.Table, block_levels: int) -> tuple[list[list[tuple[str, str]]], list[tuple[str, str]]]:
    """The siblings that each place's path has in its block, and those that all of them have above it."""
    row = block.slice(0, 1).to_pylist()[0]
    tree = np.array([row["tree"][i:i + DIGEST].strip() for i in range(0, len(row["tree"]), DIGEST)], f"U{DIGEST}")
    height = min(block_levels, levels(row["count"]))
    own = [list(siblings(tree, height, i % ARITY ** block_levels)) for i in places.to_pylist()]
    return own, [tuple(x.split("|")) for x in row["path"]]


def _as_text(path: list[tuple[str, str]]) -> list[str]:
    return [f"{before}|{after}" for before, after in path]


def _paths(rounds: list[DataFrame], above: DataFrame, block_levels: int) -> DataFrame:
    """The blocks of the first round, each with its ``path``: the siblings on the way from its root to the end of ``above``.

    ``above`` has (part, path) for the root of each part.
    """
    def passed_on(items: pa.Table, block: pa.Table) -> pa.Table:
        paths, rest = _siblings_of(items["block"], block, block_levels)
        return pa.table({"part": items["part"], "block": items["block"], "path": pa.array([_as_text(x + rest) for x in paths], pa.list_(pa.string()))})

    known = rounds[-1].join(above, "part")
    for lower in reversed(rounds[:-1]):
        items = lower.select("part", "block", F.shiftright("block", BITS * block_levels).alias("upper"))
        paths = (items.groupBy("part", "upper").cogroup(known.groupBy("part", "block"))
                 .applyInArrow(passed_on, "part bigint, block bigint, path array<string>"))
        known = lower.join(paths, ["part", "block"])
    return known


def manifest(docs: DataFrame, received: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Each row's leaf, its language's subroot, the root, and its proof, checked with the text that was ``received``.

    ``folded_root`` is what the received row and the stored siblings give; ``verified`` says whether that is the root. Without
    ``received``, rows are checked as they are.
    """
    docs = docs.select(*[F.col(c) for c in COLUMNS], (docs["text"] if received is None else received).alias("received"))
    own = {c: F.col(c) for c in COLUMNS}
    leaves = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang", leaf(own).alias("node"),
                         leaf(own | {"text": F.col("received")}).alias("received"))
    ranked = with_dense_key(leaves, ["lang", "doc_id", "node"], "rank")
    parts = ranked.groupBy("lang").agg(F.min("rank").alias("part"), F.count("*").alias("count"))  # ``part`` follows the languages' order
    items = (ranked.withColumnRenamed("lang", "own_lang").join(parts, F.col("own_lang").eqNullSafe(F.col("lang")))
             .select("part", (F.col("rank") - F.col("part")).alias("place"), "count", "node", "doc_id", "received"))
    rounds = _trees(items.select("part", "place", "count", "node"), block_levels)

    subroots = with_dense_key(rounds[-1].select("part", "node"), ["part"], "rank").withColumnRenamed("part", "own_part")
    top_items = subroots.select(F.lit(0).cast("bigint").alias("part"), (F.col("rank") - 1).alias("place"),
                                F.lit(subroots.count()).cast("bigint").alias("count"), "node", "own_part")
    top = _trees(top_items.select("part", "place", "count", "node"), block_levels)
    root = next(iter(top[-1].select("node").head(1)), [None])[0]

    def subroot_paths(rows: pa.Table, block: pa.Table) -> pa.Table:
        paths, rest = _siblings_of(rows["place"], block, block_levels)
        return pa.table({"part": rows["own_part"], "subroot": rows["node"], "path": pa.array([_as_text(x + rest) for x in paths], pa.list_(pa.string()))})

    def in_block(rows: DataFrame) -> DataFrame:
        return rows.withColumn("block", F.shiftright("place", BITS * block_levels))

    top_blocks = _paths(top, top[-1].select("part", F.array().cast("array<string>").alias("path")), block_levels)
    above = (in_block(top_items).groupBy("part", "block").cogroup(top_blocks.groupBy("part", "block"))
             .applyInArrow(subroot_paths, "part bigint, subroot string, path array<string>")).checkpoint()

    def proofs(rows: pa.Table, block: pa.Table) -> pa.Table:
        paths, rest = _siblings_of(rows["place"], block, block_levels)
        rest_text = "".join(a + b for a, b in rest)
        return pa.table({
            "part": rows["part"], "doc_id": rows["doc_id"], "leaf": rows["node"],
            "proof_sha256": [digest("".join(a + b for a, b in path) + rest_text) for path in paths],
            "folded_root": [fold(node, path + rest) for node, path in zip(rows["received"].to_pylist(), paths)]})

    proved = (in_block(items).groupBy("part", "block").cogroup(_paths(rounds, above.select("part", "path"), block_levels).groupBy("part", "block"))
              .applyInArrow(proofs, "part bigint, doc_id bigint, leaf string, proof_sha256 string, folded_root string"))
    return proved.join(above.select("part", "subroot"), "part").select(
        "doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"))


def run_tampered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Check the manifest of the documents against copies of which a third, by id, had their text put in lower case."""
    docs = read_table(spark, folder, "documents")
    tampered = F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit(""))) % 3 == 0
    return manifest(docs, F.when(tampered, F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text")))
