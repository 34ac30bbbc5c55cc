"""The prefix trie of conversations: which openings they share, how often, and what a shared prompt cache saves.

A node at depth d is a distinct sequence of d turns (role and text); the root has none. Its members are the
conversations that begin with it.

**Turn ids.** A turn is two 64-bit hashes of its place, role and text, so texts don't leave the first stage. The
XOR of a sequence's ids names the node. A conversation is cut into bands of ``BAND_TURNS`` turns, each with
the name of the node before it, so a conversation of any length is a number of short rows.

**Range shards.** Bands are dealt out in the order of their turn ids, then by conversation. Copies of one
conversation, however many, so fall into as many shards as they need. Each shard also gets the last band of the shard
before it.

**Matrices.** A shard pads its bands to a matrix of turn ids and sorts the rows with ``lexsort``. Columns in which
a row differs from the row before it, OR-accumulated from left to right, mark where nodes start, and ``reduceat`` adds
up every depth. All columns of the result are sums or minima over rows:

- a row that doesn't start a node saves the node's last text there and in every node above;
- bands that go on sort before those that end, so a node is childless if a band that ends there starts it.

**Recombination.** Nodes at the edges of shards come in parts, which one aggregation adds up. Later bands of a
long conversation add their sums to the nodes of its earlier ones in the same aggregation.

The digest of a node's conversation ids must be taken over all of them in order. Shards write their ids as one text
each, and a single task streams a node's texts through the hash with bounded memory.

Null turns stand first; a null role or text is empty. Turns with the same number follow by role, then by a hash of
their text, and repeated rows are turns of their own. Rows without a conversation id belong to no conversation and are
left out. An empty table has no nodes.
"""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.llm.texts import read_table
from haulage.operators.keys import with_dense_key
from haulage.session import ensure_checkpoint_dir

BAND_TURNS = 32
#: Bands that a shard holds on average.
SHARD_BANDS = 50_000

#: A conversation takes up to ``OPENING_TURNS`` turns from the first one of its block of ``BLOCK`` ids.
BLOCK = 100
OPENING_TURNS = 5

PAD = np.iinfo(np.int64).max
NO_IDS = sha256(b"").hexdigest()

PARTS = ("depth bigint, a bigint, b bigint, up_a bigint, up_b bigint, conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint, ends_sha256 string, ids string, path array<bigint>, above boolean")


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, at, n_turns, a, b, chars): each turn's place in its conversation from 0, two hashes and its length."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"), F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), text, role).alias("b"), F.length(text).cast("bigint").alias("chars"))
    ranked = with_dense_key(rows, ["conv_id", "turn", "role", "a", "b"], "rank")
    sizes = ranked.groupBy("conv_id").agg(F.min("rank").alias("first"), F.count("*").alias("n_turns"))
    return ranked.join(sizes, "conv_id").select("conv_id", (F.col("rank") - F.col("first")).alias("at"), "n_turns", "a", "b", "chars")


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """Give each conversation the opening of the first one in its block of ids, in place of as many turns of its own.

    How many turns that is, from none to ``OPENING_TURNS``, follows from the conversation's id. A missing or shorter first
    conversation gives what it has, so a conversation may keep no turn; it then has one row without a place.
    """
    convs = turns.select("conv_id", "n_turns").distinct().select(
        "conv_id", "n_turns", (F.crc32(F.col("conv_id").cast("string")) % (OPENING_TURNS + 1)).alias("wanted"),
        (F.col("conv_id") - F.col("conv_id") % BLOCK).alias("block"))
    firsts = convs.where(F.col("conv_id") == F.col("block")).select("block", F.col("n_turns").alias("held"))
    convs = convs.join(firsts, "block", "left").withColumn("given", F.least("wanted", F.coalesce("held", F.lit(0))))
    openings = turns.where((F.col("conv_id") % BLOCK == 0) & (F.col("at") < OPENING_TURNS)).select(
        F.col("conv_id").alias("block"), "at", "a", "b", "chars")
    given = convs.join(openings, "block").where("at < given").select("conv_id", "at", "a", "b", "chars")
    kept = turns.join(convs.drop("n_turns"), "conv_id").where("at >= wanted").select(
        "conv_id", (F.col("at") - F.col("wanted") + F.col("given")).alias("at"), "a", "b", "chars")
    none = convs.where("given = 0 AND n_turns <= wanted").select(
        "conv_id", *[F.lit(None).cast("bigint").alias(c) for c in ("at", "a", "b", "chars")])
    return given.unionByName(kept).unionByName(none)


def _bands(turns: DataFrame) -> DataFrame:
    """(conv_id, band, a, b, ids, chars, ends): the root and turns of each conversation in rows of ``BAND_TURNS``.

    ``a`` and ``b`` name the node before the band, ``ids`` holds both hashes of each turn, and ``ends`` marks the last band.
    """
    def placed(lane: str) -> Column:
        return F.shiftright(F.xxhash64("depth", lane), 1)  # never as great as the padding

    deep = (turns.where("at IS NOT NULL").select("conv_id", (F.col("at") + 1).alias("depth"), "a", "b", "chars")
            .select("conv_id", "depth", placed("a").alias("a"), placed("b").alias("b"), "chars"))
    roots = turns.select("conv_id").distinct().select("conv_id", *[F.lit(0).cast("bigint").alias(c) for c in ("depth", "a", "b", "chars")])
    band = F.floor(F.col("depth") / BAND_TURNS).cast("bigint")
    rows = deep.unionByName(roots).groupBy("conv_id", band.alias("band")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "a", "b", "chars"))).alias("turns"), F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b"))
    before = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(
        "conv_id", "band", F.coalesce(F.bit_xor("all_a").over(before), F.lit(0)).alias("a"),
        F.coalesce(F.bit_xor("all_b").over(before), F.lit(0)).alias("b"),
        F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("ids"), F.col("turns.chars").alias("chars"),
        F.lead("band").over(Window.partitionBy("conv_id").orderBy("band")).isNull().alias("ends"))


def _sharded(bands: DataFrame) -> DataFrame:
    """Deal the bands out by the order of their turn ids, each shard with the last band of the one before (``extra``)."""
    ensure_checkpoint_dir(bands.sparkSession)
    bands = bands.checkpoint()
    order = [F.col("band"), F.col("a"), F.col("b"), F.concat("ids", F.array(F.lit(int(PAD)))), F.col("ends"), F.col("conv_id")]
    dealt = (bands.repartitionByRange(max(1, math.ceil(bands.count() / SHARD_BANDS)), *order)
             .withColumn("shard", F.spark_partition_id()).withColumn("extra", F.lit(False)).checkpoint())
    lasts = dealt.groupBy("shard").agg(F.max(F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)], "ids", "chars")).alias("last"))
    edges = lasts.select(F.lead("shard").over(Window.orderBy("shard")).alias("shard"), F.col("last.o5").alias("conv_id"),
                         F.col("last.o0").alias("band"), F.col("last.o1").alias("a"), F.col("last.o2").alias("b"), "last.ids", "last.chars",
                         F.col("last.o4").alias("ends"), F.lit(True).alias("extra")).where("shard IS NOT NULL")
    return dealt.unionByName(edges)


def _matrix(column: pa.ChunkedArray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """A column of lists as rows padded to one width, and their lengths."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.full((len(lengths), int(lengths.max())), pad, np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out, lengths


def shard_nodes(table: pa.Table) -> pa.Table:
    """The parts of all nodes that a shard of bands holds, as ``PARTS`` says."""
    ids, lengths = _matrix(table["ids"], PAD)
    chars, lengths = _matrix(table["chars"], 0)
    band, a, b, conv = (table[c].to_numpy() for c in ("band", "a", "b", "conv_id"))
    ends, real = table["ends"].to_numpy(), ~table["extra"].to_numpy()
    order = np.lexsort((conv, ends, *ids.T[::-1], b, a, band))
    ids, chars, lengths, band, a, b, conv, ends, real = (x[order] for x in (ids, chars, lengths, band, a, b, conv, ends, real))
    rows, width = chars.shape
    present = np.arange(width) < lengths[:, None]

    changed = np.ones((rows, width), bool)
    changed[1:] = (ids[1:] != ids[:-1]).reshape(rows - 1, width, 2).any(axis=2)
    changed[1:, 0] |= (band[1:] != band[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    np.logical_or.accumulate(changed, axis=1, out=changed)

    lanes = np.where(present[:, :, None], ids.reshape(rows, width, 2), 0)
    names = np.bitwise_xor.accumulate(np.concatenate([np.stack([a, b], axis=1)[:, None], lanes], axis=1), axis=1)
    saved = np.cumsum(np.where(present & ~changed & real[:, None], chars, 0)[:, ::-1], axis=1)[:, ::-1]
    last = np.arange(rows), lengths - 1
    leaf = (real & ends & changed[last]).astype(np.int64)
    starts_child = np.zeros((rows, width), np.int64)
    starts_child[:, :-1] = (present & changed & real[:, None])[:, 1:]
    least = np.where(real, conv, PAD)
    depth = band * BAND_TURNS

    parts = []
    for j in range(width):
        at = np.flatnonzero(present[:, j])
        first = np.flatnonzero(changed[at, j])
        sums = [np.add.reduceat(x[at], first) for x in (real.astype(np.int64), starts_child[:, j], leaf, saved[:, j])]
        some = sums[0] > 0
        node = at[first][some]
        parts.append([depth[node] + j, *names[node, j + 1].T, *names[node, j].T, np.minimum.reduceat(least[at], first)[some],
                      *[x[some] for x in sums]])
    columns = [pa.array(np.concatenate(x)) for x in zip(*parts)]
    schema = pa.schema([(name, {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}.get(kind, pa.list_(pa.int64())))
                        for name, kind in (x.split() for x in PARTS.split(", "))])

    def part(**values) -> pa.Table:
        count = len(next(iter(values.values())))
        return pa.table([pa.array(values[f.name], f.type) if f.name in values else pa.nulls(count, f.type) for f in schema], schema)

    nodes = part(**dict(zip(schema.names, columns)))

    # The conversations that end at a node follow each other. Runs at the edges of the shard may go on outside it.
    enders = np.flatnonzero(ends)
    ending = []
    if len(enders):
        goes_on = np.zeros(len(enders), bool)
        goes_on[1:] = (np.diff(enders) == 1) & (np.diff(lengths[enders]) == 0) & ~changed[last][enders[1:]]
        edges = [*np.flatnonzero(~goes_on).tolist(), len(enders)]
        for first, stop in zip(edges, edges[1:]):
            run = enders[first:stop]
            own = run[real[run]]
            if len(own):
                text = ",".join(map(str, conv[own].tolist()))
                whole = len(own) == len(run) and run[-1] < rows - 1
                ending.append((depth[run[0]] + lengths[run[0]] - 1, *names[run[0], lengths[run[0]]].tolist(), int(conv[own[0]]),
                               sha256(text.encode()).hexdigest() if whole else None, None if whole else text))
    digests = part(**dict(zip(("depth", "a", "b", "conv_id", "ends_sha256", "ids"), zip(*ending)))) if ending else nodes.slice(0, 0)

    # Long conversations: what later bands add to earlier nodes, and the names of those nodes.
    late = np.flatnonzero(real & (band > 0))
    above = part(depth=depth[late], conv_id=conv[late], n_children=changed[late, 0].astype(np.int64), n_leaves=leaf[late],
                 saved_tokens=saved[late, 0], above=np.ones(len(late), bool))
    early = np.flatnonzero(real & ~ends)
    paths = part(depth=depth[early], conv_id=conv[early], path=[names[i, 1:].ravel().tolist() for i in early])
    return pa.concat_tables([nodes, digests, above, paths])


def _from_later_bands(parts: DataFrame) -> DataFrame:
    """What the later bands of long conversations add to the nodes of their earlier bands."""
    later = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    upto = later.rowsBetween(Window.unboundedPreceding, 0)
    sums = parts.where("above").select(
        "conv_id", (F.col("depth") - BAND_TURNS).alias("depth"), F.col("n_children").alias("last_children"),
        F.sum("n_leaves").over(upto).alias("n_leaves"), F.sum("saved_tokens").over(upto).alias("saved_tokens"))
    place = F.posexplode(F.sequence(F.lit(0), F.lit(BAND_TURNS - 1))).alias("place", "_")
    on_path = parts.where("path IS NOT NULL").select("conv_id", "depth", "path").join(sums, ["conv_id", "depth"])
    return on_path.select("*", place).select(
        (F.col("depth") + F.col("place")).alias("depth"), F.col("path")[2 * F.col("place")].alias("a"), F.col("path")[2 * F.col("place") + 1].alias("b"),
        F.when(F.col("place") == BAND_TURNS - 1, F.col("last_children")).otherwise(0).alias("n_children"), "n_leaves", "saved_tokens")


def _open_digests(parts: DataFrame) -> DataFrame:
    """Digests of the conversation ids of nodes whose ids lie in several shards, or may do so."""
    def digests(batches):
        node, state = None, None

        def done():
            return pa.RecordBatch.from_arrays([*[pa.array([x], pa.int64()) for x in node], pa.array([state.hexdigest()])],
                                              ["depth", "a", "b", "ends_sha256"])

        for batch in batches:
            for *own, ids in zip(*[batch.column(i).to_pylist() for i in range(4)]):
                if own == node:
                    state.update(b",")
                else:
                    if node:
                        yield done()
                    node, state = own, sha256()
                state.update(ids.encode())
        if node:
            yield done()

    texts = parts.where("ids IS NOT NULL").select("depth", "a", "b", "ids", "conv_id")
    return (texts.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "conv_id")
            .mapInArrow(digests, "depth bigint, a bigint, b bigint, ends_sha256 string"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each node of the trie of (conv_id, at, a, b, chars); a conversation without turns has one row without ``at``.

    A node is known by its smallest member ``conv_id`` and its ``depth``. ``n_leaves`` counts the childless nodes in its subtree,
    ``saved_tokens`` the characters that members after the first need not repeat there, and ``ends_sha256`` is the digest
    of the ids of conversations that end at the node.
    """
    parts = _sharded(_bands(turns)).groupBy("shard").applyInArrow(shard_nodes, PARTS).checkpoint()
    nodes = parts.where("above IS NULL AND path IS NULL").select(
        "depth", "a", "b", "up_a", "up_b", F.when(F.col("n_convs") > 0, F.col("conv_id")).alias("conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256")
    every = (nodes.unionByName(_from_later_bands(parts), allowMissingColumns=True)
             .unionByName(_open_digests(parts), allowMissingColumns=True)
             .groupBy("depth", "a", "b").agg(
                 *[F.max(c).alias(c) for c in ("up_a", "up_b", "ends_sha256")], F.min("conv_id").alias("conv_id"),
                 *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    parents = every.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                                                   F.col("conv_id").alias("parent_conv_id"))
    return every.join(parents, ["depth", "up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))


def run_shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, each with the opening that it shares with its block."""
    return prefix_trie(with_shared_openings(numbered_turns(read_table(spark, folder, "conversations"))))
