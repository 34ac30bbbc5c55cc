"""Score texts with a language model over subword lattices.

A word can be cut into pieces of an existing subword vocabulary in many ways. The model gives a word the summed
probability of all of them, by a forward recursion over its bytes in log space. The pieces' weights start from the
vocabulary's own scores (its ranks: a piece ranked r weighs 1/r) and are then re-estimated once on every different
word of the training texts, by the expected uses of each piece.

Every text gets two log10 probabilities from this:

- ``lattice_score``, of its exact spelling: the sum over its words. Long new words make it very low.
- ``score``, where the lattice also holds every training word as one whole piece. A known word's probability is the
  sum over all its segmentations, with the whole piece among them: its count, less a discount, and the share of its
  spelling in what the discounts free. To compare with plain word counts, which give all words that training has
  not seen one shared outcome, such words have ``CELLS`` outcomes here, by how improbable their bytes are to the
  lattice, so that a plausible new word costs little and noise costs much. They share what known spellings leave of
  the freed probability, by how often words seen once fall in each.

A text is its words (runs of anything but ASCII white space, A-Z lower-cased) and one end. ``base_score`` is the
add-one word-count model for comparison.

**How it runs.** One pass turns documents into blocks: word numbers for each document, and one list of the block's
different words with their counts. Only these lists are summed up, joined with the scores by word, and brought back
to their block, so neither the vocabulary nor the counts ever have to fit into one task. Piece weights are as many
as the vocabulary has pieces, whatever the corpus holds.

One row in seven, by its id, is held out of training. Null texts are empty: they have only an end. Repeated rows
count and are scored each. Without any training text, every token has probability one half.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.byte_bpe import codec, vocabulary_path
from haulage.llm.texts import read_table
from haulage.session import ensure_checkpoint_dir

HELD_OUT = (7, 2)
#: Bytes of the longest piece in the lattice. Some 57 longer pieces of the vocabulary, mostly runs of signs, are spelt by their parts.
LONGEST_PIECE = 16
#: Characters of text in a block.
BLOCK_CHARS = 24_000_000
#: Outcomes for words that training has not seen: tenths of a decimal digit of improbability for each byte.
CELLS = 40
NEVER = -math.inf

BLOCKS = ("block bigint, doc_ids array<bigint>, held_out array<boolean>, lengths array<int>, word_ids binary, "
          "words array<struct<word: binary, count: bigint>>")
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, lattice_score double"


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept out of training; a null id counts as an empty one."""
    parts, part = HELD_OUT
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts == part


def word_blocks(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) as word numbers, with each block's words and how often its training texts hold them."""
    def encode(batches):
        made = 0

        def block(rows, numbers):
            known = np.concatenate([np.zeros(0, np.int32), *[x for _, out, x in rows if not out]])
            counts = np.bincount(known, minlength=len(numbers)).tolist()
            kinds = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                               ("lengths", pa.list_(pa.int32())), ("word_ids", pa.binary()),
                               ("words", pa.list_(pa.struct([("word", pa.binary()), ("count", pa.int64())])))])
            words = pa.StructArray.from_arrays([pa.array(list(numbers), pa.binary()), pa.array(counts, pa.int64())], ["word", "count"])
            ids, out, of_doc = zip(*rows)
            return pa.RecordBatch.from_arrays([
                pa.array([(TaskContext.get().partitionId() << 32) + made], pa.int64()), pa.array([ids], kinds.field(1).type), pa.array([out], kinds.field(2).type),
                pa.array([[len(x) for x in of_doc]], kinds.field(3).type), pa.array([zstandard.compress(np.concatenate(of_doc).tobytes(), 1)], pa.binary()),
                pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)], schema=kinds)

        rows, numbers, chars = [], defaultdict(lambda: len(numbers)), 0
        for batch in batches:
            for doc_id, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py() or ""
                words = text.encode().lower().split()
                rows.append((doc_id, out, np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))))
                chars += len(text) + 100
                if chars >= BLOCK_CHARS:
                    yield block(rows, numbers)
                    made += 1
                    rows, numbers, chars = [], defaultdict(lambda: len(numbers)), 0
        if rows:
            yield block(rows, numbers)

    return docs.select(F.col("doc_id").cast("bigint"), held_out(F.col("doc_id")), "text").mapInArrow(encode, BLOCKS)


def start_weights(path: str) -> dict[bytes, float]:
    """Log weights of the pieces that can stand in a lower-case word, from their ranks; they sum to 1."""
    weights: dict[bytes, float] = {}
    for piece, rank in sorted(codec(path).ranks.items(), key=lambda x: x[1]):
        piece = piece.strip().lower() if len(piece) > 1 else piece
        if 0 < len(piece) <= LONGEST_PIECE and len(piece.split()) < 2:
            weights[piece] = weights.get(piece, 0.0) + 1 / (rank + 1)
    total = sum(weights.values())
    return {piece: math.log(w / total) for piece, w in weights.items()}


def forward(word: bytes, weights: dict[bytes, float]) -> list[float]:
    """For each length, the log probability of all segmentations of that much of the word."""
    upto, get = [0.0], weights.get
    for end in range(1, len(word) + 1):
        total = NEVER
        for start in range(max(0, end - LONGEST_PIECE), end):
            weight = get(word[start:end])
            if weight is not None:
                weight += upto[start]
                low, high = (total, weight) if total < weight else (weight, total)
                total = high + math.log1p(math.exp(low - high))
        upto.append(total)
    return upto


def piece_uses(word: bytes, weights: dict[bytes, float], uses: dict[bytes, float]) -> None:
    """Add the expected uses of each piece in the word's segmentations to ``uses``."""
    upto = forward(word, weights)
    share = [0.0] * len(word) + [1.0]  # of the segmentations with a cut there
    for end in range(len(word), 0, -1):
        if share[end]:
            for start in range(max(0, end - LONGEST_PIECE), end):
                weight = weights.get(word[start:end])
                if weight is not None:
                    part = share[end] * math.exp(upto[start] + weight - upto[end])
                    uses[word[start:end]] += part
                    share[start] += part


def train_pieces(words: DataFrame, path: str) -> dict[bytes, float]:
    """Log weights of the pieces, each with the chance that the word goes on, and under b"" that of an end after a piece.

    ``words``: every different training word once. The result has as many entries as the vocabulary has pieces.
    """
    def count(batches):
        weights, uses, words = start_weights(path), defaultdict(float), 0
        for batch in batches:
            words += batch.num_rows
            for word in batch.column(0).to_pylist():
                piece_uses(word, weights, uses)
        uses[b""] = float(words)
        yield pa.RecordBatch.from_arrays([pa.array(list(uses), pa.binary()), pa.array(list(uses.values()), pa.float64())], ["piece", "uses"])

    start = start_weights(path)
    uses = {bytes(r["piece"]): r["uses"] for r in
            words.mapInArrow(count, "piece binary, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).collect()}
    words_seen = uses.pop(b"", 0.0)
    if not words_seen:
        return {piece: w - math.log(2) for piece, w in start.items()} | {b"": 0.0}
    pieces = sum(uses.values())
    end = words_seen / (pieces + words_seen)  # an add-one estimate of words by pieces, never 0 or 1
    mass = pieces + 1
    return {piece: math.log((uses.get(piece, 0.0) + math.exp(w)) / mass * (1 - end)) for piece, w in start.items()} | {
        b"": math.log(end / (1 - end))}


def word_scores(words: DataFrame, weights: dict[bytes, float]) -> DataFrame:
    """(word, count, lattice): the log probability of each word by its pieces."""
    shared = words.sparkSession.sparkContext.broadcast(weights)  # bounded by the vocabulary

    def score(batches):
        pieces = dict(shared.value)
        end = pieces.pop(b"")
        for batch in batches:
            lattice = [forward(word, pieces)[-1] + end for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(lattice, pa.float64())], ["word", "count", "lattice"])

    return words.select("word", "count").mapInArrow(score, "word binary, count bigint, lattice double")


def score_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The log10 probability of every text under the model and under the base; columns as in ``SCORES``."""
    path = vocabulary_path(path)
    ensure_checkpoint_dir(docs.sparkSession)
    blocks = word_blocks(docs).checkpoint()
    listed = blocks.select("block", F.posexplode("words").alias("place", "entry")).select("block", "place", "entry.*")
    words = listed.groupBy("word").agg(F.sum("count").alias("count")).checkpoint()
    known = words.where("count > 0")
    stats = known.agg(F.count("*").alias("words"), F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"),
                      F.count_if(F.col("count") == 1).alias("once")).first()
    texts = blocks.select(F.sum(F.size(F.filter("held_out", lambda x: ~x)))).first()[0] or 0
    tokens, kinds = stats["tokens"] + texts, stats["words"] + (texts > 0)
    discount = min(0.9, max(1, stats["once"]) / stats["words"]) if stats["words"] else 0.5
    end_known, end_score = int(texts > 0), math.log10(texts / tokens if texts else 0.5)

    scored = word_scores(words, train_pieces(known.select("word"), path)).withColumn("cell", F.least(
        F.lit(CELLS - 1), F.floor(-10 / math.log(10) * F.col("lattice") / F.octet_length("word"))).cast("int")).checkpoint()
    cells = {r["cell"]: r for r in scored.where("count > 0").groupBy("cell").agg(
        F.count_if(F.col("count") == 1).alias("once"), F.sum(F.exp("lattice")).alias("spelled")).collect()}
    once = [cells[i]["once"] if i in cells else 0 for i in range(CELLS)]
    freed = discount * stats["words"] / tokens if stats["words"] else 0.5
    left = freed * (1 - sum(r["spelled"] for r in cells.values()))
    new = np.log10([left * (n + 1) / (stats["once"] + CELLS) for n in once])
    returned = listed.select("block", "place", "word").join(scored, "word").select(
        F.col("block").alias("of_block"), "place", "count", "lattice", "cell")

    def add_up(block: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found["place"].to_numpy())
        count, lattice, cell = (found[c].to_numpy()[order] for c in ("count", "lattice", "cell"))
        whole = np.log(np.maximum(count - discount, 0.1) / max(tokens, 1))
        model = np.where(count > 0, np.logaddexp(whole, math.log(freed) + lattice) / math.log(10), new[cell])
        base = np.log10((count + 1) / (tokens + kinds + 1))
        row = {c: block[c][0] for c in ("doc_ids", "held_out", "lengths", "word_ids")}
        lengths = row["lengths"].values.to_numpy().astype(np.int64)
        ids = np.frombuffer(zstandard.decompress(row["word_ids"].as_py()), np.int32)
        ends = np.cumsum(lengths)

        def of_docs(values: np.ndarray) -> np.ndarray:
            upto = np.zeros(len(lengths))
            full = np.flatnonzero(lengths)
            if len(full):
                upto[full] = np.add.reduceat(values[ids], (ends - lengths)[full])
            return upto

        n = len(lengths)
        return pa.table({
            "doc_id": row["doc_ids"].values, "held_out": row["held_out"].values, "n_tokens": pa.array(lengths + 1),
            "n_known": pa.array(of_docs((count > 0).astype(float)).astype(np.int64) + end_known),
            "train_tokens": pa.array(np.full(n, tokens, np.int64)),
            "base_score": pa.array(of_docs(base) + math.log10((texts + 1) / (tokens + kinds + 1))),
            "score": pa.array(of_docs(model) + end_score),
            "lattice_score": pa.array(of_docs(lattice / math.log(10)) + end_score)})

    return blocks.drop("words").groupBy("block").cogroup(returned.groupBy("of_block")).applyInArrow(add_up, SCORES)


def run_score_texts(spark: SparkSession, folder: str) -> DataFrame:
    return score_texts(read_table(spark, folder, "documents"))
