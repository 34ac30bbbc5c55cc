"""Byte-level BPE encoding and decoding.

**Splitting without a regular expression.** The split pattern of the vocabulary (contractions, runs of
letters, digits or other signs with at most one space before them, white space) is a finite automaton.
Each character gets a symbol from an array of character classes and from the one or two characters after
it. A symbol maps every state of the automaton to its next state; such maps can be combined in any
grouping, and only a few hundred different maps exist. So the states before all characters of a batch come
from a blocked scan over small integers, one NumPy operation for many characters at a time.

**Merging.** Each different slice is merged once, by the vocabulary's ranks, and kept in a bounded cache
of the Python worker. The ids of a whole batch are then gathered from the cached ones.

``encode`` also returns the byte offset at which each token ends, so that any run of ids can be traced
back to its place in the text. ``decode`` turns ids back into bytes; a run of ids may end inside a
character, so the result is binary.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.texts import read_table, slices, strings

VOCABULARY = "byte_bpe_50k.tiktoken"

#: Different slices that a Python worker remembers before it starts afresh.
CACHED_SLICES = 250_000

LETTER, DIGIT, SIGN, SPACE, WHITE, BREAK, INNER_WHITE, SHORT, LONG = range(9)

# States after a character: a new slice begins in any case; inside letters, digits, signs; inside white
# space; after the space that leads the next slice; one or two more characters of a contraction.
FRESH, LETTERS, DIGITS, SIGNS, BLANKS, LED, ONE_MORE, TWO_MORE = range(8)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point: letter, digit, space, other white space or sign.

    The tokenizer library says itself which characters match its pattern, since Python may know another Unicode version.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([i]): i for i in range(256)}
    classes = np.full(0x110000, SIGN, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", DIGIT), (r"\s", WHITE)):
        matches = tiktoken.Encoding("one class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}).encode_ordinary(every)
        classes[np.frombuffer(bytes(matches).decode().encode("utf-32-le"), np.uint32)] = kind
    classes[0x20] = SPACE
    return classes


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a slice begins at this character."""
    if symbol == BREAK:
        return FRESH, True
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return FRESH, False
    run = {LETTER: LETTERS, DIGIT: DIGITS, SIGN: SIGNS, SHORT: SIGNS, LONG: SIGNS}.get(symbol)
    if state == LED and run is not None:
        return run, False
    if state == SIGNS and run == SIGNS:
        return SIGNS, False
    if symbol == SHORT:
        return ONE_MORE, True
    if symbol == LONG:
        return TWO_MORE, True
    if run is not None:
        return run, state != run
    if symbol == INNER_WHITE:
        return BLANKS, state != BLANKS
    return (LED if symbol == SPACE else FRESH), True


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers for all maps that the symbols can combine to, from the automaton itself.

    Returns the map of each symbol, the product of two maps (flat), the state that a map leads to from
    each state (flat), and whether a slice begins for each state and symbol (flat).
    """
    maps = [tuple(_step(s, c)[0] for s in range(8)) for c in range(9)]
    known = {tuple(range(8)): 0}
    for m in maps:
        known.setdefault(m, len(known))
    todo = list(known)
    while todo:
        first = todo.pop()
        for then in maps:
            both = tuple(then[s] for s in first)
            if both not in known:
                known[both] = len(known)
                todo.append(both)
    size = len(known)
    order = list(known)
    product = np.array([[known[tuple(b[s] for s in a)] for b in order] for a in order], np.int32)
    begins = np.array([[_step(s, c)[1] for c in range(9)] for s in range(8)], bool)
    return np.array([known[m] for m in maps], np.int32), (product * size).ravel(), np.array(order, np.uint8).ravel(), begins.ravel()


def _states_before(symbols: np.ndarray) -> np.ndarray:
    """The automaton's state before each symbol, by a scan over blocks that run side by side."""
    of_symbol, product, state_of, _ = _tables()
    size = len(state_of) // 8

    def prefixes(maps: np.ndarray) -> np.ndarray:
        """Products (times ``size``) of all maps up to and including each position."""
        if len(maps) < 64:
            out, at = np.empty(len(maps), np.int32), 0
            for i, m in enumerate(maps.tolist()):
                at = out[i] = product[at + m]
            return out
        width = min(256, max(8, int(len(maps) ** 0.5)))
        rows = -(-len(maps) // width)
        block = np.zeros(rows * width, np.int32)  # map 0 changes nothing
        block[:len(maps)] = maps
        block = np.ascontiguousarray(block.reshape(rows, width).T)
        block[0] = product[block[0]]
        for i in range(1, width):
            np.take(product, block[i - 1] + block[i], out=block[i])
        before = np.zeros(rows, np.int32)
        before[1:] = prefixes(block[-1] // size)[:-1]
        return np.take(product, before + block // size).T.ravel()[:len(maps)]

    state = np.zeros(len(symbols), np.uint8)
    state[1:] = state_of[(prefixes(of_symbol[symbols])[:-1] // size).astype(np.intp) * 8 + FRESH]
    return state


def split_points(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """Join ``texts`` with a line feed after each; return that string, where every slice of it begins
    (the line feeds between texts count as slices), and where those line feeds stand."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer((joined + "\n\n").encode("utf-32-le"), np.uint32)
    breaks = np.cumsum([len(x) + 1 for x in texts]) - 1
    classes = character_classes()[codes]
    classes[breaks] = BREAK
    classes[-2:] = BREAK
    after, now = classes[1:-1], classes[:-2].copy()
    white = (now == SPACE) | (now == WHITE)
    now[white & ((after == SPACE) | (after == WHITE) | (after == BREAK))] = INNER_WHITE
    quotes = np.flatnonzero(codes[:-2] == ord("'"))
    if len(quotes):
        one, two = codes[quotes + 1], codes[quotes + 2]
        now[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        for pair in ("re", "ve", "ll"):
            now[quotes[(one == ord(pair[0])) & (two == ord(pair[1]))]] = LONG
    begins = _tables()[3][_states_before(now) * np.uint8(9) + now]
    return joined, np.flatnonzero(begins), breaks


class _Slices(dict):
    """The number of each slice seen; a new slice is merged and its ids are kept."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.ids, self.ends = ranks, array("i"), array("q", [0])

    def __missing__(self, piece: str) -> int:
        self.ids.extend(merge(self.ranks, piece.encode()))
        self.ends.append(len(self.ids))
        self[piece] = number = len(self)
        return number


def merge(ranks: dict[bytes, int], piece: bytes) -> list[int]:
    """Ids of one slice: merge the adjacent pair of lowest rank, leftmost first, until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 400:
        return _merge_long(ranks, piece)
    none = len(ranks)
    ends = list(range(len(piece) + 1))
    pairs = [ranks.get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        del ends[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(piece[ends[i]:ends[i + 2]], none)
        if i:
            pairs[i - 1] = ranks.get(piece[ends[i - 1]:ends[i + 1]], none)
    return [ranks[piece[a:b]] for a, b in zip(ends, ends[1:])]


def _merge_long(ranks: dict[bytes, int], piece: bytes) -> list[int]:
    """The same for long slices, with a heap of pairs, so that the time stays near linear."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # by the start of a part; end 0: merged away
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)

    def offer(start: int) -> None:
        if start >= 0 and end[start] < n:
            stop = end[end[start]]
            if (r := ranks.get(piece[start:stop])) is not None:
                heapq.heappush(heap, (r, start, stop))

    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
        offer(start)
        offer(before[start])
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at:end[at]]])
        at = end[at]
    return out


class Codec:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        tokens = sorted(self.ranks, key=self.ranks.get)
        if [self.ranks[x] for x in tokens] != list(range(len(tokens))):
            raise ValueError(f"the ranks in {path} are not 0, 1, 2, ...")
        self.lengths = np.array([len(x) for x in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.cache = _Slices(self.ranks)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row (int32), and how many each text has."""
        if not texts:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        if len(self.cache) > CACHED_SLICES:
            self.cache = _Slices(self.ranks)
        joined, starts, breaks = split_points(texts)
        at = np.searchsorted(starts, breaks)  # where the line feeds between texts are in ``starts``
        ends = np.append(starts[1:], len(joined))
        keep = np.ones(len(starts), bool)
        keep[at] = False
        pieces = [joined[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())]
        numbers = np.fromiter(map(self.cache.__getitem__, pieces), np.int64, len(pieces))
        edges = np.frombuffer(self.cache.ends, np.int64)
        first = edges[numbers]
        counts = edges[numbers + 1] - first
        ids = _gather(np.frombuffer(self.cache.ids, np.int32), first, counts) if len(numbers) else np.zeros(0, np.int32)
        upto = np.concatenate([[0], np.cumsum(counts)])[at - np.arange(len(texts))]
        return ids, np.diff(upto, prepend=0)

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.lengths)):
            raise ValueError("a token id is not in the vocabulary")
        return _gather(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()


def _gather(values: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``counts`` values that begin at ``first``, one after the other."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(first - (ends - counts), counts) + np.arange(total)]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a rank file, kept for the life of the Python worker with its cache."""
    return Codec(path)


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the 50k vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, ids, ends) for each (doc_id, text): the token ids, and the bytes of the text up to the end of each.

    A null text is empty. Results leave the Python worker a slice of texts at a time, so its memory stays bounded.
    """
    path = vocabulary_path(path)

    def encoded(batches):
        own = codec(path)
        for batch in batches:
            first = 0
            for texts in (x for i in range(0, batch.num_rows, 500) for x in slices(strings(batch.column(1).slice(i, 500)))):
                ids, counts = own.encode(texts)
                edges = np.concatenate([[0], np.cumsum(counts)])
                upto = np.concatenate([[0], np.cumsum(own.lengths[ids])])
                ends = (upto[1:] - np.repeat(upto[edges[:-1]], counts)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(edges.astype(np.int32), x) for x in (ids, ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *lists], ["doc_id", "ids", "ends"])
                first += len(texts)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encoded, "doc_id bigint, ids array<int>, ends array<int>")


def decode(ids: Column, path: str | None = None) -> Column:
    """The bytes that the token ids stand for. Null ids give null; an id outside the vocabulary is an error."""
    path = vocabulary_path(path)

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        own = codec(path)
        return pa.array([None if not x.is_valid else own.decode(x.values.to_numpy(zero_copy_only=False).astype(np.int64))
                         for x in column], pa.binary())

    return decoded(ids)


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and give digests of both with the number of tokens.

    A null text counts as empty: no tokens, and the digests of nothing. Repeated rows give repeated rows.
    """
    both = encode(docs, path).select("doc_id", "ids", decode(F.col("ids"), path).alias("bytes"))
    return both.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("bytes"), 256).alias("decoded_sha256"))


def run_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return round_trip(read_table(spark, folder, "documents"))
