"""Score texts for toxicity by a learned lexicon, also where its terms are misspelled or only quoted.

**Lexicon.** From labelled texts come the words that toxic ones use far more often than others. What counts is in how many different
surroundings a word stands, so copies of one text count once.

**Misspellings.** The terms form a trie. A word matches a term that it reaches with few edits (``edits_allowed``). The trie, walked
together with a Levenshtein automaton, is itself a finite automaton; its states are made when a word first needs
them. It runs over all new words of a batch at once, one column of characters at a time.

**Context.** Each match has a weight, by how often that term with as many edits occurs in toxic and in other texts. A match in quotation
marks, or with a word like "said" close by, is likely mentioned rather than meant and counts ``MENTIONED`` of its weight. The total, its share of
the text and the heaviest window of ``WINDOW`` words go into a logistic model, which gives the score.

Everything is learned from a bounded sample, about ``SAMPLE_ROWS`` labelled rows of each class, picked by a hash. One row in five, by its id, is
held out of it. Ids with several labels count by their mean, and null labels don't count. A null or empty text has no matches. Without labels of
both classes every score is the share of toxic labels, or zero. Repeated rows are scored alike.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.texts import read_table, slices, strings
from haulage.session import ensure_checkpoint_dir

SAMPLE_ROWS = 5000
LEXICON_TERMS = 500
HELD_OUT = (5, 0)

WINDOW = 12
MENTIONED = 0.25
#: Words that introduce or discuss what somebody said.
REPORTING = frozenset("said says wrote quote quoted called word words term sagte sagt schrieb zitat wort begriff dit mot terme citation dijo dice "
                      "palabra término cita".split())
QUOTED = re.compile('"[^"\n]*"|“[^”\n]*”|„[^“”\n]*[“”]|«[^»\n]*»')
WORD = re.compile(r"\w+")

MAX_EDITS = 2
#: Words that a Python worker remembers before it starts afresh.
CACHED_WORDS = 500_000


def edits_allowed(term: str) -> int:
    """None for short terms, which are one edit from too many other words; one from 5 letters on, two from 9."""
    return (len(term) >= 5) + (len(term) >= 9)


class Automaton:
    """Finds the nearest lexicon term of each word, if one is near enough."""

    def __init__(self, terms: tuple[str, ...]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[int] = [-1]
        self.allowed = [0]
        for number, term in enumerate(terms):
            node = 0
            for sign in (*term, ""):
                self.allowed[node] = max(self.allowed[node], edits_allowed(term))
                if sign:
                    if sign not in self.children[node]:
                        self.children[node][sign] = len(self.children)
                        self.children.append({})
                        self.term.append(-1)
                        self.allowed.append(0)
                    node = self.children[node][sign]
            self.term[node] = number
        self.limits = [edits_allowed(term) for term in terms]
        self.width = max(map(len, terms), default=0) + MAX_EDITS + 1
        self.signs = ["", "", *sorted({x for term in terms for x in term})]  # 0: the word has ended, 1: in no term
        self.kind = np.ones(0x110000, np.uint16)
        self.kind[[0, *map(ord, self.signs[2:])]] = [0, *range(2, len(self.signs))]
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.found: list[int] = []
        self.next = np.zeros((0, len(self.signs)), np.int32)
        self._number({})
        self.start = self._number({0: 0})

    def _number(self, reached: dict[int, int]) -> int:
        """The number of the state that has reached these trie nodes, each with its fewest edits. State 0 has reached none."""
        todo = list(reached)
        while todo:  # terms may have letters that the word leaves out
            node = todo.pop()
            for child in self.children[node].values():
                if reached[node] + 1 <= self.allowed[child] and reached[node] + 1 < reached.get(child, MAX_EDITS + 1):
                    reached[child] = reached[node] + 1
                    todo.append(child)
        state = frozenset(reached.items())
        if state not in self.numbers:
            self.numbers[state] = number = len(self.states)
            self.states.append(state)
            ends = [(edits, self.term[node]) for node, edits in state if self.term[node] >= 0 and edits <= self.limits[self.term[node]]]
            edits, term = min(ends, default=(0, -1))
            self.found.append(term * (MAX_EDITS + 1) + edits if term >= 0 else -1)
            if number >= len(self.next):
                self.next = np.concatenate([self.next, np.full((max(64, number), len(self.signs)), -1, np.int32)])
        return self.numbers[state]

    def _follow(self, state: int, kind: int) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.states[state]:
            steps = [(child, edits + (sign != self.signs[kind])) for sign, child in self.children[node].items()]
            for to, cost in [*steps, (node, edits + 1)]:
                if cost <= self.allowed[to] and cost < reached.get(to, MAX_EDITS + 1):
                    reached[to] = cost
        return self._number(reached)

    def match(self, words: list[str]) -> np.ndarray:
        """For each word the term's number times ``MAX_EDITS + 1``, plus the edits; -1 without a match."""
        signs = np.array([x[:self.width] for x in words], f"U{self.width}").view(np.uint32).reshape(len(words), self.width)
        state = np.full(len(words), self.start, np.int32)
        going = np.arange(len(words))
        for column in self.kind[signs].T:
            going = going[(column[going] > 0) & (state[going] > 0)]
            if not len(going):
                break
            now, kind = state[going], column[going]
            new = self.next[now, kind] < 0
            for a, b in set(zip(now[new].tolist(), kind[new].tolist())):
                to = self._follow(a, b)
                self.next[a, b] = to
            state[going] = self.next[now, kind]
        return np.array(self.found, np.int32)[state]


class Hits(NamedTuple):
    """A text's matches: which, at which word, and how much of each counts."""

    words: int
    keys: list[int]
    places: list[int]
    shares: list[float]


class Finder:
    """Finds the matches of texts, and remembers the words that it has seen."""

    def __init__(self, terms: tuple[str, ...]):
        self.automaton, self.known = Automaton(terms), {}

    def hits(self, texts: list[str]) -> list[Hits]:
        texts = [x.lower() for x in texts]
        split = [WORD.findall(x) for x in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = list(set().union(*split) - self.known.keys())
        if new:
            self.known.update(zip(new, self.automaton.match(new).tolist()))
        near = {x for x in set().union(*split) if self.known[x] >= 0}
        return [self._in_context(text, words) if not near.isdisjoint(words) else Hits(len(words), [], [], [])
                for text, words in zip(texts, split)]

    def _in_context(self, text: str, words: list[str]) -> Hits:
        places = [i for i, x in enumerate(words) if self.known[x] >= 0]
        starts = [m.start() for m in WORD.finditer(text)]
        quoted = np.array([m.span() for m in QUOTED.finditer(text)] or [(0, 0)])
        shares = []
        for i in places:
            span = quoted[max(0, np.searchsorted(quoted[:, 0], starts[i], "right") - 1)]
            said = not REPORTING.isdisjoint(words[max(0, i - WINDOW // 2):i + WINDOW // 2 + 1])
            shares.append(MENTIONED if said or span[0] <= starts[i] < span[1] else 1.0)
        return Hits(len(words), [self.known[words[i]] for i in places], places, shares)


def measures(hits: Hits, weights: dict[int, float]) -> list[float]:
    """What the logistic model sees: one, and the total, share and densest window of the matches' weights."""
    own = [max(0.0, weights.get(key, 0.0)) * share for key, share in zip(hits.keys, hits.shares)]
    total = peak = held = 0.0
    first = 0
    for place, weight in zip(hits.places, own):
        total, held = total + weight, held + weight
        while hits.places[first] <= place - WINDOW:
            held -= own[first]
            first += 1
        peak = max(peak, held)
    return [1.0, math.log1p(total), math.log1p(100 * total / max(1, hits.words)), math.log1p(peak)]


class Model(NamedTuple):
    terms: tuple[str, ...]
    weights: dict[int, float]
    factors: tuple[float, ...]

    def score(self, hits: Hits) -> float:
        total = sum(a * b for a, b in zip(self.factors, measures(hits, self.weights)))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept out of the sample; a null id counts as an empty one."""
    parts, part = HELD_OUT
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts == part


def _sample(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[DataFrame, dict[bool, int]]:
    """About ``rows`` labelled texts of each class (toxic, text), stored once, and how many labels each class has."""
    marked = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg((F.avg("toxic") >= 0.5).alias("toxic")))
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    parts = 1 << 40
    share = F.when(F.col("toxic"), min(parts, rows * parts // max(1, counts.get(True, 0)))).otherwise(
        min(parts, rows * parts // max(1, counts.get(False, 0))))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share)  # bounded by ``rows``, so it may be broadcast
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").checkpoint(), counts


def _surroundings(texts: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """(term, n): in how many different surroundings, one word to each side, each word stands; of ``wanted`` words if given."""
    def seen(batches):
        for batch in batches:
            found = set()
            for text in strings(batch.column(0)):
                words = ["", *WORD.findall(text.lower()), ""]
                found.update((b, f"{a} {c}") for a, b, c in zip(words, words[1:], words[2:]) if wanted is None or b in wanted)
            rows = list(found)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["term", "around"])

    return (texts.select("text").mapInArrow(seen, "term string, around string").select("term", F.xxhash64("around").alias("around"))
            .distinct().groupBy("term").agg(F.count("*").alias("n")))


def lexicon(sample: DataFrame, terms: int = LEXICON_TERMS) -> tuple[str, ...]:
    """The words that mark toxic texts most clearly, at most ``terms`` of them.

    A word must be so much more frequent there that chance would not bring up one such word among all that were looked at.
    """
    toxic = _surroundings(sample.where("toxic")).checkpoint()
    kinds, all_toxic = toxic.agg(F.count("*"), F.sum("n")).first()
    least = math.log2(max(2, kinds))
    often = {r["term"]: r["n"] for r in toxic.where(F.col("n") >= least / 2).orderBy(F.desc("n"), "term").limit(20 * terms).collect()}
    wanted = frozenset(often)
    other = _surroundings(sample.where("NOT toxic"), wanted)
    rare = {r["term"]: r["n"] for r in other.collect()}
    sizes = {r["toxic"]: r["bytes"] for r in sample.groupBy("toxic").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()}
    ratio = (sizes.get(True) or 1) / (sizes.get(False) or 1)

    def evidence(term: str) -> float:
        a, b = often[term], rare.get(term, 0)
        share = ratio / (1 + ratio)  # of the occurrences that a neutral word would have in toxic texts
        seen = a / (a + b)
        return 0.0 if seen <= share else a * math.log(seen / share) + (b * math.log((1 - seen) / (1 - share)) if b else 0.0)

    ranked = sorted(((evidence(x), x) for x in often), key=lambda r: (-r[0], r[1]))
    return tuple(x for value, x in ranked[:terms] if value > math.log(max(2, kinds)) and often[x] > 4 * ratio * rare.get(x, 0))


def find(text: Column, terms: tuple[str, ...]) -> Column:
    """The matches of each text, as ``Hits`` has them."""
    @F.arrow_udf("words int, keys array<int>, places array<int>, shares array<double>")
    def found(column: pa.Array) -> pa.Array:
        finder = _finder(terms)
        rows = [h for part in slices(strings(column)) for h in finder.hits(part)]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
            [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.float64())])], list(Hits._fields))

    return found(text)


@lru_cache(maxsize=2)
def _finder(terms: tuple[str, ...]) -> Finder:
    return Finder(terms)


def fit_logistic(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Factors of a logistic model, by Newton's method."""
    factors = np.zeros(rows.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ factors, -500, 500)))
        slope = rows.T @ (weights * (labels - chance)) - ridge * factors
        step = np.linalg.solve((rows * (weights * chance * (1 - chance))[:, None]).T @ rows + ridge * np.eye(len(factors)), slope)
        factors += step
        if np.abs(step).max() < 1e-8:
            break
    return factors


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn lexicon, weights and model. Only the sample's matches, not its texts, come to the driver."""
    sample, counts = _sample(docs, labels, sample_rows)
    if len(counts) < 2:
        share = 0.0 if not counts.get(True) else 1.0
        return Model((), {}, (500.0 if share else -500.0,))
    terms = lexicon(sample)
    rows = sample.select("toxic", find(F.col("text"), terms).alias("found")).select("toxic", "found.*").collect()
    hits = [Hits(r["words"], r["keys"], r["places"], r["shares"]) for r in rows]
    toxic = np.array([r["toxic"] for r in rows], bool)
    words = {y: 1 + sum(h.words for h, own in zip(hits, toxic) if own == y) for y in (True, False)}
    seen = np.zeros((2, len(terms) * (MAX_EDITS + 1)))
    for h, own in zip(hits, toxic):
        for key in set(h.keys):
            seen[int(own), key] += 1
    weights: dict[int, float] = {}
    for key in range(seen.shape[1]):
        edits = key % (MAX_EDITS + 1)
        # A misspelling that the sample lacks is taken for half as telling as the term itself.
        prior = math.exp(weights[key - edits] / 2) if edits else 1.0
        weights[key] = math.log((seen[1, key] + prior) / (seen[0, key] * words[True] / words[False] + 1))
    share = np.array([counts[bool(y)] / max(1, (toxic == y).sum()) for y in toxic])
    factors = fit_logistic(np.array([measures(h, weights) for h in hits]).reshape(-1, 4), toxic.astype(float), share / share.mean())
    return Model(terms, weights, tuple(factors.tolist()))


def score_with(text: Column, model: Model) -> Column:
    """How likely each text is toxic, from 0 to 1."""
    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        finder = _finder(model.terms)
        return pa.array([model.score(h) for part in slices(strings(column)) for h in finder.hits(part)], pa.float64())

    return scored(text)


def score_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxicity of every document, learned from ``labels`` (doc_id, toxic: 0 or 1)."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_with(F.col("text"), learn(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_score_texts(spark: SparkSession, folder: str) -> DataFrame:
    return score_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
