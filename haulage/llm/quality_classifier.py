"""A quality classifier that learns without labels.

Several rough rules look at how a text is written (signs among the words, capitals, repetition, sentences) and vote
good, bad or nothing. None is reliable, but they overlap: expectation-maximisation over how often each combination
of votes occurs estimates how accurate every rule is, and from that the probability that a text is good.

These probabilities then train a linear scorer on hashed features of the text: the shapes of its words and how much
they repeat. It judges every text, also where all rules abstain.

Vote combinations are counted over all documents; there are at most 3^8 of them. The scorer is fitted on a bounded
sample: about ``SAMPLE_ROWS`` documents, picked by a hash. A null text has no words; the rules abstain on it, and it
is scored by the scorer's intercept. Repeated rows are judged alike.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.texts import read_table

FEATURES = 4096
SAMPLE_ROWS = 10_000
ROUNDS = 50
LEAST_WORDS = 20
GOOD, BAD, NOTHING = "+", "-", "0"
RULES = ("signs", "capitals", "variety", "commonest", "shouting", "sentences", "word_length", "word_pairs")

#: Letters by case, digits and other bytes as they are; bytes of longer characters count as small letters.
SHAPE = bytes(ord("a") if 97 <= c < 123 or c >= 128 else ord("A") if 65 <= c < 91 else ord("9") if 48 <= c < 58 else c for c in range(256))


def vote(value: float, good: tuple[float, float], bad: tuple[float, float]) -> str:
    return GOOD if good[0] <= value <= good[1] else BAD if bad[0] <= value <= bad[1] else NOTHING


def votes(data: bytes) -> str:
    """One sign for each of ``RULES``; all abstain on texts of a few words."""
    words = data.split()
    n = len(words)
    if n < LEAST_WORDS:
        return NOTHING * len(RULES)
    counts = Counter(words)
    shapes = Counter(data.translate(SHAPE).split())
    share = lambda test: sum(c for shape, c in shapes.items() if test(shape)) / n
    stops = share(lambda s: s[-1:] in b".?!")
    return "".join([
        vote(share(lambda s: any(x in s for x in b"#*$%&|<>")), (0, 0.02), (0.2, 1)),
        vote(share(lambda s: len(s) > 1 and b"a" not in s and b"A" in s), (0, 0.1), (0.4, 1)),
        vote(len(counts) / math.sqrt(n), (4, math.inf), (0, 2)),
        vote(max(counts.values()) / n, (0, 0.15), (0.3, 1)),
        vote(share(lambda s: s[-2:] in (b"!!", b"??", b"**")), (0, 0.02), (0.2, 1)),
        vote(stops, (0.02, 0.25), (0.5, 1)),
        vote(len(data) / n, (4, 9), (14, math.inf)),
        vote(len(set(zip(words, words[1:]))) / n, (0.7, 1), (0, 0.4)),
    ])


def estimate(patterns: dict[str, int], rounds: int = ROUNDS) -> dict[str, float]:
    """The probability that a text is good, for each combination of votes, by expectation-maximisation.

    Rules vote independently given the quality. Most kinds of junk fail one rule and pass the others, so it starts
    from the belief that a text with any bad vote is bad. An abstention says nothing either way.
    """
    if not patterns:
        return {}
    names = list(patterns)
    weight = np.array([patterns[x] for x in names], float)
    seen = np.array([[[sign == s for s in (GOOD, BAD)] for sign in x] for x in names], float)  # pattern, rule, vote
    good = np.where(seen[:, :, 1].any(axis=1), 0.01, np.where(seen[:, :, 0].any(axis=1), 0.99, 0.5))
    for _ in range(rounds):
        belief = np.stack([good, 1 - good]) * weight
        rates = np.einsum("cp,prv->crv", belief, seen) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        prior = (belief.sum(axis=1) + 1) / (weight.sum() + 2)
        score = np.einsum("prv,crv->cp", seen, np.log(rates)) + np.log(prior)[:, None]
        good = 1 / (1 + np.exp(np.clip(score[1] - score[0], -500, 500)))
    return dict(zip(names, good.tolist()))


@lru_cache(maxsize=200_000)
def place(feature: bytes) -> int:
    return crc32(feature) % FEATURES


def features(data: bytes) -> tuple[list[int], list[float]]:
    """Places and values of a text's features: the share of each word shape, and how varied the words are."""
    words = data.split()
    if not words:
        return [], []
    shapes = Counter(data.translate(SHAPE).split())
    size = min(4, len(words) // 50)
    varied = [int(10 * len(set(x)) / len(words)) for x in (words, zip(words, words[1:]))]
    return ([crc32(s, len(SHAPE)) % FEATURES for s in shapes] + [place(b"%s variety %d of %d" % (kind, x, size)) for kind, x in zip((b"word", b"pair"), varied)],
            [math.sqrt(c / len(words)) for c in shapes.values()] + [1.0, 1.0])


def voted(text: Column) -> Column:
    @F.arrow_udf("string")
    def signs(column: pa.Array) -> pa.Array:
        return pa.array([votes((x.as_py() or "").encode()) for x in column], pa.string())

    return signs(text)


def fit(docs: DataFrame, weak: dict[str, float], sample_rows: int = SAMPLE_ROWS, rows: int | None = None) -> tuple[list[float], float]:
    """Weights and intercept of the linear scorer, fitted to the rules' probabilities on a sample."""
    rows = docs.count() if rows is None else rows
    parts = 1 << 40
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)) < min(parts, sample_rows * parts // max(rows, 1)))

    @F.udf(VectorUDT())
    def vector(text: str | None) -> SparseVector:
        row: dict[int, float] = {}
        for at, value in zip(*features((text or "").encode())):
            row[at] = row.get(at, 0.0) + value
        return Vectors.sparse(FEATURES, row)

    @F.udf("double")
    def good(text: str | None) -> float:
        return weak.get(votes((text or "").encode()), 0.5)

    sides = sample.select(vector("text").alias("features"), good("text").alias("good")).select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))).alias("side"))
    examples = sides.select("features", "side.*").where("weight > 0.001")
    if examples.select("label").distinct().count() < 2:
        return [0.0] * FEATURES, 0.0
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False, maxIter=40).fit(examples)
    return model.coefficients.toArray().tolist(), float(model.intercept)


def classify(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Each document's votes, the probability of good quality by them (``weak_label``) and by the scorer
    (``score``), and whether it is kept (a score of one half or more)."""
    patterns = {r["votes"]: r["count"] for r in docs.select(voted(F.col("text")).alias("votes")).groupBy("votes").count().collect()}
    weak = estimate(patterns)
    weights, intercept = fit(docs, weak, sample_rows, sum(patterns.values()))

    @F.arrow_udf("votes string, weak_label double, score double")
    def judged(column: pa.Array) -> pa.Array:
        signs, scores = [], []
        for text in column:
            data = (text.as_py() or "").encode()
            signs.append(votes(data))
            total = intercept + sum(weights[i] * v for i, v in zip(*features(data)))
            scores.append(1 / (1 + math.exp(-max(-500.0, min(500.0, total)))))
        return pa.StructArray.from_arrays([pa.array(signs, pa.string()), pa.array([weak.get(s, 0.5) for s in signs], pa.float64()),
                                           pa.array(scores, pa.float64())], ["votes", "weak_label", "score"])

    return (docs.select("doc_id", judged(F.col("text")).alias("found")).select("doc_id", "found.*")
            .withColumn("kept", F.col("score") >= 0.5))


def run_classify(spark: SparkSession, folder: str) -> DataFrame:
    return classify(read_table(spark, folder, "documents"))
