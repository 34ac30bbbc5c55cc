"""The toxicity score on made-up texts. The words that stand for insults are invented."""

import random

import numpy as np
import pytest

from haulage.llm import toxicity

INSULTS = ["grobnak", "vilpetch", "snorf", "drumblefitz"]
COLUMNS = "doc_id bigint, text string, score string, toxic string, terms string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def texts(count: int, toxic: bool, seed: int) -> list[str]:
    chance = random.Random(seed)
    words = ["".join(chance.choices("abdeilmnorstu", k=chance.randint(2, 7))) for _ in range(300)]
    out = []
    for _ in range(count):
        own = chance.choices(words, k=chance.randint(20, 80))
        for _ in range(len(own) // 12 if toxic else 0):
            own.insert(chance.randrange(len(own)), chance.choice(INSULTS))
        out.append(" ".join(own))
    return out


def test_automaton_equals_edit_distances():
    chance = random.Random(4)
    terms = tuple(INSULTS) + ("drumblefits", "snork", "ab", "é" * 9)
    words = ["", "x" * 4000, "é" * 11, "漢字"]
    for term in terms * 150:
        word = list(term)
        for _ in range(chance.randint(0, 4)):
            at = chance.randint(0, len(word))
            word[at:at + chance.randint(0, 1)] = chance.choice(["", "x", "o", "é"])
        words.append("".join(word))
    for word, found in zip(words, toxicity.Automaton(terms).match(words).tolist()):
        near = [(d, i) for i, term in enumerate(terms) if (d := edits(word[:50], term)) <= toxicity.edits_allowed(term)]
        assert found == (min(near)[1] * (toxicity.MAX_EDITS + 1) + min(near)[0] if near else -1), word


def test_held_out_texts_and_odd_rows(spark):
    rows = [(i, text, toxic) for toxic in (0, 1) for i, text in enumerate(texts(250, bool(toxic), seed=7), 1000 * toxic)]
    odd = [(None, "no id", None), (5000, None, None), (5001, "", None), (5002, "word " * 30_000, None), (3, rows[3][1], None)]
    docs = spark.createDataFrame([(i, text, "x", "y", "z") for i, text, _ in rows + odd], COLUMNS)
    labels = spark.createDataFrame([(i, toxic, 1) for i, _, toxic in rows] + [(None, 1, 1), (7, None, 1), (8, 0, 1)], "doc_id bigint, toxic int, text int")
    found = toxicity.score_texts(docs, labels).collect()
    assert len(found) == len(docs.collect()) and all(0 <= r.score <= 1 for r in found)
    right = [r.predicted == (1000 <= r.doc_id < 2000) for r in found if r.doc_id is not None and r.held_out]
    assert len(right) > 60 and np.mean(right) > 0.97
    assert {r.predicted for r in found if r.doc_id in (None, 5000, 5001, 5002)} == {0}

    model = toxicity.learn(docs, labels)
    assert set(model.terms) == set(INSULTS)
    clean = texts(1, False, seed=9)[0].split()

    def score(*added: str) -> float:
        return model.score(toxicity.Finder(model.terms).hits([" ".join([*clean[:20], *added, *clean[20:30]])])[0])

    assert score() < 0.5 < score("GROBNAKK", "vilpatch", "you") < score("grobnak", "vilpetch", "you")
    assert score('"grobnak', 'vilpetch"') < score("grobnak", "vilpetch") > score("they", "said", "grobnak", "vilpetch")


@pytest.mark.parametrize("toxic", [0, 1, None])
def test_labels_of_one_class(spark, toxic):
    docs = spark.createDataFrame([(i, "some text", "x", "y", "z") for i in range(9)], COLUMNS)
    labels = spark.createDataFrame([(i, toxic) for i in range(9)], "doc_id bigint, toxic int")
    assert {r.predicted for r in toxicity.score_texts(docs, labels).collect()} == {toxic or 0}
    assert toxicity.score_texts(docs.limit(0), labels).count() == 0
