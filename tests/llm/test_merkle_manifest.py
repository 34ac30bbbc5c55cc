"""The manifest equals a tree built row by row, in blocks of any height, and its layout has a place for every node."""

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulage.llm import merkle_manifest

COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string, node string, rank string, part string"


def made_up_rows() -> list[tuple]:
    rows = [(i, f"s{i % 3}", ["en", "en", "en", "de", "ñ"][i % 5], i, f"Text {i}") for i in range(700)]
    return rows + [(None, None, None, None, None), (701, "s", None, 4, "ÀBC"), (702, "s", "one", 1, "A"), (5, "s0", "en", 5, "Text 5"), (703, "s", "", 0, "")]


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 8
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 8])))
        at = [i // 8 for i in at]
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def by_hand(rows: list[tuple]) -> Counter:
    languages = defaultdict(list)
    for row in rows:
        languages[row[2]].append(row)
    order = sorted(languages, key=lambda x: (x is not None, (x or "").encode()))
    for lang in order:
        languages[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = [tree([leaf(r) for r in languages[lang]]) for lang in order]
    root, above = tree([subroot for subroot, _ in trees])
    found = Counter()
    for lang, (subroot, paths), rest in zip(order, trees, above):
        for row, path in zip(languages[lang], paths):
            changed = (*row[:4], row[4] and row[4].replace("T", "t"))
            node = leaf(changed)
            for before, after in path + rest:
                node = sha(before + node + after)
            found[row[0], leaf(row), subroot, root, sha("".join(a + b for a, b in path + rest)), node, node == root] += 1
    return found


@pytest.mark.parametrize("height", [4, 2])
def test_manifest_equals_one_built_by_hand(spark, height):
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in made_up_rows()], COLUMNS)
    rows = merkle_manifest.manifest(docs, F.translate("text", "T", "t"), height).collect()
    assert Counter(tuple(r) for r in rows) == by_hand(made_up_rows())
    assert {r.verified for r in rows} == {True, False}


def test_rows_as_they_are_are_verified(spark):
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in made_up_rows()[:20]], COLUMNS)
    assert all(r.verified for r in merkle_manifest.manifest(docs).collect())
    assert merkle_manifest.manifest(docs.limit(0)).count() == 0


@pytest.mark.parametrize("height", [1, 2, 3, 5])
def test_every_node_has_its_own_place(height):
    places = np.concatenate([merkle_manifest.address(height, depth, np.arange(8 ** depth)) for depth in range(height)])
    assert sorted(places.tolist()) == list(range(merkle_manifest.nodes_in(height)))


def test_subtrees_lie_together():
    """In a tree of four levels, each subtree of the lower two levels is one stretch of nine nodes after the upper two."""
    for subtree in (0, 17, 63):
        own = [merkle_manifest.address(4, 2, np.array([subtree])), merkle_manifest.address(4, 3, subtree * 8 + np.arange(8))]
        assert np.concatenate(own).tolist() == list(range(9 + 9 * subtree, 18 + 9 * subtree))
