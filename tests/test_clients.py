"""Similar names equal those found by comparing every two."""

import random
import unicodedata
from itertools import combinations

from compare import data_dir
from haulage.operators.similar import similar_pairs
from haulage.plans import clients
from haulage.sources.tables import read_tables


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_no_similar_pair_is_lost(spark):
    chance = random.Random(6)
    names = {"a", "ab", "b", "漢字", "aaaaaaaaaaaa", "aaaaaaaaaa", "transportes ñandú", "transportes nandu", "transportes ñandu"}
    for base in ("transportes del sur", "transportes del norte", "agro", "lomas", "minera ábaco"):
        for _ in range(25):
            name = list(base)
            for _ in range(chance.randint(0, 3)):
                at = chance.randint(0, len(name))
                name[at:at + chance.randint(0, 1)] = chance.choice(["", "x", "s", "é"])
            names.add("".join(name))
    table = spark.createDataFrame([(g, x) for x in sorted(names - {""}) for g in ("n", "s") if g == "n" or len(x) % 2], "region string, name string")
    found = {(r.region, r.a, r.b): r.edits for r in similar_pairs(table, "region", "name").collect()}
    want = {}
    for region in ("n", "s"):
        own = sorted(r.name for r in table.collect() if r.region == region)
        want |= {(region, a, b): d for a, b in combinations(own, 2) if (d := distance(a, b)) <= 2}
    assert found == want and len(want) > 200


def test_client_matches_of_the_tables(spark):
    t = read_tables(spark, data_dir("odd"), ["accounts", "places"])

    def plain(text):
        return " ".join(unicodedata.normalize("NFC", text or "").split()).lower()

    regions = {r.place_id: plain(r.region) for r in t["places"].collect()}
    groups = {}
    for r in t["accounts"].collect():
        if plain(r.client_name) and regions.get(r.place_id):
            groups.setdefault(regions[r.place_id], []).append((r.client_id, plain(r.client_name)))
    want = {}
    for own in groups.values():
        for (a, x), (b, y) in combinations(sorted(own), 2):
            if abs(len(x) - len(y)) <= 2 and (d := distance(x, y)) <= 2:
                want[a, b] = d
    rows = clients.client_matches(t["accounts"], t["places"]).collect()
    assert {(r.first_id, r.second_id): r.edits for r in rows} == want and len(rows) == len(want) > 0
