"""Critical edges equal those found by removing every edge in turn."""

import random
from collections import defaultdict

import pytest

from compare import data_dir
from haulage.operators.bridges import critical_edges
from haulage.plans import network


def reached(edges, start, without):
    ways = defaultdict(list)
    for edge, a, b in edges:
        if edge != without:
            ways[a].append(b)
            ways[b].append(a)
    seen, todo = {start}, [start]
    while todo:
        for node in ways[todo.pop()]:
            if node not in seen:
                seen.add(node)
                todo.append(node)
    return seen


def by_removal(edges) -> dict:
    out = {}
    for edge, a, b in edges:
        side = reached(edges, a, edge)
        if b not in side:
            out[edge] = min(len(side), len(reached(edges, b, edge)))
    return out


def made_up_graphs():
    chance = random.Random(2)
    sparse = [(f"r{i}", f"p{chance.randrange(60)}", f"p{chance.randrange(60)}") for i in range(62)]
    chain = [(f"c{i}", f"n{i:02d}", f"n{i + 1:02d}") for i in range(40)]
    star = [(f"s{i}", "hub", f"leaf{i}") for i in range(30)] + [("twice", "leaf3", "hub"), ("loop", "hub", "hub")]
    return {"sparse": sparse, "chain and star": chain + star}


@pytest.mark.parametrize("name", made_up_graphs())
def test_critical_edges_equal_removing_each(spark, name):
    edges = made_up_graphs()[name]
    rows = critical_edges(spark.createDataFrame(edges, "edge string, src string, dst string")).collect()
    assert {r.edge: r.nodes_cut_off for r in rows} == by_removal(edges) and len(rows) == len({r.edge for r in rows})


def test_critical_routes_of_the_tables(spark):
    routes = spark.read.parquet(f"{data_dir('odd')}/routes.parquet")
    found = {r.route_id: r.places_cut_off for r in network.critical_routes(routes).collect()}
    assert found == by_removal([(r.route_id, r.origin_id, r.destination_id) for r in routes.collect()])
