"""Pointer doubling against a direct walk on random pointer graphs."""

import random

from tillroll.operators.pointers import resolve_pointers


def _walk(nxt, node, n):
    seen, cur, hops = {node}, node, 0
    while nxt.get(cur) is not None:
        cur = nxt[cur]
        hops += 1
        if cur in seen:
            return None, None, True
        seen.add(cur)
    return cur, hops, False


def test_matches_direct_walk(spark):
    rng = random.Random(7)
    n = 60
    nxt = {i: (rng.randrange(n) if rng.random() < 0.8 else None) for i in range(n)}
    nxt[5] = 5
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node long")
    edges = spark.createDataFrame([(k, v) for k, v in nxt.items() if v is not None], "node long, next long")
    got = {r.node: (r.root, r.hops, r.cycle) for r in resolve_pointers(nodes, edges).collect()}
    assert got == {i: _walk(nxt, i, n) for i in range(n)}


def test_long_chain(spark):
    n = 200
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)], "node long, next long")
    got = {r.node: (r.root, r.hops) for r in resolve_pointers(nodes, edges).collect()}
    assert got[0] == (n - 1, n - 1) and got[n - 1] == (n - 1, 0)
