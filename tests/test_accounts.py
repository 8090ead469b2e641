"""Linked accounts, current profiles and anonymous figures against plain Python on made-up rows."""

import datetime as dt
import random

import pytest
from shoplytics.operators.components import smallest_linked


def plain_groups(nodes, links):
    """The smallest member of each node's group."""
    of = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(300)],  # a long chain
    [(7, i) for i in range(200)] + [(500, 501), (501, 500), (9, 9), (600, 600)],
    [(random.Random(i).randrange(400), random.Random(-i).randrange(400)) for i in range(170)],
    [],
])
def test_groups_of_links(spark, links):
    expected = plain_groups({n for link in links for n in link}, links)
    got = {r.node: r.smallest for r in smallest_linked(spark.createDataFrame(links, "one bigint, two bigint")).collect()}
    alone = {a for a, b in links if a == b} - {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: low for n, low in expected.items() if n not in alone}
