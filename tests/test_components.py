"""Connected components and product groups against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from catalog_analytics.operators.components import connected_components
from catalog_analytics.plans.products import product_groups


def smallest_of_group(links):
    group = {node: {node} for link in links for node in link}
    for a, b in links:
        if group[a] is not group[b]:
            merged = group[a] | group[b]
            group.update({node: merged for node in merged})
    return {node: min(nodes) for node, nodes in group.items()}


def random_links(seed):
    draw = random.Random(seed)
    return [(draw.randrange(300), draw.randrange(300)) for _ in range(180 + 40 * seed)]


CHAIN = [(n, n + 1) for n in range(400)]
SHUFFLED = random.Random(5).sample(range(400), 400)
CASES = {
    "chain": CHAIN,
    "chain in random order": list(zip(SHUFFLED, SHUFFLED[1:])),
    "star around the greatest": [(900, n) for n in range(500)],
    "repeated and own links": [(1, 2), (2, 1), (1, 2), (7, 7), (5, 4)],
    "random 0": random_links(0),
    "random 1": random_links(1),
}


@pytest.mark.parametrize("name", CASES)
def test_components(spark, name):
    links = CASES[name]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {node: smallest for node, smallest in smallest_of_group(links).items() if node != smallest}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(None, 3), (4, 4)], "a long, b long")).count() == 0


def test_product_groups(spark):
    rows = [
        ("b", "X1,X2"), ("a", "X3"), ("c", "X2,X3"), ("Z", "x1"), ("", ",,"), ("é", "Y1"), ("d", "Y1, Y1"),
        ("e", None), ("e", " Y1"), (None, "X1,Y1"), ("f", ""), ("b", None),
    ]
    found = {r.id: (r.group_id, r.group_size) for r in product_groups(spark.createDataFrame(rows, "id string, asins string")).collect()}
    assert found == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "Z": ("Z", 1), "": ("", 1), "f": ("f", 1),
        "d": ("d", 3), "é": ("d", 3), "e": ("d", 3),
    }


def test_product_groups_of_no_items(spark):
    assert product_groups(spark.createDataFrame([], "id string, asins string")).count() == 0
