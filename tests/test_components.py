"""Test connected components against a flood-fill reference implementation."""

import random
from collections import defaultdict
from itertools import pairwise

from pyspark.sql.functions import col, count, when

from capstrata.operators.components import find_connected_components
from capstrata.operators.groups import with_group_aggregates
from tests.builders import collect_by_key, make_df


def flood_fill(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for root in sorted(neighbours):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in roots:
                roots[node] = root
                frontier += neighbours[node]
    return {node: root for node, root in roots.items() if node != root}


def test_components_match_flood_fill_for_long_chains_hubs_and_cycles(spark):
    rng = random.Random(5)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += list(pairwise(range(1000, 1130)))
    edges += [(2500, node) for node in range(2000, 3000)]
    edges += [
        (rng.randrange(4000, 4200), rng.randrange(4000, 4200)) for _ in range(150)
    ]
    edges += [(9000, 9000), (9001, 9002), (9002, 9001), (9001, 9002)]
    roots_df = find_connected_components(
        make_df(spark, ({"a": a, "b": b} for a, b in edges), "a int, b int")
    )
    assert {
        node: row["root"] for node, row in collect_by_key(roots_df, "node").items()
    } == flood_fill(edges)


def test_empty_edge_list_returns_no_components(spark):
    assert find_connected_components(make_df(spark, [], "a int, b int")).isEmpty()


def test_group_aggregates_are_added_to_every_row(spark):
    df = spark.range(3000).withColumn(
        "key", when(col("id") < 2000, -1).otherwise(col("id"))
    )
    sizes = collect_by_key(
        with_group_aggregates(df, "key", "id", count("*").alias("size"))
    )
    assert {id: row["size"] for id, row in sizes.items()} == {
        id: 2000 if id < 2000 else 1 for id in range(3000)
    }
