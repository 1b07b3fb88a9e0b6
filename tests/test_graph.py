"""Tests for connected components and shortest paths against a reference BFS on chain, star and random graphs."""

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import Mock

import pytest

from payrisk.operators import graph
from payrisk.plans.risk import blacklist_distance, linked_shop_groups
from tests.builders import (
    bounce,
    make_buyer,
    collect_by_key,
    make_list_entry,
    shop,
    tables,
)
from tests.sessions import configured

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def find_nearest_sources_reference(edges, sources):
    neighbours = defaultdict(set)
    for start, end in edges:
        neighbours[start].add(end)
        neighbours[end].add(start)
    nearest = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates_by_node = defaultdict(list)
        for node, (distance, origin) in frontier.items():
            for neighbour in neighbours[node] - nearest.keys():
                candidates_by_node[neighbour].append((distance + 1, origin))
        frontier = {
            node: min(candidates) for node, candidates in candidates_by_node.items()
        }
        nearest = nearest | frontier
    return nearest


def make_mixed_graph(chain_length):
    rng = random.Random(chain_length)
    chain = [f"chain{i:04}" for i in range(chain_length)]
    hub_edges = [("hub", f"leaf{i}") for i in range(200)]
    random_edges = [
        (f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(130)
    ]
    corner_case_edges = [
        ("", "\U0001f600"),
        ("", "Ａ"),
        ("a\0b", "a\0c"),
        ("loop", "loop"),
        ("x", "y"),
        ("y", "x"),
    ]
    return [
        *pairwise(chain),
        ("leaf0", chain[0]),
        *hub_edges,
        *random_edges,
        *corner_case_edges,
    ]


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "start string, end string")


@pytest.mark.parametrize(
    ("chain_length", "config"), [(1500, {}), (40, MULTI_PARTITION_CONF)]
)
def test_connected_components_match_reference(spark, chain_length, config):
    edges = make_mixed_graph(chain_length)
    with configured(spark, config):
        labels = collect_by_key(
            graph.connected_components(make_edges_df(spark, edges)), "node", "component"
        )
    nodes_by_component = defaultdict(set)
    for node, label in labels.items():
        nodes_by_component[label].add(node)
    assert set(labels) == {node for edge in edges for node in edge}
    assert all(
        nodes == set(find_nearest_sources_reference(edges, [min(nodes)]))
        for nodes in nodes_by_component.values()
    )


@pytest.mark.parametrize(
    ("chain_length", "chunk_edges"), [(1500, graph.CHUNK_EDGES), (100, 60)]
)
def test_nearest_sources_match_reference_for_single_and_multiple_chunks(
    spark, chain_length, chunk_edges
):
    edges = make_mixed_graph(chain_length)
    sources = [
        "leaf9",
        "leaf10",
        "\U0001f600",
        "Ａ",
        "alone",
        *(f"n{i}" for i in range(0, 150, 7)),
    ]
    sources_df = spark.createDataFrame([(source,) for source in sources], "node string")
    result_df = graph.find_nearest_sources(
        make_edges_df(spark, edges), sources_df, chunk_edges
    )
    assert collect_by_key(
        result_df, "node", "steps", "origin"
    ) == find_nearest_sources_reference(edges, sources)


def test_multi_chunk_chain_converges_in_far_fewer_iterations_than_hops(
    spark, monkeypatch
):
    rng = random.Random(0)
    chain = [f"n{i}" for i in rng.sample(range(3000), 3000)]
    edges = rng.sample(list(pairwise(chain)), 2999)
    spread_spy = Mock(wraps=graph._spread)
    monkeypatch.setattr(graph, "_spread", spread_spy)

    result_df = graph.find_nearest_sources(
        make_edges_df(spark, edges),
        spark.createDataFrame([(chain[0],)], "node string"),
        300,
    )
    assert collect_by_key(result_df, "node", "steps") == {
        node: distance for distance, node in enumerate(chain)
    }
    chunk_sizes = collect_by_key(
        spread_spy.call_args.args[0].groupBy("chunk").count(), "chunk", "count"
    ).values()
    assert len(chunk_sizes) >= 10 and max(chunk_sizes) <= 300
    assert spread_spy.call_count <= 40


def test_shop_links_ignore_invalid_phones_and_excluded_shops(spark):
    phones_by_shop = {
        "B10": ["555-01", "000"],
        "B2": ["(555) 01", "555-02"],
        "B3": ["55502", "555-03"],
        "B7": ["555-03", "555-04"],
        "B4": ["555-04", "000", None],
    }
    source_tables = tables(
        spark,
        businesses=[shop(bid) for bid in phones_by_shop],
        buyers=[
            make_buyer(f"{bid} {phone}", bid, phone)
            for bid, phones in phones_by_shop.items()
            for phone in phones
        ],
        exception_lists=[
            make_list_entry("B10", "blacklist"),
            make_list_entry("B3", "whitelist"),
        ],
        cheque_ledger=[bounce("B2"), bounce("B3"), bounce("B7")],
    )
    groups = collect_by_key(
        linked_shop_groups(spark, source_tables),
        "bid",
        "group_id",
        "group_shops",
        "group_bounces",
    )
    assert groups == dict.fromkeys(["B10", "B2", "B3"], ("B10", 3, 2)) | {
        "B4": ("B4", 1, 0)
    }
    assert collect_by_key(blacklist_distance(spark, source_tables), "bid", "hops") == {
        "B10": 0,
        "B2": 1,
        "B3": 2,
    }
