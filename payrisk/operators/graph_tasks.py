"""Executor-side graph algorithms that operate on a bounded chunk of edges."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa

# Any subset of edges can be contracted independently, so a task buffers at most this many Arrow batches.
_MAX_BUFFERED_BATCHES = 25


def local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to its leader, the smallest node ID reachable through the buffered edges.

    ``place`` is the node's visit order in a depth-first traversal from that leader.
    """
    while buffered_batches := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        neighbours = _build_adjacency_list(pa.Table.from_batches(buffered_batches))
        leaders = {}
        for leader in sorted(neighbours):
            stack = [leader]
            while stack:
                if (node := stack.pop()) not in leaders:
                    leaders[node] = leader
                    stack += neighbours[node]
        visit_order = pa.array(range(len(leaders)), pa.int32())
        yield pa.record_batch(
            {
                "node": list(leaders),
                "leader": list(leaders.values()),
                "place": visit_order,
            }
        )


def local_search(chunk: pa.Table) -> pa.Table:
    """Run Dijkstra from the seed rows to find the minimum (``steps``, ``origin``) of each reachable node."""
    is_edge = chunk["origin"].is_null()
    neighbours = _build_adjacency_list(chunk.filter(is_edge))
    nearest = {}
    heap = sorted(
        zip(*chunk.select(["steps", "origin", "node"]).drop_null().to_pydict().values())
    )
    while heap:
        steps, origin, node = heapq.heappop(heap)
        if node not in nearest:
            nearest[node] = steps, origin
            for neighbour in neighbours[node]:
                heapq.heappush(heap, (steps + 1, origin, neighbour))
    steps, origins = zip(*nearest.values())
    return pa.table(
        {"node": list(nearest), "steps": pa.array(steps, pa.int32()), "origin": origins}
    )


def _build_adjacency_list(edges: pa.Table) -> defaultdict[str, list[str]]:
    neighbours = defaultdict(list)
    for start, end in zip(edges["start"].to_pylist(), edges["end"].to_pylist()):
        neighbours[start].append(end)
        neighbours[end].append(start)
    return neighbours
