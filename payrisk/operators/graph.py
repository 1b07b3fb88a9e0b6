"""Connected components and shortest distances for an undirected graph with string node IDs.

Edges are given by the ``start`` and ``end`` columns. Both algorithms run to convergence regardless
of path length and materialize each iteration in the shared checkpoint directory.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.operators import graph_tasks
from payrisk.operators.joins import null_safe_semi_join
from payrisk.sources.scratch import materialize_as_parquet

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_tasks)

CHUNK_EDGES = 200_000
_PRIORITY_DIGITS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour
    with the best random priority, removing a constant fraction of the nodes per iteration in
    expectation. In this variant, a task traverses all its local edges rather than a single hop. Any
    edge can be processed by any task, so high-degree nodes need no skew handling.
    """
    return _contract_graph(edges).select("node", F.col("leader").alias("component"))


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its final ``leader`` and a ``path`` of its positions in each merge, latest first."""
    leader_mappings = []
    for iteration in count():
        leaders = materialize_as_parquet(_select_leaders(edges, iteration))
        leader_mappings.append(leaders)
        edges = materialize_as_parquet(_contract_edges(edges, leaders.drop("path")))
        if edges.isEmpty():
            return reduce(_compose_leader_mappings, reversed(leader_mappings))


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def prepend_priority(node_col: str) -> Column:
        priority = F.lpad(
            F.hex(F.xxhash64(F.lit(iteration), node_col)), _PRIORITY_DIGITS, "0"
        )
        return F.concat(priority, node_col).alias(node_col)

    candidates = edges.select(
        prepend_priority("start"), prepend_priority("end")
    ).mapInArrow(graph_tasks.local_leaders, "node string, leader string, place int")
    best = candidates.groupBy("node").agg(
        F.min("leader").alias("leader"), F.min_by("place", "leader").alias("place")
    )
    unprefixed_ids = (
        F.substr(name, F.lit(_PRIORITY_DIGITS + 1)).alias(name)
        for name in ("node", "leader")
    )
    return best.select(*unprefixed_ids, F.array("place").alias("path"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = edges.join(leaders.toDF("start", "first"), "start").join(
        leaders.toDF("end", "second"), "end"
    )
    return (
        relabelled.filter(F.col("first") != F.col("second"))
        .select(
            F.least("first", "second").alias("start"),
            F.greatest("first", "second").alias("end"),
        )
        .distinct()
    )


def _compose_leader_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("leader", "final", "above"), "leader", "left")
    path = F.coalesce(F.concat("above", "path"), "path")
    return joined.select(
        "node", F.coalesce("final", "leader").alias("leader"), path.alias("path")
    )


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, chunk_size: int = CHUNK_EDGES
) -> DataFrame:
    """Return the nearest source (``origin``) and its distance (``steps``) for each reachable ``node``.

    Ties are broken by the smallest source ID. Neighbouring edges are partitioned into chunks of at most
    ``chunk_size`` edges. Each iteration propagates distances throughout every chunk with an improved
    distance, then takes the minimum at the boundary nodes shared between chunks. The iteration count thus
    depends on how many chunks a shortest path crosses rather than on its length.
    """
    chunks = materialize_as_parquet(_partition_edges(edges, chunk_size))
    distances = frontier = materialize_as_parquet(
        sources.select("node", F.lit(0).alias("steps"), F.col("node").alias("origin"))
    )
    chunk_nodes = chunks.select(
        "chunk", F.explode(F.array("start", "end")).alias("node")
    ).distinct()
    boundary_nodes = (
        chunk_nodes.groupBy("node").count().filter(F.col("count") > 1).select("node")
    )
    entry_nodes = materialize_as_parquet(
        null_safe_semi_join(
            chunk_nodes, boundary_nodes.union(distances.select("node")), ["node"]
        )
    )
    while not frontier.isEmpty():
        candidates = null_safe_semi_join(
            _spread(chunks, entry_nodes, frontier), entry_nodes, ["node"]
        )
        merged = materialize_as_parquet(_merge_min_distances(distances, candidates))
        distances = merged.drop("improved")
        frontier = merged.filter("improved").drop("improved")
    return _merge_min_distances(
        distances, _spread(chunks, entry_nodes, distances)
    ).drop("improved")


def _partition_edges(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Assign each edge to a ``chunk``. Sorting by contraction path co-locates nodes that merged early."""
    sort_cols = ["leader", "path", "end"]
    edges_with_paths = edges.join(
        _contract_graph(edges).withColumnRenamed("node", "start"), "start"
    )
    sorted_edges = edges_with_paths.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_edges.select(
        "start",
        "end",
        F.expr(f"monotonically_increasing_id() DIV {chunk_size}").alias("chunk"),
    )


def _spread(chunks: DataFrame, gates: DataFrame, distances: DataFrame) -> DataFrame:
    seeds = gates.join(distances, "node")
    seeded = null_safe_semi_join(chunks, seeds, ["chunk"]).unionByName(
        seeds, allowMissingColumns=True
    )
    return seeded.groupBy("chunk").applyInArrow(
        graph_tasks.local_search, "node string, steps int, origin string"
    )


def _merge_min_distances(current: DataFrame, candidates: DataFrame) -> DataFrame:
    combined = current.withColumn("improved", F.lit(False)).unionByName(
        candidates.withColumn("improved", F.lit(True))
    )
    min_distance = F.min(F.struct("steps", "origin", "improved"))
    return (
        combined.groupBy("node")
        .agg(min_distance.alias("least"))
        .select("node", "least.*")
    )
