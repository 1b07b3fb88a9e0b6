"""Near-duplicate document clustering using weighted MinHash over TF-IDF shingles.

Exact duplicates are collapsed into one text first. Texts that match on a MinHash band share an LSH bucket, and two
texts in a bucket are linked if their weighted Jaccard similarity meets the threshold. A class is a connected component.

The more often a text is duplicated, the lower its shingle weights are relative to those introduced by an edit, so
TF-IDF alone would split the largest classes. Texts are therefore also sampled and compared with uniform weights, and
either similarity can create an edge: common shingles can help two texts match, but never prevent a match.

Buckets are neither capped nor expanded into pairs. Texts are compared within bounded-size tiles, each of which
returns only a spanning forest. This runs in two phases:

1. The texts in a bucket are split into blocks, and each block is tiled with the pivots (first texts) of its members'
   few largest buckets. This resolves near-duplicate groups of any size with about one comparison per text.
2. If a bucket still contains multiple classes, blocks with texts outside its largest class are compared with all
   other blocks in the bucket. This finds all remaining edges.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.arrays import build_list_array
from payrisk.llm.batches import Columns, map_groups, sanitise_utf8
from payrisk.llm.joins import split_by_bloom_filter, salted_left_join
from payrisk.llm.shingles import (
    ShingleBags,
    ShingleWeights,
    map_with_frequencies,
    pack_frequencies,
)
from payrisk.llm.weighted_minhash import ConsistentSampler, find_spanning_edges
from payrisk.operators.graph import connected_components
from payrisk.operators.joins import lookup_join, null_safe_anti_join
from payrisk.sources.scratch import materialize_as_parquet, short_lived_shuffles

# Per-text overhead in a tile, on top of the text bytes. This also bounds the number of texts per tile.
_OVERHEAD_BYTES = 1024
_PIVOTS = 4


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    With 24 bands of 6 rows per weighting, a pair with similarity 0.8 shares a bucket with probability 0.9993.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 6
    block_bytes: int = 2 << 20
    seed: int = 0


def find_near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (the smallest id in its class), ``class_size`` and ``kept`` flag.

    Words are compared after removing ASCII punctuation and lowercasing A-Z. A text with no words matches only
    its exact duplicates, and null text is treated as empty. The kept row has the smallest id, with nulls last
    and ties broken by text hash. Duplicate rows all get the same result. Texts are compared in full, other
    columns are ignored, and empty input produces empty output.
    """
    _, duplicate_texts = _classify(docs, settings)
    return salted_left_join(
        docs.select("doc_id", _fingerprint()), duplicate_texts, "fingerprint"
    ).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        _is_kept().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Deduplicate to exactly one row per class (the kept row), preserving all columns."""
    doc_keys, duplicate_texts = _classify(docs, settings)
    join_keys = ["fingerprint", "doc_id"]
    keys_to_drop = salted_left_join(doc_keys, duplicate_texts, "fingerprint").filter(
        ~_is_kept()
    )
    keyed_docs = docs.select(_fingerprint(), "doc_id", F.struct("*").alias("doc"))
    candidates, unique_docs = split_by_bloom_filter(
        keyed_docs, duplicate_texts, "fingerprint"
    )
    deduplicated = candidates.groupBy(*join_keys).agg(F.first("doc").alias("doc"))
    return (
        null_safe_anti_join(deduplicated, keys_to_drop, join_keys)
        .unionByName(unique_docs)
        .select("doc.*")
    )


def _is_kept() -> Column:
    return F.col("class_size").isNull() | (
        F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    )


def _fingerprint() -> Column:
    return F.substring(
        F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256), 1, 32
    ).alias("fingerprint")


def _classify(
    docs: DataFrame, settings: NearDuplicateSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct (``doc_id``, ``fingerprint``) pairs, and class metadata for texts in multi-row classes."""
    n_docs, n_bytes = (
        docs.select(sanitise_utf8())
        .agg(F.count("*"), F.sum(F.octet_length("text")))
        .first()
    )
    n_blocks = ((n_bytes or 0) + n_docs * _OVERHEAD_BYTES) // settings.block_bytes + 1
    weights = ShingleWeights(settings.shingle_words, n_docs)
    with short_lived_shuffles(docs.sparkSession):
        signatures = materialize_as_parquet(
            _compute_signatures(docs, n_blocks, weights, settings)
        )
    signature_aggs = (F.first(name).alias(name) for name in ("buckets", "frequencies"))
    texts = materialize_as_parquet(
        signatures.groupBy("fingerprint", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.sum("copies").alias("copies"),
            *signature_aggs,
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    bucket_entries = materialize_as_parquet(_find_shared_buckets(texts))
    by_size = F.sort_array(F.collect_list(F.struct("members", "pivot")), asc=False)
    pivots = bucket_entries.groupBy("node").agg(
        F.slice(F.array_distinct(by_size["pivot"]), 1, _PIVOTS).alias("pivots")
    )
    candidates = materialize_as_parquet(texts.join(pivots, "node"))
    find_edges = partial(
        _links, _join_candidate_texts(candidates, docs), weights, settings.threshold
    )

    nodes = candidates.select("node", "size", F.col("node").alias("class"))
    nodes = _merge_linked_classes(
        nodes,
        find_edges(_assign_initial_tiles(candidates, settings.block_bytes), nodes),
    )
    nodes = _merge_linked_classes(
        nodes,
        find_edges(
            _assign_remaining_tiles(bucket_entries, nodes, settings.block_bytes), nodes
        ),
    )
    return signatures.select("doc_id", "fingerprint"), materialize_as_parquet(
        _summarise_classes(texts, nodes)
    )


def _compute_signatures(
    docs: DataFrame,
    n_blocks: int,
    weights: ShingleWeights,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return each distinct row with its ``copies`` count, LSH ``buckets`` and shingle document ``frequencies``."""
    sampler = docs.sparkSession.sparkContext.broadcast(
        ConsistentSampler(settings.bands, settings.rows, settings.seed)
    )

    def compute_block_signatures(
        block: pa.Table, counts: ShingleBags, frequencies: np.ndarray
    ) -> Columns:
        nonempty_rows = np.flatnonzero(np.diff(counts.bounds))
        buckets = sampler.value.buckets(weights.of_counts(counts, frequencies))
        return {
            name: block[name].combine_chunks()
            for name in ("doc_id", "fingerprint", "copies")
        } | {
            "size": pc.binary_length(block["text"])
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
            + _OVERHEAD_BYTES,
            "buckets": build_list_array(
                np.repeat(nonempty_rows, buckets.shape[1]),
                block.num_rows,
                pa.array(buckets.ravel()),
            ),
            "frequencies": pack_frequencies(counts, frequencies),
        }

    # Hashing on the id spreads duplicate texts across blocks to avoid skew. Identical rows collapse into one.
    blocks = (
        docs.select("doc_id", _fingerprint(), sanitise_utf8())
        .withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "fingerprint"), F.lit(n_blocks))
        )
        .repartition("block")
        .groupBy("block", "fingerprint", "doc_id")
        .agg(F.count("*").alias("copies"), F.first("text").alias("text"))
    )
    key_schema = (
        f"doc_id {blocks.schema['doc_id'].dataType.simpleString()}, fingerprint string"
    )
    schema = (
        f"{key_schema}, copies long, size long, buckets array<long>, frequencies binary"
    )
    return map_with_frequencies(
        blocks, weights.width, n_blocks, compute_block_signatures, schema
    )


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return one row per text and shared ``bucket``, with its ``members`` count and smallest node as ``pivot``."""
    bucket_entries = texts.select("node", F.explode("buckets").alias("bucket"))
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    shared_buckets = materialize_as_parquet(buckets.filter(F.col("members") > 1))
    return split_by_bloom_filter(bucket_entries, shared_buckets, "bucket")[0].join(
        shared_buckets, "bucket"
    )


def _join_candidate_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``node``, ``buckets``, ``frequencies`` and ``text`` for texts that share at least one bucket."""
    possible_matches, _ = split_by_bloom_filter(
        docs.select(_fingerprint(), "doc_id", sanitise_utf8()),
        candidates,
        "fingerprint",
    )
    matched = lookup_join(
        possible_matches.distinct(), candidates, ["fingerprint", "doc_id"]
    )
    return materialize_as_parquet(
        matched.select("node", "buckets", "frequencies", "text")
    )


def _assign_blocks(nodes: DataFrame, group_col: str, block_bytes: int) -> DataFrame:
    """Assign each node a ``block`` by group, hash-splitting oversized groups into blocks of about ``block_bytes``."""
    block_counts = nodes.groupBy(group_col).agg(
        F.ceil(F.sum("size") / block_bytes).alias("pieces")
    )
    return lookup_join(nodes, block_counts, [group_col]).withColumn(
        "block", F.xxhash64(group_col, F.pmod(F.xxhash64("node"), "pieces"))
    )


def _assign_initial_tiles(candidates: DataFrame, block_bytes: int) -> DataFrame:
    blocks = _assign_blocks(
        candidates.withColumn("home", F.col("pivots")[0]), "home", block_bytes
    )
    node = F.explode(F.array_append("pivots", F.col("node")))
    return blocks.select(node.alias("node"), F.col("block").alias("tile")).distinct()


def _assign_remaining_tiles(
    bucket_entries: DataFrame, nodes: DataFrame, block_bytes: int
) -> DataFrame:
    labelled = bucket_entries.join(nodes, "node")
    class_counts = labelled.groupBy("bucket", "class").count()
    bucket_stats = class_counts.groupBy("bucket").agg(
        F.max_by("class", "count").alias("main"), F.count("*").alias("classes")
    )
    unresolved = labelled.join(
        materialize_as_parquet(bucket_stats.filter(F.col("classes") > 1)), "bucket"
    )

    # A text has one bucket per band. Texts outside a bucket's largest class get separate blocks, so the blocks
    # of a large class need not be compared with each other.
    is_minority = (F.col("class") != F.col("main")).alias("stray")
    node_buckets = unresolved.groupBy("node", "size").agg(
        F.xxhash64(
            F.max_by("main", F.struct("members", "main")), F.max(is_minority)
        ).alias("neighbourhood"),
        F.collect_list(F.struct("bucket", is_minority)).alias("buckets"),
    )
    blocks = _assign_blocks(node_buckets, "neighbourhood", block_bytes)
    assignments = materialize_as_parquet(
        blocks.select("node", "block", F.inline("buckets"))
    )
    bucket_blocks = assignments.select("bucket", "block").distinct()
    minority_blocks = (
        assignments.filter("stray")
        .select("bucket", F.col("block").alias("other"))
        .distinct()
    )
    tile = F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
    block_tiles = lookup_join(bucket_blocks, minority_blocks, ["bucket"]).select(
        "bucket",
        tile.alias("tile"),
        F.explode(F.array("block", "other")).alias("block"),
    )
    return (
        assignments.join(block_tiles.distinct(), ["bucket", "block"])
        .select("node", "tile")
        .distinct()
    )


def _links(
    texts: DataFrame,
    weights: ShingleWeights,
    threshold: float,
    tiles: DataFrame,
    nodes: DataFrame,
) -> DataFrame:
    """Compare the texts in each tile and return the edges between their classes as ``start`` and ``end``."""

    def find_tile_edges(tile: pa.Table) -> Columns:
        classes = tile["class"].to_numpy()
        buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(tile.num_rows, -1)
        bags = weights.of(
            tile["text"].combine_chunks(), tile["frequencies"].combine_chunks()
        )
        edges = find_spanning_edges(bags, buckets, classes, threshold)
        start, end = classes[np.array(list(edges), int).reshape(-1, 2)].T
        return {"start": start, "end": end}

    members = tiles.join(nodes, "node").join(texts, "node")
    return materialize_as_parquet(
        map_groups(members, "tile", find_tile_edges, "start long, end long")
    )


def _merge_linked_classes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the classes connected by ``edges`` and return the relabelled nodes."""
    if edges.isEmpty():
        return nodes
    components = connected_components(
        edges.select(*(F.col(name).cast("string") for name in edges.columns))
    )
    class_mapping = components.select(
        F.col("node").cast("long").alias("class"), F.col("component").cast("long")
    )
    relabelled = nodes.join(class_mapping, "class", "left").withColumn(
        "class", F.coalesce("component", "class")
    )
    return materialize_as_parquet(relabelled.drop("component"))


def _summarise_classes(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    labelled = texts.join(nodes.select("node", "class"), "node", "left")
    labelled = labelled.filter(F.col("class").isNotNull() | (F.col("copies") > 1))
    labelled = labelled.withColumn("class", F.coalesce("class", "node"))
    representative = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint"))
    classes = labelled.groupBy("class").agg(
        representative.alias("first"), F.sum("copies").alias("class_size")
    )
    return lookup_join(
        labelled, classes.filter(F.col("class_size") > 1), ["class"]
    ).select(
        "fingerprint",
        "copies",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("fingerprint") == F.col("first.fingerprint")).alias("leads"),
    )
