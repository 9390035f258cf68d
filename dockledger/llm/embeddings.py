"""Find near-duplicate embeddings by cosine similarity using an inverted multi-index.

Identical vectors are deduplicated first. Each distinct vector is then indexed in its nearest cell
and probes enough of its nearest cells to meet the target recall. Within a cell, query vectors
(``visitor`` in column names) are compared exactly with indexed vectors (``resident``) in tiles of
bounded size. Each tile returns only link counts and a spanning forest of its links.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    expr,
    forall,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
)

from dockledger.llm.arrays import to_list_array, union_components
from dockledger.llm.batches import map_column_batches, map_batches
from dockledger.llm.multi_index import MultiIndex, compute_probe_mask
from dockledger.llm.rows import sample_by_hash
from dockledger.operators.components import connected_components
from dockledger.operators.joins import skew_join
from dockledger.operators.stacking import create_literal_df, union_by_name
from dockledger.sources.scratch import materialize

# Target number of indexed vectors per cell, provided there are enough samples to train centroids.
RESIDENTS_PER_CELL = 64
SAMPLES_PER_CENTROID = 16
# Number of pairs at the similarity threshold used to choose the probe depth.
DEPTH_PROBES = 1024
# Approximate maximum number of vectors on each side (query and indexed) of a tile.
TILE_SIDE = 1024

_LINK_SCHEMA = "node long, n_links long, root long"


class SearchConfig(NamedTuple):
    """Similarity threshold, target recall and sample sizes for index tuning.

    The codebooks are fitted on up to ``sample_size`` vectors. Recall is measured by comparing up to
    ``recall_queries`` held-out vectors against all vectors by brute force.
    """

    min_cosine: float = 0.9
    target_recall: float = 0.97
    sample_size: int = 32_768
    recall_queries: int = 512


class TunedIndex(NamedTuple):
    """A fitted index, the number of cells to probe, and the recall measured at that depth."""

    index: MultiIndex
    depth: int
    recall: float


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Every link meets ``config.min_cosine`` in double precision. ``n_links`` counts the other rows
    linked directly, including duplicates, and ``component_id`` is the smallest id in the connected
    component. A row is kept if its id equals ``component_id``, so null ids are never kept. An
    ``embedding`` that is null, empty or zero, or has a null or non-finite element, has no links.
    Vectors only link to others of the same dimension, and each dimension has its own index.
    """
    input_df = embeddings.select(
        "vec_id", when(_is_valid_embedding(), col("embedding")).alias("embedding")
    )
    valid_df = input_df.filter("embedding IS NOT NULL")
    vectors_df = materialize(
        valid_df.groupBy("embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("least"))
        .withColumn("node", monotonically_increasing_id())
    )
    dim_counts = (
        vectors_df.groupBy(size("embedding")).count().filter("count > 1").collect()
    )
    link_dfs = [
        _find_links(vectors_df.filter(size("embedding") == dim), config)
        for dim, _ in dim_counts
    ]
    links_df = materialize(
        union_by_name(
            [create_literal_df(input_df.sparkSession, [], _LINK_SCHEMA), *link_dfs]
        )
    )

    members_df = (
        vectors_df.join(
            connected_components(links_df.select("node", "root")), "node", "left"
        )
        .join(
            links_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .withColumn("root", coalesce("root", "node"))
        .withColumn("n_links", expr("coalesce(n_links, 0) + copies - 1"))
    )
    components_df = members_df.groupBy("root").agg(F.min("least").alias("component_id"))
    results_df = skew_join(members_df, components_df, ["root"])
    invalid_df = input_df.filter("embedding IS NULL").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return (
        skew_join(valid_df, results_df, ["embedding"])
        .select("vec_id", "n_links", col("component_id").cast("long"))
        .union(invalid_df)
        .withColumn("kept", expr("coalesce(vec_id = component_id, false)"))
    )


def tune_index(
    vectors_df: DataFrame, config: SearchConfig = SearchConfig()
) -> TunedIndex:
    """Fit an index on distinct, valid vectors of the same dimension and tune its probe depth.

    The initial depth is estimated from pairs at the similarity threshold. It then doubles while
    recall on real links, measured against brute force, is below the target. Both steps use held-out
    vectors: centroids lie close to their training vectors, so the neighbours of those are found at
    a much lower depth than the neighbours of unseen vectors.
    """
    vectors_df = vectors_df.select("embedding")
    holdout_size = max(DEPTH_PROBES, config.recall_queries)
    sample_df = sample_by_hash(
        vectors_df, config.sample_size + holdout_size, xxhash64("embedding")
    )
    sample = _normalise_rows(sample_df.toArrow()["embedding"].combine_chunks())
    train_size = min(
        config.sample_size, len(sample) - min(holdout_size, len(sample) // 2)
    )
    train = sample[:train_size]
    held_out = sample[train_size:]
    target_centroids = isqrt(vectors_df.count() // RESIDENTS_PER_CELL)
    index = MultiIndex.fit(
        train, max(min(target_centroids, len(train) // SAMPLES_PER_CENTROID), 1)
    )
    if index.cells == 1:
        return TunedIndex(index, 1, 1.0)
    probes = held_out[:DEPTH_PROBES]
    queries = held_out[: config.recall_queries]
    depth = index.depth_for(probes, config.min_cosine, config.target_recall)
    while True:
        recall = _measure_recall(vectors_df, queries, index, depth, config.min_cosine)
        if recall >= config.target_recall or depth == index.cells:
            return TunedIndex(index, depth, recall)
        depth = min(2 * depth, index.cells)


def _is_valid_embedding() -> Column:
    all_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return all_finite & exists("embedding", lambda value: value != 0)


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _normalise_rows(embeddings: pa.ListArray) -> np.ndarray:
    matrix = _to_matrix(embeddings).astype(np.float64)
    matrix /= np.abs(matrix).max(
        axis=1, keepdims=True
    )  # Avoid overflow or underflow when squaring
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_into_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, -(-len(vectors) // TILE_SIDE))


def _measure_recall(
    vectors_df: DataFrame,
    queries: np.ndarray,
    index: MultiIndex,
    depth: int,
    min_cosine: float,
) -> float:
    """Return the fraction of true links of ``queries`` the index finds, or 1 if there are none."""
    query_cells = index.nearest_cells(queries, depth)

    def count_links(batch: pa.RecordBatch) -> list:
        true_counts, found_counts = [], []
        for block in _split_into_blocks(_normalise_rows(batch["embedding"])):
            is_linked = queries @ block.T >= min_cosine
            cells = index.nearest_cells(block, depth)
            is_probed = (
                compute_probe_mask(query_cells, cells)
                | compute_probe_mask(cells, query_cells).T
            )
            true_counts.append(is_linked.sum())
            found_counts.append((is_linked & is_probed).sum())
        return [true_counts, found_counts]

    totals = (
        map_batches(vectors_df, count_links, "n_true long, n_found long")
        .groupBy()
        .sum()
        .first()
    )
    n_true, n_found = (
        total - len(queries) for total in totals
    )  # Exclude each query's self-match
    return n_found / n_true if n_true > 0 else 1.0


def _find_links(vectors_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Return link counts and local roots from every tile, salting hot cells on both sides."""
    index, depth, _ = tune_index(vectors_df, config)

    def assign_cells(embeddings: pa.ListArray) -> pa.ListArray:
        cells = [
            index.nearest_cells(block, depth)
            for block in _split_into_blocks(_normalise_rows(embeddings))
        ]
        return to_list_array(
            np.concatenate(cells).ravel(), np.full(len(embeddings), depth)
        )

    cells = map_column_batches(vectors_df, assign_cells, "embedding", "array<long>")
    assigned_df = materialize(
        vectors_df.select("node", "copies", "embedding", cells.alias("cells"))
    )
    probes_df = assigned_df.select("*", posexplode("cells").alias("turn", "cell"))
    hot_cells_df = (
        probes_df.groupBy("cell")
        .agg(
            ceil(count("*") / TILE_SIDE).alias("visitor_lots"),
            ceil(count_if(col("turn") == 0) / TILE_SIDE).alias("resident_lots"),
        )
        .filter("visitor_lots > 1")
    )
    probes_df = skew_join(probes_df, materialize(hot_cells_df), ["cell"], "left")
    # Queries only need their nearest cell, to check whether the pair is also probed in reverse.
    queries_df = _salt_and_replicate(
        probes_df.withColumn("cells", F.slice("cells", 1, 1)), "visitor", "resident"
    )
    indexed_df = _salt_and_replicate(
        probes_df.filter("turn = 0"), "resident", "visitor"
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile.combine_chunks().to_batches()[0], config.min_cosine)

    tiles = queries_df.unionByName(indexed_df).groupBy(
        "cell", "visitor_lot", "resident_lot"
    )
    return tiles.applyInArrow(verify, _LINK_SCHEMA)


def _salt_and_replicate(probes_df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Hash each row to a salt bucket on its side and replicate it to every bucket on the other."""
    return probes_df.selectExpr(
        *("node", "copies", "embedding", "cells", "cell"),
        f"{side == 'resident'} AS resident",
        f"pmod(xxhash64(node), greatest({side}_lots, 1)) AS {side}_lot",
        f"explode(sequence(0L, greatest({other_side}_lots, 1) - 1)) AS {other_side}_lot",
    )


def _verify_tile(tile: pa.RecordBatch, min_cosine: float) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _normalise_rows(tile["embedding"])
    is_indexed = tile["resident"].to_numpy(zero_copy_only=False)
    query_rows = np.flatnonzero(~is_indexed)
    indexed_rows = np.flatnonzero(is_indexed)
    is_linked = vectors[query_rows] @ vectors[indexed_rows].T >= min_cosine
    if is_linked.any():
        # Pairs probed in both directions appear twice; keep the one with the smaller query node.
        has_reverse_probe = compute_probe_mask(
            *(
                _to_matrix(tile["cells"].take(rows))
                for rows in (indexed_rows, query_rows)
            )
        ).T
        is_linked &= (
            nodes[query_rows, None] < nodes[indexed_rows]
        ) | ~has_reverse_probe
    pairs = np.nonzero(is_linked)
    left = query_rows[pairs[0]]
    right = indexed_rows[pairs[1]]
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    n_links[query_rows], n_links[indexed_rows] = (
        is_linked @ copies[indexed_rows],
        copies[query_rows] @ is_linked,
    )
    union_components(roots, left, right)
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )
