"""Shared helpers for near-duplicate detection: tiled comparison within buckets, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, sequence

from tripledger.llm.arrays import Batches, iter_key_groups
from tripledger.llm.staging import staged
from tripledger.operators.overlap import find_connected_components

LEFT, BOTH, RIGHT = -1, 0, 1
MAX_EDGES_IN_MEMORY = 1 << 20
TILES_PER_BATCH = 256


def replicate_to_tiles(
    members_df: DataFrame, block: Column, num_partners: Column
) -> DataFrame:
    """Replicate each member of a `bucket` to the tiles that pair its `block` with blocks 0 to `num_partners` - 1.

    Adds the `tile` key and the member's `side` of that tile. A tile holds at most two blocks, which
    bounds task size regardless of bucket size. Pairs are never materialized as rows.
    """
    paired_df = members_df.withColumn("block", block).withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    return paired_df.selectExpr(
        *members_df.columns,
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
        "CAST(sign(block - partner) AS int) AS side",
    )


def compare_tiles(
    tiles_df: DataFrame,
    compare_fn: Callable[
        [pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch | None
    ],
    schema: str,
) -> DataFrame:
    """Call `compare_fn` with each tile's rows and the row indices of its left and right sides."""

    def compare_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        results = []
        for tile in iter_key_groups(batches, "tile"):
            side = tile["side"].to_numpy()
            if result := compare_fn(
                tile, np.flatnonzero(side != RIGHT), np.flatnonzero(side != LEFT)
            ):
                results.append(result)
            if len(results) == TILES_PER_BATCH:
                yield pa.concat_batches(results)
                results = []
        if results:
            yield pa.concat_batches(results)

    return (
        tiles_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_partition, schema)
    )


def union_find(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node IDs of the given edges and the smallest ID in each node's component.

    All edges are processed at once: each round attaches roots to smaller roots, then compresses paths.
    """
    ids, edges = np.unique(np.stack([src_ids, dst_ids]), return_inverse=True)
    parent = np.arange(len(ids))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return ids, ids[parent]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce (`high`, `low`) edges to one edge from each non-root node to the smallest ID in its component.

    Union-find first contracts each task's edges into star graphs, so only components that span tasks need merging.
    """
    star_edges_df = edges_df.repartition("high").mapInArrow(
        _contract_edges, "high long, low long"
    )
    return find_connected_components(staged(star_edges_df.distinct()))


def _contract_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    def build_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.concat_batches(edge_batches)
        ids, roots = union_find(edges["high"].to_numpy(), edges["low"].to_numpy())
        return pa.record_batch({"high": ids[ids != roots], "low": roots[ids != roots]})

    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= MAX_EDGES_IN_MEMORY:
            yield build_star_edges(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield build_star_edges(buffer)
