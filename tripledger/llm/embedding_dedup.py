"""Near-duplicate embedding detection: join vectors on spherical-cap filters, then verify candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tripledger.errors import InvalidArgument
from tripledger.llm.arrays import (
    Batches,
    from_list_array,
    list_parent_indices,
    to_list_array,
)
from tripledger.llm.cap_filters import CapFilters, normalize_vectors
from tripledger.llm.linking import (
    BOTH,
    compare_tiles,
    connected_components,
    replicate_to_tiles,
    union_find,
)
from tripledger.llm.staging import staged
from tripledger.operators.keys import first_per_key, lookup

# Filters per code for each input vector; enough that unrelated vectors rarely collide.
FILTERS_PER_VECTOR = 16
BLOCK_VECTORS = 512
DECODE_BATCH_SIZE = 2048


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.98,
    miss_rate: float = 1e-5,
    seed: int = 0,
) -> DataFrame:
    """Link (`vec_id`, `embedding`, `label`) rows with the same label and cosine similarity >= `min_cosine`.

    Returns, per vector, `n_links` (links to other vectors), `component_id` (the minimum `vec_id` in its
    connected component) and `kept` (whether it is that minimum). Every link is verified in double precision.
    A pair exactly at `min_cosine` is missed with probability about `miss_rate`, and closer pairs less often.

    Identical vectors are deduplicated before comparison. Each filter's vectors are compared in tiles,
    which emit counts and a spanning forest instead of pairs, so bucket sizes need no limit.

    A vector has no links if its label is null, or if it is null, empty, zero, or has a null or
    non-finite component. Vectors of different dimensions never link. Rows are deduplicated by `vec_id`,
    keeping the valid embedding that sorts first; null ids are dropped. Empty input gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise InvalidArgument("min_cosine and miss_rate must lie between 0 and 1")
    is_valid = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
                AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    rows = embeddings.where("vec_id IS NOT NULL").selectExpr(
        "CAST(vec_id AS long)",
        "xxhash64(label, array_size(embedding)) AS space",
        f"if({is_valid}, embedding, NULL) AS embedding",
    )
    # Give each invalid vector a unique digest so that they do not skew the join key.
    digest = "struct(xxhash64(space, embedding) AS a, nvl2(embedding, xxhash64(embedding, space), vec_id) AS b)"
    vectors = first_per_key(rows, ["vec_id"], [asc_nulls_last("embedding"), "space"])
    vectors = staged(vectors.withColumn("digest", expr(digest)))
    distinct_vectors = (
        vectors.where("embedding IS NOT NULL")
        .groupBy("digest", "space", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
    )
    num_filters = FILTERS_PER_VECTOR * max(vectors.count(), 1)
    filter_factory = partial(
        CapFilters,
        filters=num_filters,
        min_cosine=min_cosine,
        miss_rate=miss_rate,
        seed=seed,
    )
    representatives = staged(_with_buckets(distinct_vectors, filter_factory))

    verify = partial(_verify_candidate_pairs, min_cosine=min_cosine)
    matches = staged(
        compare_tiles(
            _build_tiles(representatives), verify, "vec_id long, root long, links long"
        )
    )
    components = connected_components(
        matches.selectExpr("vec_id AS high", "root AS low").where("high <> low")
    )
    assignments = (
        representatives.join(
            matches.groupBy("vec_id").agg(F.sum("links").alias("links")),
            "vec_id",
            "left",
        )
        .join(components.withColumnRenamed("high", "vec_id"), "vec_id", "left")
        .selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(low, vec_id) AS root",
        )
    )
    return (
        lookup(vectors.select("vec_id", "digest"), assignments, ["digest"])
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id = component_id"))
    )


def _with_buckets(vectors: DataFrame, filter_factory: partial[CapFilters]) -> DataFrame:
    """Add `buckets`: one bucket per filter the vector passes, scoped to its label and dimension."""

    def decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        get_filters = lru_cache(maxsize=4)(filter_factory)
        for batch in batches:
            dims = batch["embedding"].value_lengths()
            for dim in dims.unique().to_pylist():
                same_dim_rows = batch.filter(pc.equal(dims, dim))
                for start in range(0, len(same_dim_rows), DECODE_BATCH_SIZE):
                    chunk = same_dim_rows.slice(start, DECODE_BATCH_SIZE)
                    yield chunk.append_column(
                        "buckets",
                        to_list_array(
                            *get_filters(dim).passed(_get_unit_embeddings(chunk))
                        ),
                    )

    decoded = vectors.mapInArrow(
        decode, f"{vectors.schema.toNullable().toDDL()}, buckets array<long>"
    )
    return decoded.withColumn(
        "buckets", expr("transform(buckets, number -> xxhash64(space, number))")
    )


def _build_tiles(representatives: DataFrame) -> DataFrame:
    """Build comparison tiles, shuffling ids to every bucket but embeddings only to those with multiple members.

    Buckets with identical members are deduplicated.
    """
    members = representatives.select("vec_id", explode("buckets").alias("bucket"))
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("count"), bit_xor(xxhash64("vec_id")).alias("company"))
        .where("count > 1")
        .groupBy("company", "count")
        .agg(F.min("bucket").alias("bucket"))
    )
    buckets_by_vector = (
        lookup(members, candidate_buckets, ["bucket"], "inner")
        .groupBy("vec_id")
        .agg(sort_array(collect_list(struct("bucket", "count"))).alias("shared"))
    )
    bucketed_vectors = (
        buckets_by_vector.join(representatives, "vec_id")
        .selectExpr("*", "posexplode(shared) AS (place, own)")
        .selectExpr(
            "vec_id",
            "copies",
            "embedding",
            "own.*",
            "slice(shared.bucket, 1, place) AS earlier",
        )
    )
    num_blocks = ceil(col("count") / BLOCK_VECTORS)
    return replicate_to_tiles(
        bucketed_vectors, pmod(xxhash64("vec_id"), num_blocks), num_blocks
    ).drop("bucket", "count")


def _verify_candidate_pairs(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> pa.RecordBatch | None:
    """Verify a tile's pairs, counting each only in its lowest shared bucket so that counts can be summed."""
    unit_vectors = _get_unit_embeddings(tile)
    is_match = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    if tile["side"][0].as_py() == BOTH:
        is_match = np.triu(is_match, 1)
    if not is_match.any():
        return None

    earlier_buckets, sizes = from_list_array(tile["earlier"])
    columns, buckets = pd.factorize(earlier_buckets)
    membership = np.zeros((len(tile), len(buckets)), np.float32)
    membership[list_parent_indices(sizes), columns] = 1
    rows, columns = np.nonzero(is_match & (membership[left] @ membership[right].T == 0))

    src, dst = left[rows], right[columns]
    vec_ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    link_counts = link_counts[np.argsort(vec_ids)].astype(np.int64)
    linked_ids, roots = union_find(vec_ids[src], vec_ids[dst])
    return pa.record_batch(
        {"vec_id": linked_ids, "root": roots, "links": link_counts[link_counts > 0]}
    )


def _get_unit_embeddings(batch: pa.RecordBatch) -> np.ndarray:
    return normalize_vectors(
        batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
    )
