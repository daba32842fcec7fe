"""Near-duplicate text detection: SuperMinHash signatures, LSH banding, verification and union-find grouping."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
)

from tripledger.errors import InvalidArgument
from tripledger.llm.arrays import (
    Batches,
    from_list_array,
    list_parent_indices,
    split_text_batches,
    to_list_array,
)
from tripledger.llm.linking import (
    LEFT,
    RIGHT,
    compare_tiles,
    connected_components,
    replicate_to_tiles,
    union_find,
)
from tripledger.llm.staging import staged
from tripledger.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from tripledger.operators.keys import first_per_key, lookup, adaptive_lookup

SIGNATURE_BATCH_BYTES = 1 << 18

# Target shingle count and maximum document count for each block of a tile.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1 << 19, 512
SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, LSH and similarity threshold settings.

    Two texts are near-duplicates if their shingle sets have a Jaccard similarity of at least
    `min_percent`. The probability that such a pair shares no band (a false negative) is below
    (1 - similarity ** band_rows) ** bands: with the defaults, 5 in a million at 80 percent, and
    6 in a billion at 85.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise InvalidArgument(
                "sizes must be positive, and min_percent between 1 and 100"
            )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group (`doc_id`, `text`) rows into connected components of near-duplicates.

    Returns one row per document with `n_shingles`, `component_id` (the component's minimum
    `doc_id`) and `kept` (whether the document has that id). Documents with identical shingle sets
    share one representative. Each member of an LSH bucket is first compared with the bucket's
    minimum `doc_id`, which resolves a large cluster of near-duplicates in linear time. Members
    still in different components are then compared pairwise, in tiles. Every edge is verified
    against the full shingle sets, and bucket size is not capped.

    Null texts and texts with no words match nothing. Long texts are not truncated. Rows are
    deduplicated by `doc_id`, keeping the largest shingle set; rows with a null `doc_id` are
    dropped. Empty input returns an empty result.
    """
    texts = docs.selectExpr(
        "CAST(doc_id AS long)", "xxhash64(text) AS version", "text"
    ).where("doc_id IS NOT NULL")
    signatures = staged(
        first_per_key(
            _compute_text_signatures(texts, config),
            ["doc_id"],
            [desc("n_shingles"), "version"],
        )
    )
    representatives = staged(
        first_per_key(signatures.where("n_shingles > 0"), ["digest"], ["doc_id"])
    )

    members = staged(_get_shared_bucket_members(representatives))
    candidate_keys = representatives.join(members, "doc_id", "left_semi").select(
        "doc_id", "version"
    )
    candidate_texts = adaptive_lookup(
        texts, staged(candidate_keys), ["doc_id", "version"], "left_semi"
    )
    shingle_sets = staged(
        _shingle_texts(first_per_key(candidate_texts, ["doc_id"], ["version"]), config)
    )

    components = connected_components(
        _verify_candidate_pairs(_build_min_member_tiles(members), shingle_sets, config)
    )
    extra_edges = staged(
        _verify_candidate_pairs(
            _build_cross_group_tiles(members, components), shingle_sets, config
        )
    )
    if not extra_edges.isEmpty():
        components = connected_components(components.unionByName(extra_edges))

    digest_components = _with_component_id(
        representatives.select("doc_id", "digest"), components
    ).drop("doc_id")
    # Empty shingle sets have no representative; give each a unique join key to avoid skew.
    join_key = expr(
        "if(n_shingles > 0, digest, CAST(CAST(doc_id AS string) AS binary))"
    )
    return (
        lookup(
            signatures.select("doc_id", "n_shingles", join_key.alias("digest")),
            digest_components,
            ["digest"],
        )
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        .withColumn("kept", expr("doc_id = component_id"))
    )


def _compute_text_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SIGNATURE_BATCH_BYTES):
            shingles, sizes = compute_shingle_sets(batch["text"], config.shingle_words)
            signatures = compute_signatures(
                shingles, sizes, config.bands * config.band_rows
            )
            buckets = compute_band_keys(signatures, config.bands).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(part)
                        for part in np.split(shingles, np.cumsum(sizes)[:-1])
                    ],
                    "buckets": to_list_array(
                        buckets.ravel(), np.full(len(batch), config.bands)
                    ),
                }
            )

    return texts.mapInArrow(
        compute_batch_signatures,
        "doc_id long, version long, n_shingles long, digest binary, buckets array<long>",
    )


def _shingle_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_batch_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, sizes = compute_shingle_sets(batch["text"], config.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": to_list_array(shingles.view(np.int64), sizes),
                }
            )

    return texts.mapInArrow(compute_batch_shingles, "doc_id long, shingles array<long>")


def _get_shared_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, each with its bucket's minimum `doc_id` as `least`."""
    members = representatives.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("least"), count("*").alias("size")
    )
    return lookup(members, buckets.where("size > 1").drop("size"), ["bucket"], "inner")


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        components.selectExpr("high AS doc_id", "low AS component_id"), "doc_id", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _build_min_member_tiles(members: DataFrame) -> DataFrame:
    pairs = (
        members.where("doc_id <> least")
        .selectExpr("doc_id AS member", "least")
        .distinct()
    )
    return pairs.selectExpr(
        "xxhash64(member, least) AS tile",
        f"stack(2, least, {LEFT}, member, {RIGHT}) AS (doc_id, side)",
    ).withColumn("component_id", col("doc_id"))


def _build_cross_group_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a bucket, except those within its highest-weight component (`crowd`)."""
    remaining_members = staged(
        _with_component_id(members.where("doc_id <> least"), components)
    )
    weight = greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS))
    unresolved_buckets = (
        remaining_members.groupBy("bucket", "component_id")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("bucket")
        .agg(
            expr("max(struct(weight, component_id)) AS crowd"),
            F.sum("weight").alias("weight"),
        )
        .where("weight > crowd.weight")
        .selectExpr(
            "bucket",
            "crowd.component_id AS crowd",
            "ceil(crowd.weight) AS crowd_blocks",
            "ceil(weight - crowd.weight) AS other_blocks",
        )
    )
    block = """if(component_id = crowd, other_blocks + pmod(xxhash64(doc_id), crowd_blocks),
                  pmod(xxhash64(doc_id), other_blocks))"""
    num_partners = "other_blocks + if(component_id = crowd, 0, crowd_blocks)"
    tiles = replicate_to_tiles(
        lookup(remaining_members, unresolved_buckets, ["bucket"], "inner"),
        expr(block),
        expr(num_partners),
    )
    return tiles.select("tile", "doc_id", "side", "component_id")


def _verify_candidate_pairs(
    tiles: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return, for each tile, a minimal set of edges connecting the components of its near-duplicate pairs."""

    def verify_tile(
        tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> pa.RecordBatch | None:
        shingles, sizes = from_list_array(tile["shingles"])
        component_ids = tile["component_id"].to_numpy()
        intersection_sizes = _count_shared_shingles(shingles, sizes, left, right)
        union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
        is_similar = 100 * intersection_sizes >= config.min_percent * union_sizes
        rows, columns = np.nonzero(
            is_similar & (component_ids[left, None] != component_ids[right])
        )
        if not len(rows):
            return None
        ids, roots = union_find(
            component_ids[left[rows]], component_ids[right[columns]]
        )
        return pa.record_batch({"high": ids[ids != roots], "low": roots[ids != roots]})

    return compare_tiles(
        lookup(tiles, shingle_sets, ["doc_id"], "inner"),
        verify_tile,
        "high long, low long",
    )


def _count_shared_shingles(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles each left set shares with each right set, as a product of indicator matrices.

    Shingles that occur in only one set are skipped, so the count is not valid for a set paired with itself.
    """
    columns, _ = pd.factorize(shingles)
    is_shared = np.bincount(columns) > 1
    shared_mask = is_shared[columns]
    rows = list_parent_indices(sizes)[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[columns[shared_mask]]
    num_shared = int(is_shared.sum())
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_shared, SHINGLES_PER_PRODUCT):
        in_batch = (columns >= start) & (columns < start + SHINGLES_PER_PRODUCT)
        indicator = np.zeros(
            (len(sizes), min(SHINGLES_PER_PRODUCT, num_shared - start)), np.float32
        )
        indicator[rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += (indicator[left] @ indicator[right].T).astype(np.int64)
    return intersection_sizes
