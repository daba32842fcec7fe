"""Tests that search optimizations reduce work without changing results. All terms and weights are synthetic."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import documents, generate_text
from tests.llm.test_retrieval import assert_exact_rankings, build_index, random_weights
from tests.support import records
from tripledger.execution import planned_with
from tripledger.llm import packing, retrieval
from tripledger.llm.bm25 import QueryIndex
from tripledger.llm.packing import pack_documents


def to_sparse_entries(weights):
    return weights.nonzero()[1], weights[weights > 0], np.count_nonzero(weights, axis=1)


def build_queries(weights):
    terms, _, lengths = to_sparse_entries(weights)
    return QueryIndex(terms, lengths)


def make_clustered_weights(num_docs):
    """Generate weights in three clusters: document `n` mostly uses term IDs congruent to `n` modulo 3."""
    in_cluster = np.arange(num_docs)[:, None] % 3 == np.arange(240) % 3
    return random_weights(num_docs, 240, np.where(in_cluster, 0.5, 0.005))


def test_query_only_terms_are_excluded_from_matrix_multiplication():
    queries = build_queries(np.ones((8, 1000)))
    weights = np.eye(500, 1000, dtype=np.float32)
    doc_entries = to_sparse_entries(weights)
    assert np.array_equal(queries.scores(*doc_entries), np.ones((500, 8)))
    tracemalloc.start()
    try:
        queries.scores(*doc_entries)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < weights.size


def test_similar_document_groups_skip_queries_with_unreachable_thresholds():
    weights = make_clustered_weights(1500)
    queries, (terms, _, lengths) = build_queries(weights[:90]), to_sparse_entries(
        weights
    )
    expected = (weights.astype(float) @ (weights[:90] > 0).T).astype(np.float32)
    thresholds = np.sort(expected, axis=0)[-10]
    groups = list(queries.alike(terms, lengths, 64))
    num_scored = 0
    assert (
        sorted(np.concatenate(groups)) == list(range(1500))
        and max(map(len, groups)) == 64
    )
    for group in groups:
        scores, query_indices = queries.scores_reaching(
            *to_sparse_entries(weights[group]), thresholds
        )
        assert np.array_equal(scores, expected[group][:, query_indices])
        assert not np.delete(expected[group] >= thresholds, query_indices, axis=1).any()
        num_scored += scores.size
    assert num_scored < 0.5 * expected.size


def test_score_equal_to_threshold_is_not_pruned():
    queries = build_queries(random_weights(50, 3000, 0.9))
    for weights in random_weights(20, 3000, 0.9):
        doc_entries = to_sparse_entries(weights[None])
        assert (
            len(
                queries.scores_reaching(*doc_entries, queries.scores(*doc_entries)[0])[
                    1
                ]
            )
            == 50
        )


@pytest.mark.parametrize("wanted", [12_000, 2000])
def test_rankings_are_exact_with_clustered_vocabularies(spark, wanted):
    weights = make_clustered_weights(12_000)
    seeds = list(range(300))
    weights[5], weights[1000:1400] = 0, weights[7]
    rankings = build_index(spark, weights).neighbours(
        seeds, np.arange(12_000) < wanted, 10
    )
    assert_exact_rankings(rankings, weights[:wanted], seeds, 10)


def test_search_partitions_are_balanced_across_cores(
    spark, tokenizer_json, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    df_class = type(spark.range(1))
    partition_sizes = []
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        if schema == retrieval.RANKINGS and not partition_sizes:
            partition_sizes.extend(
                count for _, count in df.groupBy(spark_partition_id()).count().collect()
            )
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    docs_df = documents(
        spark, [generate_text(3, seed) for seed in range(400 * num_cores)]
    )
    with planned_with(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "1k",
        },
    ):
        pack_documents(docs_df, tokenizer_json, window=1 << 20, shard_bytes=100_000)
    assert len(partition_sizes) == num_cores and max(partition_sizes) < 500


def test_packed_long_document_is_pruned_while_most_documents_are_pending(
    spark, tokenizer_json, monkeypatch
):
    # Use a small page size to force multiple searches on a small corpus.
    monkeypatch.setattr(packing, "PAGE", 16)
    docs_df = documents(
        spark,
        [
            generate_text(20_000, "long"),
            *(generate_text(30, seed) for seed in range(40)),
        ],
    )
    expected = records(
        pack_documents(docs_df, tokenizer_json, window=512), "sequence_id", "offset"
    )
    df_class, scanned_ids = type(docs_df), []
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        if schema == retrieval.RANKINGS:
            scanned_ids.append({row.doc_id for row in df.select("doc_id").collect()})
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(retrieval, "SMALL_TABLE_ROWS", 0)
    assert (
        records(
            pack_documents(docs_df, tokenizer_json, window=512), "sequence_id", "offset"
        )
        == expected
    )
    assert 0 in scanned_ids[0] and 0 not in scanned_ids[1] and len(scanned_ids[1]) > 20
