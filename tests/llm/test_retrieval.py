import numpy as np
import pytest

from tests.volumes import measure_shuffle_bytes
from tripledger.llm import retrieval
from tripledger.llm.retrieval import CorpusIndex


def build_index(spark, weights):
    """Build an index from a document-term weight matrix. Each partition holds consecutive documents."""
    rows = [
        (
            doc_id,
            0,
            np.flatnonzero(doc_weights).astype(np.int32).tobytes(),
            doc_weights[doc_weights > 0].tobytes(),
        )
        for doc_id, doc_weights in enumerate(weights)
    ]
    index_df = spark.createDataFrame(
        rows, "doc_id long, variant int, terms binary, weights binary"
    )
    return CorpusIndex(index_df, np.arange(len(rows)))


def random_weights(num_docs, num_terms, density):
    rand = np.random.default_rng(0).random
    return rand((num_docs, num_terms), np.float32) * (
        rand((num_docs, num_terms)) < density
    )


def assert_exact_rankings(rankings, weights, seeds, top_k):
    assert sorted(rankings) == seeds
    for seed, (doc_indices, scores) in rankings.items():
        expected = (weights.astype(float) @ (weights[seed] > 0)).astype(np.float32)
        top_indices = np.argsort(-expected, kind="stable")[:top_k]
        assert (
            doc_indices.tolist() == top_indices.tolist()
            and scores.tolist() == expected[top_indices].tolist()
        )


def test_driver_collects_one_ranking_per_seed_across_partitions(spark, monkeypatch):
    rows = [
        (doc_id, 0, np.int32(7).tobytes(), np.float32(1 + doc_id).tobytes())
        for doc_id in range(800)
    ]
    index_df = spark.createDataFrame(
        rows, "doc_id long, variant int, terms binary, weights binary"
    ).repartition(8)
    collected, to_arrow = [], type(index_df).toArrow

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(index_df), "toArrow", spy_to_arrow)
    rankings = CorpusIndex(index_df, np.arange(800)).neighbours(
        list(range(100)), np.arange(800) < 790, 50
    )
    assert sorted(rankings) == list(range(100))
    for doc_indices, scores in rankings.values():
        assert doc_indices.tolist() == list(
            range(789, 739, -1)
        ) and scores.tolist() == list(range(790, 740, -1))
    assert sum(table.nbytes for table in collected) < 1.2 * 100 * 50 * 8


def test_shuffle_size_is_bounded_by_ranking_size(spark):
    weights = random_weights(8192, 64, 0.3)
    seeds = list(range(64))
    rankings = {}
    index = build_index(spark, weights)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: rankings.update(index.neighbours(seeds, np.ones(8192, bool), 1000)),
    )
    assert_exact_rankings(rankings, weights, seeds, 1000)
    assert 0 < shuffle_bytes < 3 * 64 * 1000 * 8


@pytest.mark.parametrize("fan_in", [2, 16])
def test_ranking_is_exact_when_all_top_hits_are_in_one_partition(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(retrieval, "FAN_IN", fan_in)
    weights = random_weights(4096, 32, 0.3)
    seeds = [0, 1, 2000, 4095]
    weights[:, 0], weights[0] = 100 * (np.arange(4096) >= 3800), 0
    assert_exact_rankings(
        build_index(spark, weights).neighbours(seeds, np.ones(4096, bool), 250),
        weights,
        seeds,
        250,
    )


def test_pruned_documents_are_not_scanned(spark, monkeypatch):
    weights = random_weights(6000, 32, 0.3)
    seeds = [0, 7]
    scanned_counts = []
    index = build_index(spark, weights)
    keep_mask = np.arange(6000) < 500
    df_class = type(spark.range(1))
    index.keep_only(keep_mask)
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, *args):
        scanned_counts.append(df.count())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    assert_exact_rankings(
        index.neighbours(seeds, keep_mask, 20), weights[:500], seeds, 20
    )
    assert set(scanned_counts) == {500}
