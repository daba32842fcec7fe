import itertools

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    reference_components,
    table,
    with_clashing_columns,
)
from tripledger.llm import embedding_dedup
from tripledger.llm.cap_filters import CapFilters, normalize_vectors
from tripledger.llm.embedding_dedup import find_near_duplicate_vectors

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - unit_vectors * np.sum(unit_vectors * noise, axis=-1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_matches_brute_force():
    filters = CapFilters(64, 5000, 0.98, 0.01, seed=1)
    code = filters.codes[0]
    vectors = normalize_vectors(np.random.default_rng(0).standard_normal((300, 64)))
    directions = np.array(
        list(map(np.concatenate, itertools.product(*code.words.transpose(0, 2, 1))))
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    expected = np.nonzero(
        vectors[:, code.coordinates.ravel()] @ directions.T >= filters.height
    )
    assert len(expected[0]) > 50
    assert np.array_equal(code.list_decode(vectors, filters.height), expected)


@pytest.mark.parametrize(
    ("dimensions", "size"), [(3, 10**3), (64, 10**6), (64, 10**10), (301, 10**6)]
)
def test_pairs_at_threshold_share_filter_for_any_code_size(dimensions, size):
    rng = np.random.default_rng(5)
    filters = CapFilters(dimensions, size, 0.98, 1e-5, seed=0)
    vectors = normalize_vectors(rng.standard_normal((1500, dimensions)))
    filter_matches = (
        filters.passed(batch)
        for batch in (vectors, make_vectors_at_cosine(vectors, 0.98, rng))
    )
    filters_per_vector = [
        np.split(filter_ids, np.cumsum(counts)[:-1])
        for filter_ids, counts in filter_matches
    ]
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(*filters_per_vector)]) > 0.998


def test_link_counts_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.standard_normal((150, 32)))
    cluster = make_vectors_at_cosine(np.tile(base[0], (150, 1)), 0.99, rng)
    chain = list(
        itertools.accumulate(
            range(25),
            lambda prev, _: make_vectors_at_cosine(prev, 0.985, rng),
            initial=base[1],
        )
    )
    above_threshold = make_vectors_at_cosine(base[2:60], 0.980001, rng)
    below_threshold = make_vectors_at_cosine(base[60:90], 0.979999, rng)
    vectors = np.vstack(
        [
            base,
            cluster,
            chain,
            above_threshold,
            below_threshold,
            cluster[:20],
            cluster[:5],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    ids = rng.permutation(len(vectors))

    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = reference_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    rows = list(zip(ids.tolist(), vectors.tolist(), labels.tolist()))
    results = collect_by_id(
        find_near_duplicate_vectors(table(spark, rows, EMBEDDINGS_SCHEMA)), "vec_id"
    )
    assert [tuple(results[vec_id].values()) for vec_id in ids] == [
        (vec_id, n_links, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in zip(ids, adjacency.sum(axis=1))
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1e300, 2e300], 1),
        (2, [1e-300, 2e-300], 1),
        (2, [1e-300, 2e-300], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [
        (3, [1.0, 2.0, 0.0], 1),
        (4, [1.0, 2.0], 2),
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0], None),
    ]
    results = collect_by_id(
        find_near_duplicate_vectors(
            with_clashing_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
        ),
        "vec_id",
    )
    assert {
        vec_id: (row["n_links"], row["component_id"]) for vec_id, row in results.items()
    } == {
        **{vec_id: (0, vec_id) for vec_id in [3, 4, 5, 6, *range(10, 22)]},
        1: (1, 1),
        2: (1, 1),
    }
    assert find_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).count() == 0
