import numpy as np
import pytest

from tripledger.llm.bm25 import QueryIndex
from tripledger.llm.retrieval import (
    NO_HIT,
    NUMBER_MASK,
    SCORE_BATCH_ROWS,
    select_top_hits,
)


def iter_score_batches(doc_indices, scores):
    for start in range(0, len(scores), SCORE_BATCH_ROWS):
        yield doc_indices[start : start + SCORE_BATCH_ROWS], scores[
            start : start + SCORE_BATCH_ROWS
        ]


def test_scores_are_exact_for_terms_of_any_frequency():
    rand = np.random.default_rng(0).random
    term_probs = 1 / np.arange(1, 501)
    query_mask = rand((300, 500)) < term_probs
    doc_mask = rand((100, 500)) < 3 * term_probs
    query_mask[7], doc_mask[[0, 31, 32, 99]] = False, False
    weights = rand(doc_mask.shape, np.float32) * doc_mask
    scores = QueryIndex(query_mask.nonzero()[1], query_mask.sum(1)).scores(
        doc_mask.nonzero()[1], weights[doc_mask], doc_mask.sum(1)
    )
    assert np.array_equal(
        scores, (weights.astype(float) @ query_mask.T).astype(np.float32)
    )


@pytest.mark.parametrize("documents", [0, 30, 3000])
def test_selects_top_hits_regardless_of_score_order(documents):
    rng = np.random.default_rng(0)
    doc_indices = rng.permutation(documents)
    ascending = np.arange(documents)
    scores = np.column_stack(
        [ascending, ascending[::-1], 0 * ascending, rng.integers(9, size=documents)]
    ).astype(np.float32)
    for query_scores, hits in zip(
        scores.T,
        np.sort(select_top_hits(iter_score_batches(doc_indices, scores), 4, 50))[
            :, ::-1
        ],
    ):
        actual = NUMBER_MASK - (hits[hits != NO_HIT] & NUMBER_MASK)
        assert (
            actual.tolist()
            == doc_indices[np.lexsort([doc_indices, -query_scores])][:50].tolist()
        )
