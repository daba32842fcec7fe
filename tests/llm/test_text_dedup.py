import itertools
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    reference_components,
    generate_text,
    table,
    with_clashing_columns,
    words,
)
from tests.support import collect_sorted_tuples
from tripledger.llm import text_dedup
from tripledger.llm.arrays import rehash
from tripledger.llm.superminhash import compute_signatures
from tripledger.llm.text_dedup import SimilarityConfig, find_near_duplicate_groups


def brute_force_dedup(texts, shingle_size):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    pairs = itertools.combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    components = reference_components(
        range(len(shingle_sets)),
        [
            (a, b)
            for a, b in pairs
            if 5 * len(shingle_sets[a] & shingle_sets[b])
            >= 4 * len(shingle_sets[a] | shingle_sets[b])
        ],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    ]


def replace_random_words(original_words, num_edits, seed):
    replacements = dict.fromkeys(
        random.Random(seed).sample(range(len(original_words)), num_edits), f"new{seed}"
    )
    return " ".join(replacements.get(i, word) for i, word in enumerate(original_words))


def test_signatures_match_reference_without_early_stopping():
    sizes = np.array([1, 0, 3, 40, 900])
    num_slots = 24
    elements = rehash(np.arange(sizes.sum(), dtype=np.uint64), 7)
    hashes = np.array([rehash(elements, rank) for rank in range(num_slots)]).T.tolist()
    expected = [[2**64 - 1] * num_slots for _ in sizes]
    for row, element_hashes in zip(np.repeat(range(len(sizes)), sizes), hashes):
        permutation = list(range(num_slots))
        for rank, hash_value in enumerate(element_hashes):
            swap_index = rank + (hash_value >> 32) * (num_slots - rank) // 2**32
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[row][permutation[rank]] = min(
                expected[row][permutation[rank]], rank * 2**32 + hash_value % 2**32
            )
    assert compute_signatures(elements, sizes, num_slots).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = rehash(np.arange(600 * 40, dtype=np.uint64), 1).reshape(600, 40)
    left, right = (
        compute_signatures(subset.ravel(), np.full(600, 30), 128)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("width", [2, 5])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(text_dedup, "BLOCK_DOCUMENTS", 16)
    base_words = words(60 * width, "crowd")
    chain_words = words(600, "chain")
    long_doc_words = words(20_000, "long")
    texts = [
        replace_random_words(base_words, 1 + seed % 9, seed) for seed in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 400, 15)]
    texts += [generate_text(40, seed % 30) for seed in range(50)] + [
        " ".join(long_doc_words),
        replace_random_words(long_doc_words, 50, 0).upper(),
    ]
    texts += EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    docs_df = with_clashing_columns(documents(spark, texts, lang=None, source=None))
    assert collect_sorted_tuples(
        find_near_duplicate_groups(docs_df, SimilarityConfig(width))
    ) == brute_force_dedup(texts, width)


def test_finds_duplicate_pair_when_neither_matches_min_id_document_of_any_bucket(spark):
    shared_words = [f"w{i}" for i in range(20)]
    distractors = [
        " ".join(shared_words + [f"d{seed}x{i}" for i in range(7)])
        for seed in range(60)
    ]
    texts = [
        *distractors,
        " ".join(shared_words),
        " ".join(shared_words[:16]),
        " ".join(shared_words[5:]),
    ]
    rows_by_id = collect_by_id(
        find_near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(1, bands=12, band_rows=1)
        )
    )
    assert {
        doc_id: row["component_id"]
        for doc_id, row in rows_by_id.items()
        if not row["kept"]
    } == {61: 60}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = table(
        spark,
        [(1, "a b"), (1, "a b"), (1, None), (2, "A  b"), (None, "a b")],
        "doc_id long, text string",
    )
    assert collect_sorted_tuples(find_near_duplicate_groups(docs_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
