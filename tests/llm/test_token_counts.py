import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples
from tripledger.llm import token_counts
from tripledger.llm.token_counts import count_tokens

FRAGMENTS = [
    " ",
    "   ",
    "\n\n",
    "\t",
    "it",
    "'s",
    "'",
    "ll",
    "42",
    "é",
    "梦想",
    "。",
    "🙂",
    "!?",
    "<|endoftext|>",
    "<|end",
]


def expected_token_counts(texts, library_ids):
    return [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture
def rounds(monkeypatch):
    """Spy on `_splice` and return a list with one entry per chunk-and-splice round."""
    calls, splice = [], token_counts._splice
    monkeypatch.setattr(
        token_counts, "_splice", lambda chunks: calls.append(1) or splice(chunks)
    )
    return calls


def test_chunked_counts_match_full_text_counts(spark, tokenizer_json, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(random.Random(seed).choices(FRAGMENTS, k=400))
            for seed in range(150)
        ),
    ]
    docs_df = with_clashing_columns(documents(spark, texts, lang=None, source=None))
    assert collect_sorted_tuples(
        count_tokens(docs_df, tokenizer_json, chunk_chars=150, overlap_chars=50)
    ) == expected_token_counts(texts, library_ids)


def test_long_texts_align_in_one_round_with_or_without_spaces(
    spark, tokenizer_json, library_ids, rounds
):
    texts = [
        generate_text(40_000, "long"),
        "梦想成真。" * 20_000,
        "a1" * 16_384,
        "a1" * 16_384 + "b",
    ]
    assert collect_sorted_tuples(
        count_tokens(documents(spark, texts), tokenizer_json)
    ) == expected_token_counts(texts, library_ids)
    assert len(rounds) == 1


def test_overlap_widens_when_no_token_boundary_is_stable(
    spark, tokenizer_json, library_ids, rounds
):
    texts = [
        generate_text(900, 1) + "ab" * 150 + generate_text(900, 2),
        " " * 5001,
        "=" * 5001,
    ]
    counts_df = count_tokens(
        documents(spark, texts), tokenizer_json, chunk_chars=200, overlap_chars=64
    )
    assert collect_sorted_tuples(counts_df) == expected_token_counts(texts, library_ids)
    assert len(rounds) == 3


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tokenizer_json):
    docs_df = table(
        spark,
        [(1, "a " * 500), (1, "a " * 500), (None, "a " * 500), (None, "a")],
        "doc_id long, text string",
    )
    counts_df = count_tokens(docs_df, tokenizer_json, chunk_chars=200, overlap_chars=64)
    assert collect_sorted_tuples(counts_df) == [
        (None, 1, 1),
        (None, 1000, 501),
        (1, 1000, 501),
        (1, 1000, 501),
    ]
    assert count_tokens(documents(spark, []), tokenizer_json).count() == 0
