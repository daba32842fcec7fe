import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
    words,
)
from tests.support import records
from tripledger.errors import InvalidArgument
from tripledger.llm import packing, retrieval
from tripledger.llm.bm25 import CorpusStatistics, ShardIndex
from tripledger.llm.packing import pack_documents, assemble_sequences
from tripledger.llm.segments import read_vocabulary


def assert_valid_packing(pieces, expected_ids, window):
    """Assert that every token is in exactly one piece and sequences have no gaps. Return the sequence lengths."""
    actual_ids = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert (
            piece["start"] == len(actual_ids[piece["doc_id"]])
            and len(piece["ids"]) == 4 * piece["length"] > 0
        )
        assert piece["doc_tokens"] == len(expected_ids[piece["doc_id"]])
        actual_ids[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert actual_ids == expected_ids
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= window
    return sequence_lengths


def test_preserves_all_tokens_of_edge_case_and_long_texts(
    spark, tokenizer_json, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, "long"),
        *(generate_text(60, seed) for seed in range(80)),
    ]
    docs_df = with_clashing_columns(documents(spark, texts, lang=None, source=None))
    pieces_df = pack_documents(docs_df, tokenizer_json, window=256, shard_bytes=60_000)
    sequence_lengths = assert_valid_packing(
        records(pieces_df),
        {doc_id: [*library_ids(text), 1] for doc_id, text in enumerate(texts)},
        256,
    )
    assert sum(length < 256 for length in sequence_lengths.values()) <= len(
        {sequence_id >> 32 for sequence_id in sequence_lengths}
    )
    assert {
        row["sequence_id"]: len(row["ids"]) // 4
        for row in records(assemble_sequences(pieces_df))
    } == sequence_lengths


def test_shard_scores_match_bm25_with_global_statistics(spark):
    corpus = [words(10 + 3 * seed, seed) for seed in range(30)]
    statistics = CorpusStatistics.of(
        documents(spark, [" ".join(doc) for doc in corpus])
    )
    doc_freq = Counter(term for doc in corpus for term in set(doc))
    avg_doc_length = np.mean(list(map(len, corpus)))

    def compute_bm25(query, doc):
        return sum(
            math.log(1 + (30.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            * doc.count(term)
            * 2.2
            / (doc.count(term) + 1.2 * (0.25 + 0.75 * len(doc) / avg_doc_length))
            for term in set(query)
        )

    shard = corpus[:12]
    index = ShardIndex(pa.array(" ".join(doc) for doc in shard), statistics)
    for query_index, query in enumerate(shard):
        assert index.scores(query_index) == pytest.approx(
            [compute_bm25(query, doc) for doc in shard], rel=1e-5
        )


def test_adjacent_pieces_share_topic_across_shards(spark, tokenizer_json):
    def generate_article(doc_id):
        topic_words = random.Random(doc_id).choices(
            [f"topic{doc_id % 40}{letter}" for letter in "abc"], [6, 2, 1], k=12
        )
        return " ".join(
            topic_words + random.Random(doc_id).choices(words(30, "common"), k=15)
        )

    pieces_df = pack_documents(
        documents(spark, list(map(generate_article, range(800)))),
        tokenizer_json,
        window=512,
        shard_bytes=100_000,
    )
    sorted_pieces = records(pieces_df, "sequence_id", "offset")
    assert len({piece["sequence_id"] >> 32 for piece in sorted_pieces}) >= 3
    adjacent_pairs = [
        (a, b) for a, b in zip(sorted_pieces, sorted_pieces[1:]) if b["offset"]
    ]
    assert (
        np.mean([a["doc_id"] % 40 == b["doc_id"] % 40 for a, b in adjacent_pairs]) > 0.7
    )
    assert all(
        a["relevance"] is None or a["relevance"] >= b["relevance"]
        for a, b in adjacent_pairs
    )


def test_retrieves_top_neighbours_of_seed_document_from_all_shards(
    spark, tokenizer_json, monkeypatch
):
    # A small page size forces pagination, and a small fan-in forces tasks to merge rankings.
    monkeypatch.setattr(packing, "PAGE", 16)
    monkeypatch.setattr(retrieval, "FAN_IN", 4)
    texts = [generate_text(30, seed) for seed in range(40)]
    docs_df = documents(spark, texts)
    scores = ShardIndex(pa.array(texts), CorpusStatistics.of(docs_df)).scores(0)
    top_doc_ids = sorted(range(1, 40), key=lambda doc_id: -scores[doc_id])[:20]
    pieces = records(
        pack_documents(docs_df, tokenizer_json, window=8192, shard_bytes=12_000),
        "sequence_id",
        "offset",
    )
    sequence_id = next(piece["sequence_id"] for piece in pieces if piece["doc_id"] == 0)
    neighbours = [piece for piece in pieces if piece["sequence_id"] == sequence_id][
        1:21
    ]
    assert [piece["doc_id"] for piece in neighbours] == top_doc_ids
    assert [piece["relevance"] for piece in neighbours] == pytest.approx(
        scores[top_doc_ids]
    )


@pytest.mark.parametrize("text", [generate_text(40, "copied"), None])
def test_distributes_duplicate_texts_across_shards_and_breaks_ties_by_id(
    spark, tokenizer_json, text
):
    docs_df = documents(spark, [text] * 600)
    pieces = records(
        pack_documents(docs_df, tokenizer_json, shard_bytes=20_000),
        "sequence_id",
        "offset",
    )
    doc_ids_by_shard = defaultdict(list)
    for piece in pieces:
        doc_ids_by_shard[piece["sequence_id"] >> 32].append(piece["doc_id"])
    assert max(len(set(ids)) for ids in doc_ids_by_shard.values()) < 150
    assert all(ids == sorted(ids) for ids in doc_ids_by_shard.values())
    assert pieces == records(
        pack_documents(docs_df.repartition(5), tokenizer_json, shard_bytes=20_000),
        "sequence_id",
        "offset",
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(
    spark, tokenizer_json, library_ids
):
    docs_df = table(
        spark,
        [(1, "same row"), (1, "same row"), (None, "no id")],
        "doc_id long, text string",
    )
    assert_valid_packing(
        records(pack_documents(docs_df, tokenizer_json)),
        {1: [*library_ids("same row"), 1]},
        2048,
    )
    assert pack_documents(documents(spark, []), tokenizer_json).count() == 0


def test_rejects_tokenizer_that_normalizes_input(spark):
    with pytest.raises(InvalidArgument):
        pack_documents(documents(spark, []), read_vocabulary("word_bpe_49k.json"))
