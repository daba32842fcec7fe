"""End-to-end tests of the corpus queries on full tables."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import collect_by_id
from tests.support import assert_matches_sql, records, collect_sorted_tuples
from tripledger.llm import queries, queries_sql
from tripledger.llm.extraction import extract_main_text


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return collect_by_id(queries.read_documents(spark, data_dir))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.text_near_duplicates, queries_sql.TEXT_GROUPS_SQL),
        (queries.embedding_near_duplicates, queries_sql.VECTOR_GROUPS_SQL),
        (queries.line_frequency_quality, queries_sql.QUALITY_VERDICTS_SQL),
    ],
    ids=["texts", "vectors", "quality"],
)
def test_query_matches_reference_sql(spark, data_dir, duck, query, sql):
    assert_matches_sql(query(spark, data_dir).toArrow(), duck, sql)


def test_packed_piece_checksums_match_reference_tokenizer(
    spark, data_dir, docs, library_ids
):
    token_ids = {
        doc_id: np.array([*library_ids(row["text"]), 1], "<u4")
        for doc_id, row in docs.items()
    }
    sequence_lengths = Counter()
    for piece in records(queries.retrieval_packing(spark, data_dir)):
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        0.99 * 2048 * len(sequence_lengths)
        < sequence_lengths.total()
        == sum(map(len, token_ids.values()))
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir, duck, docs
):
    scores = queries.pitman_yor_scores(spark, data_dir).toArrow()
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in docs]
    duck.register("folds", pa.table({"doc_id": list(docs), "held_out": is_held_out}))
    assert_matches_sql(
        scores.drop_columns(["score", "perplexity"]),
        duck,
        queries_sql.UNIGRAM_SCORES_SQL,
    )
    held_out_scores = scores.filter(scores["held_out"]).to_pandas()
    assert (held_out_scores.score > held_out_scores.base_score).mean() > 0.8


def test_identifies_language_of_held_out_documents(spark, data_dir, docs):
    results = collect_by_id(queries.document_languages(spark, data_dir))
    assert {doc_id: row["held_out"] for doc_id, row in results.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == docs[doc_id]["lang"]
                for doc_id, row in results.items()
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_extracts_article_text_from_every_page(spark, data_dir):
    pages = collect_by_id(spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id")
    for page_id, row in collect_by_id(
        queries.page_main_texts(spark, data_dir), "page_id"
    ).items():
        article = re.search(
            "<article>(.*)</article>", pages.pop(page_id)["html"], re.DOTALL
        )[1]
        assert row["text"] == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row["n_chars"] == len(row["text"])
    assert not pages


def test_wrapper_extracts_same_articles_without_semantic_markup(spark, data_dir):
    generic_html = expr(
        "regexp_replace(replace(html, ' class=\"ad\"'), '<(/?)(nav|article|footer)>', '<$1div>')"
    )
    extracted_df = extract_main_text(
        spark.read.parquet(f"{data_dir}/pages.parquet").withColumn("html", generic_html)
    )
    assert collect_sorted_tuples(extracted_df) == collect_sorted_tuples(
        queries.page_main_texts(spark, data_dir).drop("n_chars")
    )


def test_piece_tokenization_round_trips_every_document(spark, data_dir, docs):
    results = collect_by_id(queries.piece_round_trip(spark, data_dir))
    assert results.keys() == docs.keys()
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"])
        for row in results.values()
    )


def test_detects_license_notices_without_false_positives(spark, data_dir, docs):
    licensed_doc_ids = {
        doc_id
        for doc_id, row in collect_by_id(
            queries.document_licenses(spark, data_dir)
        ).items()
        if row["licenses"]
    }
    notice_pattern = re.compile(
        r"^(Licensed under|Released under|This work is licensed|All rights reserved).*\.$",
        re.MULTILINE,
    )
    assert (
        licensed_doc_ids
        == {
            doc_id for doc_id, row in docs.items() if notice_pattern.search(row["text"])
        }
        != set()
    )


def test_token_counts_match_reference_tokenizer(spark, data_dir, docs, library_ids):
    results = collect_by_id(queries.document_token_counts(spark, data_dir))
    for doc_id, row in docs.items():
        n_tokens = len(library_ids(row["text"]))
        assert tuple(results[doc_id].values()) == (
            doc_id,
            len(row["text"].encode()),
            n_tokens,
            n_tokens > 512,
        )


@pytest.mark.parametrize(
    "query", [queries.document_licenses, queries.line_frequency_quality]
)
def test_physical_plan_has_no_python_udfs(spark, data_dir, query):
    assert not re.search(
        "Python|Pandas|Arrow",
        query(spark, data_dir)._jdf.queryExecution().executedPlan().toString(),
    )
