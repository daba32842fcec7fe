import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, connect_duckdb, collect_sorted_tuples
from tripledger.llm.quality import QualityThresholds, with_quality
from tripledger.llm.queries_sql import QUALITY_VERDICTS_SQL


def collect_quality_results(docs_df, thresholds=QualityThresholds()):
    return {
        doc_id: row["quality"]
        for doc_id, row in collect_by_id(with_quality(docs_df, thresholds)).items()
    }


def test_metrics_match_hand_computed_values(spark):
    results = collect_quality_results(
        documents(
            spark,
            ["a b c d a b c\n\n x#é <|>\n \n \n x#é <|>\nX#é <|>", "a a a a", "a a a"],
        )
    )
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [[results[doc_id][metric] for metric in metrics] for doc_id in range(3)] == [
        [13, 25, 12, 1, 6],
        [4, 4, 0, 0, 4],
        [3, 3, 0, 0, 0],
    ]


def test_removes_host_boilerplate_and_rejects_depleted_documents(spark):
    notice = generate_text(80, "notice")
    pages = [f"Page {i} OF  9\n{generate_text(200, i)}\n\n{notice}" for i in range(3)]
    pages.append(f"page 77 of 9\n{generate_text(10, 'thin')}\n{notice}")
    rows = [(i, text, None, None, 0) for i, text in enumerate(pages)]
    rows += [
        (10 + i, text, None, "at the limit", 0) for i, text in enumerate(pages[:3])
    ]
    rows += [(20 + i, pages[0], None, "copies", 0) for i in range(9)]
    results = collect_quality_results(table(spark, rows, DOCUMENTS_SCHEMA))
    assert [results[doc_id]["clean_text"] for doc_id in (0, 3)] == [
        generate_text(200, 0) + "\n",
        generate_text(10, "thin"),
    ]
    assert [
        doc_id for doc_id in sorted(results) if results[doc_id]["n_removed_lines"]
    ] == [0, 1, 2, 3]
    assert [doc_id for doc_id in results if not results[doc_id]["kept"]] == [3]
    assert (
        results[3]["base_failed"],
        results[3]["depleted"],
        results[20]["clean_text"],
    ) == (False, True, pages[0])


def test_removes_line_only_above_host_frequency_threshold(spark):
    docs_df = documents(
        spark, [generate_text(60, i) + "\nshared" * (i < 5) for i in range(20)]
    )
    assert (
        collect_quality_results(docs_df, QualityThresholds(max_line_share=0.25))[0][
            "n_removed_lines"
        ]
        == 0
    )
    assert (
        collect_quality_results(docs_df, QualityThresholds(max_line_share=0.24))[0][
            "n_removed_lines"
        ]
        == 1
    )


@pytest.mark.parametrize("host_size", [500, 100_000])
def test_removes_shared_passage_regardless_of_host_size(spark, host_size):
    passage = generate_text(80, "passage")
    docs_df = spark.range(host_size).selectExpr(
        "id AS doc_id",
        "'site' AS source",
        f"""concat_ws(
            '\\n', translate(string(id), '0123456789', 'abcdefghij'),
            if(id < 20, '{passage}', NULL), if(id < 4, 'Back to top.', NULL), if(id < 20, 'So it goes.', NULL)
        ) AS text""",
    )
    results = [
        row["quality"]
        for _, row in sorted(
            collect_by_id(with_quality(docs_df).filter("doc_id < 20")).items()
        )
    ]
    assert [
        (quality["base_failed"], quality["depleted"], quality["kept"])
        for quality in results
    ] == [(False, True, False)] * 20
    assert results[0]["clean_text"] == ("a" if host_size == 500 else "a\nSo it goes.")


def test_handles_edge_case_texts_and_boundary_values(spark, tmp_path):
    unique_words = [
        f"w{first}{second}" for first in "abcdefghij" for second in "abcdefghij"
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(60_000, "long"),
        "again " * 60_000,
        "line\n" * 5000,
    ]
    texts += [
        " ".join(doc_words)
        for doc_words in (
            unique_words[:49],
            unique_words[:50],
            unique_words[:75] + unique_words[:25],
            unique_words[:74] + unique_words[:26],
        )
    ]
    docs_df = with_clashing_columns(documents(spark, texts, lang=None, source=None))
    quality_df = with_quality(docs_df)
    assert quality_df.columns == docs_df.columns
    conn = connect_duckdb(tmp_path)
    conn.register("documents", docs_df.select("doc_id", "text", "source").toArrow())
    result = quality_df.select("doc_id", "quality.*").drop("clean_text").toArrow()
    assert_matches_sql(result, conn, QUALITY_VERDICTS_SQL)
    assert result.sort_by("doc_id")["kept"].to_pylist()[-4:] == [
        False,
        True,
        True,
        False,
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(None, f"menu\n{letter}", None, "site", None) for letter in "aabcd"] + [
        (1, None, None, None, None)
    ]
    clean_texts = collect_sorted_tuples(
        with_quality(table(spark, rows, DOCUMENTS_SCHEMA)), "quality.clean_text"
    )
    assert clean_texts == [(None,), ("a",), ("a",), ("b",), ("c",), ("d",)]
    assert with_quality(documents(spark, [])).count() == 0
