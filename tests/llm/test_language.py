import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples
from tripledger.llm.language import LanguageModel, with_language

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(40, seed, language), language)
    for language in SYLLABLES
    for seed in range(5)
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        table(
            spark,
            [*TRAINING_ROWS, *TRAINING_ROWS[:2], (None, "west"), ("unlabelled", None)],
            LABELLED_SCHEMA,
        )
    )


def features(word, ngram_size):
    padded = f" {word} " if ngram_size > 1 else word
    return (
        [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
        if ngram_size
        else [word]
    )


def test_scores_match_reference_per_word_backoff(model):
    counts = {
        (language, ngram_size): Counter()
        for language in model.languages
        for ngram_size in range(6)
    }
    for text, language in TRAINING_ROWS:
        for ngram_size in range(6):
            counts[language, ngram_size].update(
                feature
                for word in text.split()
                for feature in features(word, ngram_size)
            )

    def score_word(word, language):
        for ngram_size in (0, 5, 4, 3, 2, 1):
            known_features = [
                feature
                for feature in features(word, ngram_size)
                if any(
                    counts[candidate, ngram_size][feature]
                    for candidate in model.languages
                )
            ]
            lang_counts = counts[language, ngram_size]
            if known_features:
                return np.mean(
                    [
                        (
                            math.log10(lang_counts[feature] / lang_counts.total())
                            if lang_counts[feature]
                            else -8
                        )
                        for feature in known_features
                    ]
                )
        return 0

    texts = [
        "ka",
        "ra",
        "lara kal",
        "zaz",
        "zzz",
        "halmi vikla es",
        "stoxno ul",
        "qkq iii",
    ]
    for text, prediction in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        totals = np.array(
            [
                sum(score_word(word, language) for word in text.split())
                for language in model.languages
            ]
        )
        odds = 10 ** ((totals - totals.max()) / math.sqrt(len(text.split())))
        assert prediction == {
            "lang": model.languages[totals.argmax()],
            "score": pytest.approx(1 / odds.sum(), rel=1e-4),
        }


def test_identifies_language_of_held_out_three_word_texts(model):
    labelled_rows = [
        (generate_text(3, f"new {seed}", language).upper(), language)
        for language in SYLLABLES
        for seed in range(100)
    ]
    predictions = (
        model.predict(pa.array(text for text, _ in labelled_rows))
        .field("lang")
        .to_pylist()
    )
    assert (
        np.mean(
            [
                predicted == language
                for predicted, (_, language) in zip(predictions, labelled_rows)
            ]
        )
        > 0.98
    )


def test_handles_edge_case_texts_and_scores_long_text_without_truncation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "123 !? ́",
        generate_text(2000, 1, "south") + " " + generate_text(30_000, 1, "east"),
        "qqq",
        "梦",
    ]
    docs_df = with_clashing_columns(documents(spark, texts, lang=None, source=None))
    predictions = {
        texts[doc_id]: row["language"]
        for doc_id, row in collect_by_id(with_language(docs_df, model)).items()
    }
    assert [
        text for text in texts if predictions[text] == {"lang": "und", "score": 0}
    ] == [*EDGE_CASE_TEXTS[:3], "123 !? ́"]
    assert predictions[texts[-3]] == {"lang": "east", "score": 1}
    assert predictions["梦"] == {"lang": "east", "score": pytest.approx(1 / 3)}


def test_fit_respects_sample_and_model_size_limits(spark):
    labelled_df = table(
        spark,
        [
            (generate_text(50, seed, language), language)
            for language in SYLLABLES
            for seed in range(200)
        ],
        LABELLED_SCHEMA,
    )
    capped_model = LanguageModel.fit(labelled_df, max_entries=900)
    sampled_model = LanguageModel.fit(labelled_df, sample_bytes=4000)
    assert (
        len(capped_model.gains)
        <= 900
        < len(sampled_model.gains)
        < len(LanguageModel.fit(labelled_df).gains) / 2
    )
    assert capped_model.predict(pa.array([generate_text(9, "new", "south")])).field(
        "lang"
    ).to_pylist() == ["south"]


def test_handles_duplicate_rows_and_empty_input(spark, model):
    docs_df = table(
        spark, [(None, "la mi"), (None, "la mi")], "doc_id long, text string"
    )
    assert collect_sorted_tuples(with_language(docs_df, model), "language.lang") == [
        ("south",),
        ("south",),
    ]
    assert (
        collect_sorted_tuples(
            with_language(docs_df, LanguageModel.fit(documents(spark, []))),
            "language.*",
        )
        == [("und", 0)] * 2
    )
    assert with_language(documents(spark, []), model).count() == 0
