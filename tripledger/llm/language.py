"""Word-based language identification, backing off to character n-grams for out-of-vocabulary words.

Implements the method of Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). Words are lowercased runs of letters and combining marks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    desc,
    get,
    lit,
    log10,
    pmod,
    when,
    xxhash64,
)

from tripledger.errors import InvalidArgument
from tripledger.functions.evaluation import evaluate_once
from tripledger.llm.arrays import (
    Batches,
    offsets,
    concat_ranges,
    rehash,
    list_parent_indices,
    split_text_batches,
    iter_text_spans,
)
from tripledger.llm.staging import staged
from tripledger.llm.words import Words
from tripledger.operators.keys import adaptive_lookup

UNDETERMINED = "und"
WHOLE_WORD, LONGEST_GRAM = 0, 5
MAX_LANGUAGES = 1000
PREDICTION_BYTES = 1 << 20
TRAINING_BYTES = 2 << 20

# The log10 frequency assumed for a feature not seen in a language's training data.
UNSEEN_LOG_FREQUENCY = -8.0


@dataclass(frozen=True)
class LanguageModel:
    """Sparse feature-by-language log frequencies in CSR layout; `bounds` delimits each feature's entries.

    Log frequencies are stored as `gains` relative to an unseen feature, so a missing entry is 0.
    `coverage` is each language's expected in-vocabulary rate on new text: the fraction of its training
    words that are retained in the model and occurred more than once (the Good-Turing estimate).
    """

    languages: list[str]
    features: pd.Index
    bounds: np.ndarray
    entry_languages: np.ndarray
    gains: np.ndarray
    coverage: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        sample_bytes: int = 16 << 20,
        max_entries: int = 2_000_000,
    ) -> LanguageModel:
        """Fit a model on the rows that have both `text` and `lang`.

        Whole texts are sampled by hash, about `sample_bytes` in total per language, and
        deduplicated. The model keeps the most frequent features per language and n-gram length,
        up to `max_entries` in total, which bounds the broadcast size at about 24 bytes per entry.
        """
        labelled = docs.selectExpr("CAST(lang AS string)", "text").where(
            "lang IS NOT NULL AND text <> ''"
        )
        distinct = labelled.selectExpr(
            "lang", "xxhash64(text) AS version", "octet_length(text) AS size"
        ).distinct()
        sizes = dict(
            distinct.groupBy("lang").sum("size").orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(sizes) > MAX_LANGUAGES:
            raise InvalidArgument(f"lang has more than {MAX_LANGUAGES} values")

        language_id = (
            array_position(lit(list(sizes)).cast("array<string>"), col("lang")).cast(
                "int"
            )
            - 1
        )
        sample_rate = get(
            lit([sample_bytes / size for size in sizes.values()]).cast("array<double>"),
            language_id,
        )
        sampled_docs = labelled.where(
            pmod(xxhash64("text"), lit(2**40)) < sample_rate * 2**40
        )
        training_docs = sampled_docs.select(
            language_id.alias("language"), "text"
        ).distinct()
        entries = _select_frequent_features(
            training_docs, max_entries // (max(len(sizes), 1) * (LONGEST_GRAM + 1))
        )
        table = entries.toArrow().sort_by("feature")
        features, counts = np.unique(table["feature"].to_numpy(), return_counts=True)
        columns = (table[name].to_numpy() for name in ("language", "gain"))
        coverage = np.bincount(
            table["language"].to_numpy(),
            table["coverage"].to_numpy(),
            max(len(sizes), 1),
        )
        return cls(list(sizes), pd.Index(features), offsets(counts), *columns, coverage)

    def predict(self, texts: pa.Array, min_fit: float = 0.0) -> pa.StructArray:
        """Return the language with the highest mean log frequency over each text's words, and a confidence score."""
        words = _tokenize_words(texts)
        codes, unique_indices = _factorize_words(words)
        word_gains = self._word_gains(words, unique_indices)
        rows = list_parent_indices(words.counts)
        totals = np.array(
            [np.bincount(rows, gains[codes], len(texts)) for gains in word_gains]
        )
        # Words in a text are strongly correlated, so use an effective sample size of sqrt(n).
        odds = 10.0 ** (
            (totals - totals.max(axis=0)) / np.sqrt(np.maximum(words.counts, 1))
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(False)
        )
        is_identified = has_letter & bool(self.languages)
        top_languages = totals.argmax(axis=0)
        if min_fit:
            vocab_gains, _ = self._mean_gains(
                words.hashes[unique_indices],
                np.arange(len(unique_indices)),
                len(unique_indices),
            )
            known_counts = np.bincount(
                rows, vocab_gains[top_languages[rows], codes] > 0, len(texts)
            )
            is_identified &= (
                known_counts >= min_fit * self.coverage[top_languages] * words.counts
            )
        language_ids = np.where(is_identified, top_languages, len(self.languages))
        names = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [names, pa.array(is_identified / odds.sum(axis=0))], ["lang", "score"]
        )

    def _word_gains(self, words: Words, unique_indices: np.ndarray) -> np.ndarray:
        """Return gains per language and word, backing off to the mean over a word's longest known n-grams."""
        num_words = len(unique_indices)
        gains, is_scored = self._mean_gains(
            words.hashes[unique_indices], np.arange(num_words), num_words
        )
        unscored = np.flatnonzero(~is_scored)
        for length in range(LONGEST_GRAM, 0, -1):
            ngrams, word_ids = _hash_char_ngrams(
                words.spelled(unique_indices[unscored]), length
            )
            gains[:, unscored], is_scored = self._mean_gains(
                ngrams, word_ids, len(unscored)
            )
            unscored = unscored[~is_scored]
        return gains

    def _mean_gains(
        self, features: np.ndarray, word_ids: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return mean gains over each word's features known to any language, and a mask of words that have any."""
        feature_ids = self.features.get_indexer(features.view(np.int64))
        feature_ids, word_ids = (
            feature_ids[feature_ids >= 0],
            word_ids[feature_ids >= 0],
        )
        sizes = self.bounds[feature_ids + 1] - self.bounds[feature_ids]
        entries = concat_ranges(self.bounds[feature_ids], sizes)
        flat_indices = self.entry_languages[entries].astype(
            np.int64
        ) * num_words + np.repeat(word_ids, sizes)
        num_langs = max(len(self.languages), 1)
        totals = np.bincount(
            flat_indices, self.gains[entries], num_langs * num_words
        ).reshape(num_langs, num_words)
        known_counts = np.bincount(word_ids, minlength=num_words)
        return totals / np.maximum(known_counts, 1), known_counts > 0


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    output: str = "language",
    min_fit: float = 0.0,
) -> DataFrame:
    """Add or replace the struct column `output` with the predicted `lang` and `score` of each full `text`.

    Scores range from 0 to 1. A text that is null or has no letters gets "und" and 0, as does every
    text if the model was fitted on no rows. Ties go to the language that sorts first. Each row is
    classified independently, from its text alone, so duplicate rows get identical results.

    The score is relative to the trained languages only. A text also gets "und" and 0 if its
    in-vocabulary rate for the top language is below `min_fit` times that language's `coverage`.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    span_bytes = PREDICTION_BYTES // (1 + len(model.languages) // 32)

    @arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        return pa.concat_arrays(
            [
                local_model.predict(texts[span], min_fit)
                for span in iter_text_spans(texts, span_bytes)
            ]
        )

    return docs.withColumn(output, evaluate_once(identify("text")))


def _select_frequent_features(training_docs: DataFrame, limit: int) -> DataFrame:
    """Select up to `limit` most frequent features per language and length; ties are kept or dropped together."""
    partial_counts = training_docs.mapInArrow(
        _count_features, "language int, length int, feature long, count double"
    )
    features = staged(
        partial_counts.groupBy("feature", "language", "length").agg(
            F.sum("count").alias("count")
        )
    )
    # The windows run over one row per distinct count rather than one per feature.
    window = Window.partitionBy("language", "length")
    frequency = col("count") / F.sum(col("count") * col("features")).over(window)
    is_recurring_word = (col("length") == WHOLE_WORD) & (col("count") > 1)
    gains = (
        features.groupBy("language", "length", "count")
        .agg(count("*").alias("features"))
        .withColumn("gain", (log10(frequency) - UNSEEN_LOG_FREQUENCY).cast("float"))
        .withColumn(
            "coverage", when(is_recurring_word, frequency).otherwise(0).cast("float")
        )
        .withColumn("features", F.sum("features").over(window.orderBy(desc("count"))))
        .where((col("features") <= limit) & (col("gain") > 0))
    )
    top_features = adaptive_lookup(
        features, staged(gains), ["language", "length", "count"], "inner"
    )
    return top_features.select("feature", "language", "gain", "coverage")


def _count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, TRAINING_BYTES):
        for language in batch["language"].unique():
            words = _tokenize_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            codes, unique_indices = _factorize_words(words)
            word_counts = np.bincount(codes)
            padded_words = words.spelled(unique_indices)
            for length in range(LONGEST_GRAM + 1):
                if length == WHOLE_WORD:
                    hashes = words.hashes[unique_indices]
                    word_ids = np.arange(len(unique_indices))
                else:
                    hashes, word_ids = _hash_char_ngrams(padded_words, length)
                feature_ids, features = pd.factorize(hashes)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(features)),
                        "length": np.full(len(features), length, np.int32),
                        "feature": features.view(np.int64),
                        "count": np.bincount(feature_ids, word_counts[word_ids]).astype(
                            float
                        ),
                    }
                )


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\p{L}\p{M} \n]+", " "))
    )


def _factorize_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each word, and the index of one occurrence of each distinct word."""
    codes, unique_hashes = pd.factorize(words.hashes)
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def _hash_char_ngrams(padded_words: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hashes and their word indices. Each word must be padded with one space on each side."""
    code_points = np.frombuffer(padded_words.encode("utf-32-le"), "<u4")
    word_ids = (np.cumsum(code_points == 0x20) - 1) // 2
    num_ngrams = max(len(code_points) - length + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(length):
        hashes = rehash(hashes ^ code_points[offset : offset + num_ngrams], length)
    is_within_word = (
        word_ids[:num_ngrams] == word_ids[length - 1 :]
        if length > 1
        else code_points != 0x20
    )
    return hashes[is_within_word], word_ids[:num_ngrams][is_within_word]
