"""BM25 retrieval: corpus-wide statistics, per-shard indexes and query scoring."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.arrays import (
    Batches,
    from_binary_array,
    offsets,
    list_parent_indices,
    split_text_batches,
    to_binary_array,
)
from tripledger.llm.staging import eager_shuffle_cleanup
from tripledger.llm.words import Words

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# Words are hashed into a fixed number of terms, so the statistics have the same size for any corpus.
TERM_BITS = 22
NUM_TERMS = 1 << TERM_BITS

# A term is scored by matrix multiplication if more than this fraction of text-query pairs share it
# and it ranks within this many most frequent query terms. Affects speed and memory, not scores.
MATRIX_PAIR_SHARE, MAX_MATRIX_TERMS = 0.015, 4096

# Number of texts per batch when fetching the posting lists of the remaining terms.
LISTED_ROWS = 32

# Texts are clustered on the most frequent query terms. The clusters are fitted on the longest texts.
KINDS = 8
KIND_TERMS = 255
KIND_TEXTS = 1024
KIND_STEPS = 6

# Safety factor on score upper bounds, large enough to cover floating-point rounding error.
ROUNDING_MARGIN = 1.001


@dataclass(frozen=True)
class Postings:
    """One posting per (text, term) pair, sorted by text and then by term."""

    rows: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray
    text_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Postings:
        words = Words.of(texts)
        terms = (words.hashes >> 64 - TERM_BITS).view(np.int64)
        keys, frequencies = np.unique(
            list_parent_indices(words.counts) << TERM_BITS | terms, return_counts=True
        )
        return cls(keys >> TERM_BITS, keys & NUM_TERMS - 1, frequencies, words.counts)


@dataclass(frozen=True)
class CorpusStatistics:
    documents: int
    words: int
    text_bytes: int
    shared_frequencies: Broadcast

    @classmethod
    def of(cls, docs: DataFrame) -> CorpusStatistics:
        """Compute statistics over the `text` column. Each task emits one row per distinct term it sees."""
        with eager_shuffle_cleanup(docs.sparkSession):
            partial_counts = docs.select("text").mapInArrow(
                _count_corpus_statistics, "slot int, count long"
            )
            totals = (
                partial_counts.groupBy("slot")
                .agg(F.sum("count").alias("count"))
                .toArrow()
            )
        counts = np.zeros(NUM_TERMS + 3, np.int64)
        counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
        frequencies = docs.sparkSession.sparkContext.broadcast(
            counts[:NUM_TERMS].astype(np.float32)
        )
        return cls(*counts[NUM_TERMS:].tolist(), frequencies)

    def document_frequency(self, terms: np.ndarray) -> np.ndarray:
        return self.shared_frequencies.value[terms]

    def weights(self, postings: Postings) -> np.ndarray:
        """Return each posting's contribution to its text's score when a query contains the term."""
        doc_freq = self.document_frequency(postings.terms)
        idf = np.log1p((self.documents - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (
            1 - B + B * postings.text_words * (self.documents / max(self.words, 1))
        )
        return (
            idf
            * (K1 + 1)
            * postings.frequencies
            / (postings.frequencies + length_norm[postings.rows])
        )


def _count_corpus_statistics(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count document frequencies, with three extra slots for total documents, words and bytes."""
    counts = np.zeros(NUM_TERMS + 3, np.int64)
    for batch in split_text_batches(batches):
        postings = Postings.of(batch["text"])
        np.add.at(counts, postings.terms, 1)
        counts[NUM_TERMS:] += (
            len(batch),
            postings.text_words.sum(),
            len(from_binary_array(batch["text"])[0]),
        )
    slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": slots.astype(np.int32), "count": counts[slots]})


class QueryIndex:
    """Inverted index of queries (sets of terms), used to score texts against all queries at once.

    Terms frequent in both queries and texts are scored by dense matrix multiplication, the rest through
    their posting lists. Scoring is therefore fastest on batches of similar texts, as produced by `alike`.
    """

    def __init__(self, terms: np.ndarray, lengths: np.ndarray):
        unique_terms, sizes = np.unique(terms, return_counts=True)
        order = np.argsort(-sizes)
        self.count = len(lengths)
        # Posting list ids are assigned longest first. Terms in no query get an out-of-range sentinel.
        self._lists = np.full(NUM_TERMS, NUM_TERMS, np.int32)
        self._lists[unique_terms[order]] = np.arange(len(unique_terms))
        self._sizes = sizes[order]
        self._kind_columns = np.minimum(self._lists, KIND_TERMS).astype(
            np.min_scalar_type(KIND_TERMS)
        )

        keys = np.sort(
            self._lists.take(terms).astype(np.int64) << 32
            | list_parent_indices(lengths)
        )
        self._number_type = np.min_scalar_type(self.count)
        query_ids = (keys & 0xFFFFFFFF).astype(self._number_type)
        self._queries = to_binary_array(
            query_ids, query_ids.itemsize * offsets(self._sizes)
        )

        top_sizes = self._sizes[:MAX_MATRIX_TERMS]
        self._matrix = np.zeros((len(top_sizes), self.count), np.uint8)
        self._matrix[list_parent_indices(top_sizes), query_ids[: top_sizes.sum()]] = 1

    def alike(
        self, terms: np.ndarray, lengths: np.ndarray, batch_size: int
    ) -> Iterator[np.ndarray]:
        """Yield all text indices in batches of up to `batch_size`, grouped by cluster and length, longest first.

        Clusters differ in their frequent terms, as languages or genres do. Batching affects speed, not scores.
        """
        has_term = np.zeros((len(lengths), KIND_TERMS + 1), bool)
        columns = self._kind_columns.take(terms)
        has_term.ravel()[
            np.repeat(has_term.shape[1] * np.arange(len(lengths)), lengths) + columns
        ] = True
        order = np.argsort(-lengths)
        labels = _assign_clusters(has_term[order, :KIND_TERMS].astype(np.float32))
        clusters = [order[labels == label] for label in range(KINDS)]
        for start in range(0, len(lengths), batch_size):
            yield from (
                cluster[start : start + batch_size]
                for cluster in clusters
                if start < len(cluster)
            )

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the (text, query) score matrix. `lengths` holds the number of postings per text."""
        return self.scores_reaching(terms, weights, lengths, np.zeros(self.count))[0]

    def scores_reaching(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        lengths: np.ndarray,
        min_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the columns of `scores` left after pruning, and their query ids. Weights must be non-negative.

        A query is pruned only if an upper bound proves that no text reaches its threshold in `min_scores`.
        """
        list_ids = self._lists.take(terms)
        num_top = len(self._matrix)
        doc_freq = np.bincount(np.minimum(list_ids, num_top), minlength=num_top)[
            :num_top
        ]
        dense_ids = np.flatnonzero(
            doc_freq * self._sizes[:num_top]
            > MATRIX_PAIR_SHARE * len(lengths) * self.count
        )
        column_map = np.full(num_top + 1, -1, np.int16)
        column_map[dense_ids] = np.arange(len(dense_ids))
        columns = column_map.take(list_ids, mode="clip")

        indices = np.flatnonzero((columns < 0) & (list_ids < NUM_TERMS))
        sparse_sums = self._listed_sums(
            list_ids[indices],
            weights[indices],
            np.searchsorted(indices, offsets(lengths)),
        )

        query_matrix = self._matrix[dense_ids]
        indices = np.flatnonzero(columns >= 0)
        doc_matrix = np.zeros((len(lengths), len(dense_ids)))
        doc_matrix[list_parent_indices(lengths)[indices], columns[indices]] = weights[
            indices
        ]
        dense_bounds = doc_matrix.max(axis=0, initial=0).astype(
            np.float32
        ) @ query_matrix.astype(np.float32)
        upper_bounds = sparse_sums.max(axis=0, initial=0) + np.minimum(
            dense_bounds, doc_matrix.sum(axis=1).max(initial=0)
        )
        candidates = np.flatnonzero(upper_bounds * ROUNDING_MARGIN >= min_scores)

        scores = doc_matrix @ query_matrix.take(candidates, axis=1).astype(float)
        scores += sparse_sums.take(candidates, axis=1)
        return scores.astype(np.float32), candidates

    def _listed_sums(
        self, list_ids: np.ndarray, weights: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Add each weight to every query in its posting list. `bounds` holds the posting offsets of the texts."""
        sizes = self._sizes.take(list_ids)
        weights = weights.astype(float)
        list_ids = pa.array(list_ids)
        sums = np.empty((len(bounds) - 1, self.count))
        query_offsets = offsets(sizes)[bounds]
        for first_row in range(0, len(sums), LISTED_ROWS):
            rows = sums[first_row : first_row + LISTED_ROWS]
            span = slice(first_row, first_row + LISTED_ROWS + 1)
            row_bounds = bounds[span].tolist()
            query_bounds = (query_offsets[span] - query_offsets[first_row]).tolist()
            query_ids = np.frombuffer(
                self._queries.take(list_ids[row_bounds[0] : row_bounds[-1]]).buffers()[
                    2
                ],
                self._number_type,
            )
            rows.fill(0)
            for row, (low, high), (start, end) in zip(
                rows, pairwise(row_bounds), pairwise(query_bounds)
            ):
                np.add.at(
                    row,
                    query_ids[start:end].astype(np.intp),
                    weights[low:high].repeat(sizes[low:high]),
                )
        return sums


def _assign_clusters(features: np.ndarray) -> np.ndarray:
    """Assign each row to the nearest of `KINDS` centroids, fitted on the first rows by spherical k-means."""
    sample = features[:KIND_TEXTS]
    labels = np.arange(len(sample)) % KINDS
    for _ in range(KIND_STEPS):
        centroids = sample.T @ np.eye(KINDS, dtype=np.float32)[labels]
        centroids /= np.maximum(np.linalg.norm(centroids, axis=0), 1)
        labels = np.argmax(sample @ centroids, axis=1)
    return np.argmax(features @ centroids, axis=1)


class ShardIndex:
    """Forward index of one shard of texts, with term weights based on corpus-wide statistics."""

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics):
        postings = Postings.of(texts)
        self.terms = postings.terms.astype(np.int32)
        self.weights = statistics.weights(postings).astype(np.float32)
        self.lengths = np.bincount(postings.rows, minlength=len(texts))

    def scores(self, seed: int) -> np.ndarray:
        """Score every text, using all terms of the text at index `seed` as the query."""
        query = QueryIndex(
            self.terms[list_parent_indices(self.lengths) == seed], self.lengths[[seed]]
        )
        return query.scores(self.terms, self.weights, self.lengths)[:, 0]
