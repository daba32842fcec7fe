"""Index the distinct n-grams in a batch of texts, with links to their contexts and lower-order suffixes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tripledger.llm.arrays import offsets, concat_ranges, rehash, iter_text_spans
from tripledger.llm.words import Words

# Sentinel word hashes for start-of-text padding and the end-of-text token.
START, END = 1, 2


class Tokens(NamedTuple):
    """Texts encoded as a `stream` of indices into `vocabulary`, each left-padded and terminated by END.

    `lengths` holds each text's word count plus one for END.
    """

    vocabulary: np.ndarray
    stream: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Tokens:
        chunks = (
            (words.hashes, words.counts)
            for words in (Words.of(texts[span]) for span in iter_text_spans(texts))
        )
        hashes, word_counts = map(np.concatenate, zip(*chunks))
        bounds = offsets(word_counts + order)
        stream = np.full(bounds[-1], START, np.uint64)
        stream[concat_ranges(bounds[:-1] + order - 1, word_counts)] = hashes
        stream[bounds[1:] - 1] = END
        token_ids, vocabulary = pd.factorize(stream)
        return cls(vocabulary, token_ids.astype(np.int32), word_counts + 1)

    def places(self, order: int) -> np.ndarray:
        """Return the stream positions of all non-padding tokens."""
        return concat_ranges(
            offsets(self.lengths + order - 1)[:-1] + order - 1, self.lengths
        )


class Ngrams(NamedTuple):
    """N-grams sorted by length, with each length starting at `bounds[length]`. ID 0 is the empty n-gram.

    An n-gram's `context` omits its last word, and its `parent` omits its first word.
    """

    keys: np.ndarray
    context: np.ndarray
    parent: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, order: int) -> tuple[Ngrams, np.ndarray]:
        """Return the n-grams of up to `order` words and the ID of the longest one ending at each token."""
        vocab_size = len(tokens.vocabulary)
        keys = [np.zeros(1, np.uint64), tokens.vocabulary]
        bounds = [0, 1, 1 + vocab_size]
        context = [np.zeros(1 + vocab_size, np.int32)]
        parent = [np.zeros(1 + vocab_size, np.int32)]
        ngram_ids = tokens.stream + 1
        for length in range(2, order + 1):
            context_ids = np.roll(ngram_ids, 1)
            hashes = rehash(
                rehash(keys[-1], length)[context_ids - bounds[-2]]
                ^ tokens.vocabulary[tokens.stream],
                0,
            )
            codes, unique_hashes = pd.factorize(hashes)
            sample_positions = np.empty(len(unique_hashes), np.int32)
            sample_positions[codes] = np.arange(len(codes), dtype=np.int32)
            keys.append(unique_hashes)
            context.append(context_ids[sample_positions])
            parent.append(ngram_ids[sample_positions])
            ngram_ids = (codes + bounds[-1]).astype(np.int32)
            bounds.append(bounds[-1] + len(unique_hashes))
        ngrams = cls(*map(np.concatenate, (keys, context, parent)), np.array(bounds))
        return ngrams, ngram_ids[tokens.places(order)]

    @property
    def order(self) -> int:
        return len(self.bounds) - 2

    @property
    def shorter(self) -> int:
        """The number of lower-order n-grams, which are the ones that can be contexts and parents."""
        return int(self.bounds[-2])

    def of_length(self, length: int) -> slice:
        return slice(self.bounds[length], self.bounds[length + 1])

    def occurrences(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Count occurrences of every n-gram, given the ID of the longest n-gram ending at each token."""
        counts = np.zeros(len(self.keys), np.int64)
        for _ in range(self.order):
            counts += np.bincount(ngram_ids, minlength=len(counts))
            ngram_ids = self.parent[ngram_ids]
        return counts

    def restricted(self, mask: np.ndarray) -> tuple[Ngrams, np.ndarray]:
        """Return the n-grams selected by `mask` plus all their contexts and parents, and their original IDs."""
        mask = mask.copy()
        mask[0] = True
        for length in range(self.order, 0, -1):
            level = self.of_length(length)
            mask[self.context[level][mask[level]]] = mask[
                self.parent[level][mask[level]]
            ] = True
        selected_ids = np.flatnonzero(mask)
        old_to_new = np.cumsum(mask, dtype=np.int32) - 1
        links = (old_to_new[link[selected_ids]] for link in (self.context, self.parent))
        return (
            Ngrams(
                self.keys[selected_ids],
                *links,
                np.searchsorted(selected_ids, self.bounds),
            ),
            selected_ids,
        )
