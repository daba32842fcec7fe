"""Vectorized splitting of texts into 64-bit word hashes.

A word is a run of characters other than ASCII whitespace, with A-Z lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripledger.llm.arrays import from_binary_array, mix64, concat_ranges

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"

# Words up to this length are hashed in vectorized eight-byte steps; longer words are hashed individually.
SHORT_WORD_BYTES = 64
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order. `counts` holds the word count per text."""

    hashes: np.ndarray
    counts: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split `texts` into words and hash them. Null texts have no words."""
        padded = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), " " * 7, " "
        )
        data, text_offsets = from_binary_array(pc.ascii_lower(padded))
        is_whitespace = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
        transitions = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        starts = transitions[::2] + 1
        lengths = transitions[1::2] - transitions[::2]
        counts = np.diff(np.searchsorted(starts, text_offsets))
        return cls(_hash_words(data, starts, lengths), counts, data, starts, lengths)

    def spelled(self, indices: np.ndarray) -> str:
        """Concatenate the words at `indices`, each padded with its own leading and trailing space."""
        padded = self.data[
            concat_ranges(self.starts[indices] - 1, self.lengths[indices] + 2)
        ]
        padded[(padded >= 0x09) & (padded <= 0x0D)] = 0x20
        return padded.tobytes().decode()


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash per word. `data` must have at least seven bytes of padding after the last word."""
    uint64_windows = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64) * 0x9E3779B97F4A7C15
    hashes = mix64(
        hashes ^ (uint64_windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_windows[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
