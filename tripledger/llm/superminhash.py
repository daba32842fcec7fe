"""Vectorized computation of shingle sets and their SuperMinHash signatures.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tripledger.llm.arrays import (
    offsets,
    concat_ranges,
    rehash,
    list_parent_indices,
    segment_sums,
)
from tripledger.llm.words import Words

FRACTION_BITS = 32
FRACTION_MASK = (1 << FRACTION_BITS) - 1


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes (flattened) and the set size per text.

    A text with fewer than `shingle_words` words yields a single shingle containing all of them.
    A text with no words yields none.
    """
    words = Words.of(texts)
    # Zero-pad each text so that short texts still fill one shingle.
    starts = offsets(words.counts + shingle_words - 1)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_words):
        hashes = rehash(hashes ^ padded[shift : shift + len(hashes)], shift)

    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = hashes[concat_ranges(starts[:-1], counts)]
    bounds = offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[bounds] = True
    return shingles[is_first_occurrence[:-1]], segment_sums(
        is_first_occurrence[:-1].astype(np.int64), counts
    )


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return a signature of `num_slots` values for each set stored consecutively in `elements`.

    Each element generates its own permutation of the slots and gives the slot at rank j the
    candidate value j plus a random fraction; each slot keeps its minimum. Since no element can
    rank first in two slots, the fraction of matching slots between two sets has lower variance
    than with independent hashes. All elements advance their Fisher-Yates shuffles in lockstep, and
    a set stops early once all its slots are filled, because higher ranks cannot lower any value.
    """
    empty_sentinel = np.iinfo(np.uint64).max
    signatures = np.full((len(sizes), num_slots), empty_sentinel)
    set_indices = list_parent_indices(sizes)
    permutations = perm_offsets = None
    for rank in range(num_slots):
        hashes = rehash(elements, rank)
        swap_indices = rank + (
            (hashes >> FRACTION_BITS) * (num_slots - rank) >> FRACTION_BITS
        ).view(np.int64)
        slot = permutations[perm_offsets + swap_indices] if rank else swap_indices
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * num_slots + slot,
            hashes & FRACTION_MASK | rank << FRACTION_BITS,
        )

        active = np.flatnonzero((signatures.max(axis=1) == empty_sentinel)[set_indices])
        if not len(active):
            break
        if not rank:
            # Large sets finish in the first pass, so only elements of small sets need a permutation table.
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(active)
            )
        perm_offsets = (
            perm_offsets[active] if rank else np.arange(len(active)) * num_slots
        )
        elements = elements[active]
        set_indices = set_indices[active]
        permutations[perm_offsets + swap_indices[active]] = permutations[
            perm_offsets + rank
        ]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature band to an LSH bucket key, seeded by band index so that bands do not share keys."""
    banded = signatures.reshape(len(signatures), num_bands, -1)
    keys = rehash(np.arange(num_bands, dtype=np.uint64), 0)
    for row in range(banded.shape[2]):
        keys = rehash(keys ^ banded[:, :, row], row)
    return keys
