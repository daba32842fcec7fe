"""Cached tokenization that encodes each distinct word once.

If a tokenizer's tokens never cross a word boundary, text can be encoded one segment at a time.
Most segments in a corpus repeat, so caching their token ids saves most of the work.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripledger.errors import InvalidArgument
from tripledger.llm.arrays import from_binary_array, offsets, to_binary_array

MAX_CACHE_BYTES = 48 << 20
CACHE_SCHEMA = pa.schema({"segment": pa.binary(), "ids": pa.binary()})

# Lookup table of the second-to-last bytes of non-ASCII whitespace characters in UTF-8.
MAY_BE_WHITE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def read_vocabulary(filename: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from `directory` (default: TOKENIZER_DIR). Only the driver needs the file."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InvalidArgument(f"name the folder of {filename}, or set TOKENIZER_DIR")
    return Path(directory, filename).read_bytes()


def find_segment_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of segment boundaries over the byte offsets of UTF-8 text, including the end offset.

    A boundary falls before a space or line feed that is not preceded by whitespace, and before a
    comma or period that is preceded by an ASCII letter.
    """
    positions = 1 + np.flatnonzero(
        (data[1:] == 0x20)
        | (data[1:] == 0x0A)
        | (data[1:] == 0x2C)
        | (data[1:] == 0x2E)
    )
    prev_bytes = data[positions - 1]
    prev_is_visible = np.where(
        prev_bytes < 0x80, prev_bytes > 0x20, ~MAY_BE_WHITE_SPACE[data[positions - 2]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        data[positions] <= 0x20, prev_is_visible, (prev_bytes | 0x20) - ord("a") < 26
    )
    return is_boundary


def spans_segments(token: bytes) -> bool:
    return bool(find_segment_boundaries(np.frombuffer(token, np.uint8)).any())


class SegmentEncoder:
    """Encoder that caches token ids per segment.

    `encode_new` takes an array of uncached UTF-8 segments and returns their flattened token ids
    and the token count per segment.
    """

    def __init__(self, encode_new: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self._encode_new = encode_new
        self._known = CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids in order, and the token count per text. Null texts have no tokens."""
        data, text_offsets = from_binary_array(texts)
        is_boundary = find_segment_boundaries(data)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()

        encoded = self._ids_of(segments.dictionary)
        ids, id_offsets = from_binary_array(encoded.take(segments.indices))
        return (
            ids.view(np.int32),
            np.diff(id_offsets[np.searchsorted(segment_offsets, text_offsets)]) // 4,
        )

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids as packed int32 bytes. `segments` must be distinct."""
        if self._known.nbytes > MAX_CACHE_BYTES:
            self._known = CACHE_SCHEMA.empty_table()
        positions = pc.index_in(self._known["segment"], value_set=segments)
        hit_indices = positions.drop_null().to_numpy()
        id_chunks = self._known["ids"].filter(positions.is_valid()).chunks
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        uncached_segments = segments.take(miss_indices)
        ids, counts = self._encode_new(uncached_segments)
        id_chunks.append(to_binary_array(ids.astype(np.int32), 4 * offsets(counts)))
        self._known = pa.concat_tables(
            [
                self._known,
                pa.table([uncached_segments, id_chunks[-1]], schema=CACHE_SCHEMA),
            ]
        )
        return pa.concat_arrays(id_chunks).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )
