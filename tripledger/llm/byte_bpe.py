"""Byte-level BPE tokenizers from the `tokenizers` library, loaded from their serialized JSON."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripledger.errors import InvalidArgument
from tripledger.llm.arrays import from_binary_array, offsets, to_binary_array
from tripledger.llm.segments import (
    SegmentEncoder,
    find_segment_boundaries,
    spans_segments,
)

SEGMENTS_PER_CALL = 64


@dataclass(frozen=True)
class ByteBpe:
    """A broadcast tokenizer, loaded once per worker. Its size scales with the vocabulary."""

    shared: Broadcast
    longest_special: int

    @classmethod
    def share(cls, spark: SparkSession, tokenizer_json: bytes) -> ByteBpe:
        """Broadcast a tokenizer, rejecting it if splitting text at the end of a word could change the token ids."""
        _require_plain_byte_level(json.loads(tokenizer_json))
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.post_processor = None
        vocabulary = tokenizer.get_vocab()
        special_tokens = tokenizer.get_added_tokens_decoder()
        # Regular tokens represent each byte as one character.
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        byte_lengths[list(special_tokens)] = [
            len(token.content.encode()) for token in special_tokens.values()
        ]
        max_special_length = max(
            (len(token.content) for token in special_tokens.values()), default=0
        )
        return cls(
            spark.sparkContext.broadcast((tokenizer, byte_lengths)), max_special_length
        )

    @property
    def tokenizer(self) -> Tokenizer:
        return self.shared.value[0]

    def encoder(self) -> SegmentEncoder:
        """Return an encoder that produces the same ids as the library, without adding special tokens."""
        return SegmentEncoder(self._encode_segments)

    def _encode_segments(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many segments per tokenizer call, then map the ids back to segments by byte offset.

        Adjacent segments are concatenated only if the result still has a segment boundary between them.
        """
        # A Spark task gets one core, so the library's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, byte_lengths = self.shared.value
        data, bounds = from_binary_array(segments)
        is_chunk_start = ~find_segment_boundaries(data)[bounds]
        is_chunk_start[::SEGMENTS_PER_CALL] = True
        ids: list[int] = []
        for text in (
            to_binary_array(data, bounds[is_chunk_start])
            .cast(pa.string())
            .to_numpy(False)
        ):
            ids += tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        flat_ids = np.array(ids, np.int32)
        return flat_ids, np.diff(
            np.searchsorted(offsets(byte_lengths[flat_ids]), bounds)
        )


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or spans_segments(token["content"].encode())
            for token in config.get("added_tokens", ())
        )
    ):
        raise InvalidArgument(
            "the tokenizer must be a byte-level BPE that leaves its input as it is"
        )
