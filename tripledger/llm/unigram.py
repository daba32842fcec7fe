"""SentencePiece unigram encoding (Viterbi search) and decoding.

See Kudo, "Subword Regularization" (2018). The round trip is lossless unless the model
normalizes text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tripledger.errors import InvalidArgument
from tripledger.llm.arrays import (
    Batches,
    from_binary_array,
    from_list_array,
    offsets,
    split_text_batches,
    iter_text_spans,
    to_binary_array,
    to_list_array,
)
from tripledger.llm.double_array import DoubleArray
from tripledger.llm.segments import SegmentEncoder, spans_segments

SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
ENCODE_BATCH_BYTES = 2 << 20
DECODE_BATCH_ROWS = 512

# Subtracted from the lowest piece score to score an unknown character, as in the SentencePiece library.
UNKNOWN_PENALTY = 10.0

# Used to detect normalization: every standard SentencePiece normalizer changes this text.
NORMALIZER_PROBE = "A  \uff46e\u0301\xe9\t "

# Byte length of a UTF-8 character, indexed by its leading byte.
UTF8_CHAR_LENGTHS = bytes(
    1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0) for byte in range(256)
)


class UnigramModel(NamedTuple):
    """Vocabulary and scores of a SentencePiece unigram model.

    `surfaces` maps each id to its decoded bytes, with the whitespace marker replaced by a space.
    `normalizer` holds the serialized model if it has normalization rules, which the SentencePiece
    library applies.
    """

    trie: DoubleArray
    scores: list[float]
    unknown_score: float
    byte_ids: list[int]
    surfaces: list[bytes]
    prefix: str
    splits_at_words: bool
    normalizer: bytes | None

    @classmethod
    def load(cls, model_proto: bytes) -> UnigramModel:
        """Load a serialized SentencePiece model, which must have byte fallback.

        A BPE model stores merge ranks instead of log probabilities. Its pieces are ordered by
        frequency, so they are assigned log probabilities from Zipf's law. The resulting ids come
        from the same vocabulary but may differ from those the BPE merges would produce.
        """
        processor = SentencePieceProcessor(model_proto=model_proto)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise InvalidArgument("the model has no byte fallback")
        ids = range(processor.get_piece_size())
        surfaces = [_get_surface_bytes(processor, piece_id) for piece_id in ids]
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        vocab = {
            surfaces[piece_id]: piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in reserved_checks)
        }

        scores = [processor.get_score(piece_id) for piece_id in ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / rank for rank in range(1, len(vocab) + 1))
            for rank, piece_id in enumerate(vocab.values(), 1):
                scores[piece_id] = -math.log(rank * harmonic_sum)
        min_score = min((scores[piece_id] for piece_id in vocab.values()), default=0.0)
        prefix = " " if processor.normalize("a").startswith(SPACE_MARKER) else ""
        splits_at_words = not spans_segments(b"\0".join(vocab))
        has_normalizer = (
            processor.normalize(NORMALIZER_PROBE).replace(SPACE_MARKER, " ")
            != prefix + NORMALIZER_PROBE
        )
        trie = DoubleArray.of(vocab)
        normalizer = model_proto if has_normalizer else None
        return cls(
            trie,
            scores,
            min_score - UNKNOWN_PENALTY,
            byte_ids,
            surfaces,
            prefix,
            splits_at_words,
            normalizer,
        )

    def best_pieces(self, data: bytes) -> list[int]:
        """Return the piece ids of the highest-scoring segmentation, breaking ties by the longest last piece.

        A character that is not in the vocabulary can fall back to byte pieces, scored as unknown.
        """
        prefixes, scores = self.trie.prefixes, self.scores
        best_scores = [0.0] + [-math.inf] * len(data)
        backpointers: list = [None] * len(best_scores)
        start = 0
        while start < len(data):
            char_end = start + UTF8_CHAR_LENGTHS[data[start]]
            prefix_score = best_scores[start]
            candidates = prefixes(data, start)
            if not candidates or candidates[0][0] != char_end:
                candidates.append((char_end, None))
            for end, piece_id in candidates:
                score = prefix_score + (
                    self.unknown_score if piece_id is None else scores[piece_id]
                )
                if score > best_scores[end]:
                    best_scores[end], backpointers[end] = score, (start, piece_id)
            start = char_end

        reversed_ids, end = [], len(data)
        while end:
            start, piece_id = backpointers[end]
            reversed_ids += (
                [self.byte_ids[byte] for byte in data[start:end][::-1]]
                if piece_id is None
                else [piece_id]
            )
            end = start
        return reversed_ids[::-1]

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts as lists of piece ids, caching results per word."""

        def viterbi_encode(segments: pa.Array) -> pa.Array:
            return pa.array(
                map(self.best_pieces, segments.to_numpy(False)), pa.list_(pa.int32())
            )

        segment_encoder = SegmentEncoder(
            lambda segments: from_list_array(viterbi_encode(segments))
        )
        processor = (
            SentencePieceProcessor(model_proto=self.normalizer)
            if self.normalizer
            else None
        )

        def normalize(text: str) -> str:
            return (
                processor.normalize(text).replace(SPACE_MARKER, " ")
                if self.normalizer
                else self.prefix + text
            )

        def encode_span(texts: pa.Array) -> pa.Array:
            normalized = pa.array(
                [normalize(text) if text else "" for text in texts.to_pylist()],
                pa.binary(),
            )
            return (
                to_list_array(*segment_encoder.encode(normalized))
                if self.splits_at_words
                else viterbi_encode(normalized)
            )

        def encode(texts: pa.Array) -> pa.Array:
            ids = pa.concat_arrays(
                [
                    encode_span(texts[span])
                    for span in iter_text_spans(texts, ENCODE_BATCH_BYTES)
                ]
            )
            return pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=texts.is_null()
            )

        return encode

    def decoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that decodes lists of piece ids into texts."""
        unknown_id = len(self.surfaces)
        surfaces = pa.array([*self.surfaces, UNKNOWN_TEXT.encode()])

        def decode_rows(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            data, bounds = from_binary_array(
                surfaces.take(
                    np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
                )
            )
            joined = to_binary_array(
                data, bounds[offsets(id_lists.value_lengths().fill_null(0).to_numpy())]
            )
            texts = [
                text.decode(errors="replace").removeprefix(self.prefix)
                for text in joined.to_pylist()
            ]
            return pa.array(texts, pa.string(), mask=id_lists.is_null().to_numpy(False))

        def decode(id_lists: pa.Array) -> pa.Array:
            starts = range(0, len(id_lists), DECODE_BATCH_ROWS)
            return pa.concat_arrays(
                [
                    decode_rows(id_lists.slice(start, DECODE_BATCH_ROWS))
                    for start in starts
                ]
            )

        return decode


def with_piece_ids(
    docs: DataFrame, model: UnigramModel, *, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Add or replace the `output` column with the piece ids of each text, without truncation.

    Null texts produce null and empty texts an empty list. A literal whitespace marker in the text
    is encoded with byte fallback. Rows are encoded independently, so duplicates get identical ids.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(_serialize_model(model))

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_deserialize_model(broadcast_model.value).encoder(), batches)

    return docs.withColumn(output, encode(text))


def with_decoded_text(
    df: DataFrame, model: UnigramModel, *, ids: str = "ids", output: str = "text"
) -> DataFrame:
    """Add or replace the `output` column with the text decoded from each list of piece ids.

    Null lists produce null. Control pieces decode to an empty string, null and unknown ids to
    SentencePiece's unknown-text marker, and invalid UTF-8 to the Unicode replacement character.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(_serialize_model(model))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_deserialize_model(broadcast_model.value).decoder(), batches)

    return df.withColumn(output, decode(ids))


def encode_and_verify(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Encode each (`doc_id`, `text`) row to `ids` and check that they decode to the original text, in one pass.

    Edge cases are handled as in `with_piece_ids`; `round_trip` is true for null texts.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(_serialize_model(model))
    texts = docs.select("doc_id", "text")

    def check_round_trip(batches: Batches) -> Iterator[pa.RecordBatch]:
        local_model = _deserialize_model(broadcast_model.value)
        encode = local_model.encoder()
        decode = local_model.decoder()
        for batch in split_text_batches(batches, ENCODE_BATCH_BYTES):
            ids = encode(batch["text"])
            is_lossless = pc.equal(decode(ids), batch["text"]).fill_null(True)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": is_lossless}
            )

    return texts.mapInArrow(
        check_round_trip,
        f"doc_id {texts.dtypes[0][1]}, ids array<int>, round_trip boolean",
    )


def _serialize_model(model: UnigramModel) -> tuple:
    """Convert the model to plain tuples so that executors can unpickle it without this package.

    The payload size is proportional to the vocabulary size.
    """
    return tuple(model.trie), *model[1:]


def _deserialize_model(serialized: tuple) -> UnigramModel:
    return UnigramModel(DoubleArray(*serialized[0]), *serialized[1:])


def _get_surface_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if processor.is_unknown(piece_id):
        return UNKNOWN_TEXT.encode()
    return (
        b""
        if processor.is_control(piece_id)
        else piece.replace(SPACE_MARKER, " ").encode()
    )
