"""Exact token counts, with oversized texts encoded as overlapping chunks across tasks.

Adjacent chunks are spliced at a provably stable boundary. The byte-level pre-tokenizer has no
lookbehind, and none of its patterns continues from a letter to a non-letter, from a digit to a
non-digit, or from anything else into whitespace. The full text is always split at such a position
regardless of the wider context, and BPE merges never cross a split, so the tokens on either side
are independent. Only a special token could span the position. In that case a chunk with enough
context on both sides would have no split there, which is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, length, octet_length, sha2

from tripledger.errors import InvalidArgument
from tripledger.llm.arrays import Batches, split_text_batches
from tripledger.llm.byte_bpe import ByteBpe
from tripledger.llm.staging import staged
from tripledger.operators.keys import lookup, adaptive_lookup, union_all

STABLE_BOUNDARY = regex.compile(
    r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[\p{P}\p{S}\p{M}])(?=[ \t-\r])"
)
OVERLAP_GROWTH_FACTOR = 8
ENCODE_BATCH_BYTES = 2 << 20

# `head` and `tail` map each stable boundary in a chunk's leading and trailing overlap to the
# number of tokens that precede it in the chunk.
ENCODED_CHUNK_SCHEMA = "digest string, number long, tokens long, head map<long, long>, tail map<long, long>"


def count_tokens(
    docs: DataFrame,
    tokenizer_json: bytes,
    *,
    chunk_chars: int = 1 << 15,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and the tokenizer's exact `n_tokens` for each (`doc_id`, `text`) row.

    Texts of up to `chunk_chars` are encoded whole. Longer texts are split into chunks that overlap
    by `overlap_chars`. If adjacent chunks share no stable boundary, the text is retried with a
    larger overlap until they do or it fits in a single chunk.

    Null texts are treated as empty. Every input row produces an output row, including duplicates
    and rows with a null `doc_id`; identical oversized texts are encoded only once. Empty input
    returns an empty result.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise InvalidArgument("chunk_chars and overlap_chars must be positive")
    bpe = ByteBpe.share(docs.sparkSession, tokenizer_json)
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    is_oversized = (col("n_bytes") > chunk_chars) & (length("text") > chunk_chars)

    def count_unchunked(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = bpe.encoder()
        for batch in split_text_batches(batches, ENCODE_BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(encoder.encode(batch["text"])[1])
            )

    unchunked_counts = texts.filter(~is_oversized).mapInArrow(
        count_unchunked, texts.drop("text").schema.add("n_tokens", "long")
    )
    oversized = staged(
        texts.filter(is_oversized).withColumn("digest", sha2("text", 256))
    )
    chunked_counts = _count_tokens_chunked(
        oversized.select("digest", "text").dropDuplicates(["digest"]),
        bpe,
        chunk_chars,
        overlap_chars,
    )
    return unchunked_counts.unionByName(
        lookup(oversized.drop("text"), chunked_counts, ["digest"]).drop("digest")
    )


def _count_tokens_chunked(
    texts: DataFrame, bpe: ByteBpe, chunk_chars: int, overlap: int
) -> DataFrame:
    results = []
    while True:
        split = partial(
            _split_into_chunks,
            stride=max(chunk_chars - overlap, 2 * overlap),
            overlap=overlap,
        )
        chunks = texts.mapInArrow(
            split, "digest string, number long, start long, text string"
        )
        encode = partial(_encode_chunks, bpe=bpe, overlap=overlap)
        totals = staged(
            _splice(
                chunks.repartition("digest", "number").mapInArrow(
                    encode, ENCODED_CHUNK_SCHEMA
                )
            )
        )
        results.append(totals.filter("aligned").drop("aligned"))
        unaligned = totals.filter("NOT aligned").select("digest")
        if unaligned.isEmpty():
            return union_all(results)
        texts = staged(adaptive_lookup(texts, unaligned, ["digest"], "left_semi"))
        overlap = overlap * OVERLAP_GROWTH_FACTOR


def _split_into_chunks(
    batches: Batches, stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for digest, value in zip(batch["digest"], batch["text"]):
            text = value.as_py()
            for chunk_index, start in enumerate(
                range(0, max(len(text) - overlap, 1), stride)
            ):
                chunk = text[start : start + stride + overlap]
                yield pa.record_batch(
                    {
                        "digest": [digest],
                        "number": [chunk_index],
                        "start": [start],
                        "text": [chunk],
                    }
                )


def _encode_chunks(
    batches: Batches, bpe: ByteBpe, overlap: int
) -> Iterator[pa.RecordBatch]:
    map_type = pa.map_(pa.int64(), pa.int64())
    for batch in split_text_batches(batches):
        chunks = zip(batch["text"].to_pylist(), batch["start"].to_pylist())
        token_counts, heads, tails = zip(
            *(_encode_chunk(bpe, text, start, overlap) for text, start in chunks)
        )
        chunk_stats = {
            "tokens": token_counts,
            "head": pa.array(heads, map_type),
            "tail": pa.array(tails, map_type),
        }
        yield pa.record_batch(
            {"digest": batch["digest"], "number": batch["number"], **chunk_stats}
        )


def _encode_chunk(
    bpe: ByteBpe, chunk: str, start: int, overlap: int
) -> tuple[int, list, list]:
    encoding = bpe.tokenizer.encode(chunk, add_special_tokens=False)
    tokens_before = {}
    prev_word_id = None
    margin = bpe.longest_special
    for token_index, (word_id, (position, _)) in enumerate(
        zip(encoding.word_ids, encoding.offsets)
    ):
        if word_id != prev_word_id:
            tokens_before[position], prev_word_id = token_index, word_id

    def find_stable_boundaries(overlap_start: int) -> list[tuple[int, int]]:
        matches = STABLE_BOUNDARY.finditer(
            chunk, overlap_start + margin, max(overlap_start + overlap - margin, 0)
        )
        return [
            (start + pos, tokens_before[pos])
            for pos in {match.start() for match in matches} & tokens_before.keys()
        ]

    return (
        len(encoding),
        find_stable_boundaries(0),
        find_stable_boundaries(max(len(chunk) - overlap, 0)),
    )


def _splice(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per text, subtracting the overlapping tokens on both sides of each splice point."""
    window = Window.partitionBy("digest").orderBy("number")
    return (
        chunks.withColumns(
            {
                "last_tail": lag("tail").over(window),
                "last_tokens": lag("tokens").over(window),
            }
        )
        .withColumn(
            "splice",
            expr("array_min(array_intersect(map_keys(last_tail), map_keys(head)))"),
        )
        .withColumn(
            "surplus",
            expr("if(number = 0, 0, last_tokens - last_tail[splice] + head[splice])"),
        )
        .groupBy("digest")
        .agg(
            expr("sum(tokens - surplus) AS n_tokens"),
            expr("every(surplus IS NOT NULL) AS aligned"),
        )
    )
