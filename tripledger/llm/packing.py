"""Pack documents into training sequences, grouping related documents together.

Follows Staniszewski et al., "Structured Packing in LLM Training Improves Long Context
Utilization" (2023): a seed document is the query, and its BM25 results fill the context window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, pmod, sort_array, struct, xxhash64

from tripledger.errors import InvalidArgument
from tripledger.llm.arrays import (
    BYTES_PER_ROW,
    from_binary_array,
    offsets,
    to_binary_array,
)
from tripledger.llm.bm25 import CorpusStatistics, ShardIndex
from tripledger.llm.byte_bpe import ByteBpe
from tripledger.llm.retrieval import CorpusIndex, Ranking
from tripledger.llm.staging import passing_tables, staged, whole_file_partitions
from tripledger.operators.keys import adaptive_lookup, union_all

INDEXED_SCHEMA = "doc_id long, variant int, doc_tokens int, size int, terms binary, weights binary, ids binary"
PLACEMENT_SCHEMA = "doc_id long, variant int, start long, length long, sequence_id long, offset long, relevance double"

# Shards in the same task share a cache of tokenized words.
SHARDS_PER_TASK = 16

# Each search is capped by seed count and approximate text size, and returns one page of neighbours per seed.
# A seed that exhausts its page is queried again in the next search.
SEARCH_SEEDS = 2048
SEARCH_BYTES = 32 << 20
PAGE = 1024

PIECES_PER_WRITE = 250_000


class Piece(NamedTuple):
    row: int
    start: int
    length: int
    sequence: int
    offset: int
    relevance: float | None


@dataclass
class Chain:
    """A series of sequences, each continuing from the point where the previous one was split."""

    number: int
    seed: int = -1
    tokens: int = 0
    size: int = 0


def pack_documents(
    docs_df: DataFrame,
    tokenizer_json: bytes,
    *,
    window: int = 2048,
    end_id: int = 1,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each (`doc_id`, `text`), append `end_id`, and split the tokens into pieces assigned to sequences.

    Each seed is followed by its unassigned neighbours from the whole corpus, by descending score.
    A document that overflows the window is split, and its remainder seeds the next sequence. The
    resulting chain ends after about `shard_bytes` of text (also the index shard size), and only
    its last sequence needs padding. Several chains are built at once. As documents run out, some
    chains stop at a window boundary, and the split document's remainder becomes unassigned again.

    The search is exact, so its cost is O(seeds * documents). Scores are computed on the cluster;
    the submitting process assigns the documents and holds about 30 bytes per document.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`,
    `sequence_id` (unique, not consecutive), `offset` in that sequence, `relevance` (BM25 score
    against the seed; null for the seed itself) and `ids` (little-endian 32-bit integers).

    A null or empty text produces only `end_id`, and a long text spans sequences. Ties go to the
    lower `doc_id`. Duplicate rows are packed once, and rows with a null `doc_id` are dropped.
    Empty input gives empty output. The result does not depend on how the input is partitioned.
    """
    if window < 1 or shard_bytes < 1:
        raise InvalidArgument("window and shard_bytes must be positive")
    spark = docs_df.sparkSession
    indexed_df = staged(_index_documents(docs_df, tokenizer_json, end_id, shard_bytes))
    doc_metadata = indexed_df.select(
        "doc_id", "variant", "doc_tokens", "size"
    ).toArrow()
    doc_metadata = doc_metadata.sort_by(
        [("doc_id", "ascending"), ("variant", "ascending")]
    )
    doc_sizes = doc_metadata["size"].to_numpy()
    with passing_tables(spark) as stage, whole_file_partitions(spark):
        index = CorpusIndex(
            indexed_df, doc_metadata["doc_id"].to_numpy(), stage, doc_sizes
        )
        pieces = fill_windows(
            index, doc_metadata["doc_tokens"].to_numpy(), doc_sizes, window, shard_bytes
        )
        placement_dfs = [
            staged(spark.createDataFrame(table, PLACEMENT_SCHEMA))
            for table in iter_placement_tables(doc_metadata, pieces)
        ]
    return adaptive_lookup(
        indexed_df.select("doc_id", "variant", "doc_tokens", "ids"),
        union_all(placement_dfs or [spark.createDataFrame([], PLACEMENT_SCHEMA)]),
        ["variant", "doc_id"],
        "inner",
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "CAST(doc_tokens AS long)",
        "sequence_id",
        "offset",
        "relevance",
        "substring(ids, 4 * start + 1, 4 * length) AS ids",
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id`, with `doc_ids`, `lengths` and the concatenated `ids`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def fill_windows(
    index: CorpusIndex,
    doc_tokens: np.ndarray,
    doc_sizes: np.ndarray,
    window: int,
    chain_bytes: int,
) -> Iterator[Piece]:
    """Yield the pieces of all documents in selection order. New chains start at the first unassigned document."""
    remaining_tokens = doc_tokens.copy()
    chains, chain_ids = [], count()

    def place_document(
        chain: Chain, row: int, score: float | None, stop_at_boundary: bool = False
    ) -> Iterator[Piece]:
        chain.size += int(doc_sizes[row])
        while remainder := int(remaining_tokens[row]):
            sequence, offset = divmod(chain.tokens, window)
            if offset == 0:
                if stop_at_boundary and remainder < window:
                    return
                chain.seed, score = row, None
            length = min(remainder, window - offset)
            yield Piece(
                row,
                int(doc_tokens[row]) - remainder,
                length,
                chain.number << 32 | sequence,
                offset,
                score,
            )
            remaining_tokens[row] -= length
            chain.tokens += length

    def is_complete(chain: Chain, stop_at_boundary: bool) -> bool:
        return (
            chain.size >= chain_bytes or stop_at_boundary and chain.tokens % window == 0
        )

    def extend_chain(
        chain: Chain, rankings: dict[int, Ranking], stop_at_boundary: bool
    ) -> Iterator[Piece]:
        while chain.seed in rankings and not is_complete(chain, stop_at_boundary):
            rows, scores = rankings[chain.seed]
            unassigned = np.flatnonzero(remaining_tokens[rows])
            if not len(unassigned):
                return
            yield from place_document(
                chain,
                int(rows[unassigned[0]]),
                float(scores[unassigned[0]]),
                stop_at_boundary,
            )

    def fits_one_search() -> bool:
        return (
            np.count_nonzero(remaining_tokens) <= PAGE
            and doc_sizes[remaining_tokens > 0].sum() <= SEARCH_BYTES
        )

    def get_target_chain_count(windows_per_chain: int) -> int:
        # Cap each document's contribution: a long document goes to one chain and cannot fill the others.
        num_windows = np.minimum(remaining_tokens, 2 * window).sum() // window
        return (
            1
            if fits_one_search()
            else int(np.clip(num_windows // windows_per_chain, 1, SEARCH_SEEDS))
        )

    while remaining_tokens.any():
        # Every open chain needs tokens to fill its last window, so keep fewer open as documents run out.
        for row in np.flatnonzero(remaining_tokens)[
            : max(get_target_chain_count(8) - len(chains), 0)
        ].tolist():
            chains.append(Chain(next(chain_ids)))
            yield from place_document(chains[-1], row, None)
        if not remaining_tokens.any():
            return
        seeds = [chain.seed for chain in chains]
        active_mask = remaining_tokens > 0
        active_mask[seeds] = True
        index.keep_only(active_mask)
        seeds = seeds[: np.searchsorted(offsets(doc_sizes[seeds]), SEARCH_BYTES)]
        if fits_one_search():
            seeds += np.flatnonzero(remaining_tokens).tolist()
        rankings, target_chain_count = index.neighbours(
            seeds, remaining_tokens > 0, PAGE
        ), get_target_chain_count(5)
        for i in reversed(range(len(chains))):
            yield from extend_chain(chains[i], rankings, i >= target_chain_count)
        del rankings
        chains = [
            chain
            for i, chain in enumerate(chains)
            if not is_complete(chain, i >= target_chain_count)
        ]


def _index_documents(
    docs_df: DataFrame, tokenizer_json: bytes, end_id: int, shard_bytes: int
) -> DataFrame:
    """Compute token IDs and BM25 term weights for each distinct row."""
    spark = docs_df.sparkSession
    bpe = ByteBpe.share(spark, tokenizer_json)
    texts_df = docs_df.selectExpr(
        "CAST(doc_id AS long)", "coalesce(text, '') AS text"
    ).where("doc_id IS NOT NULL")
    statistics = CorpusStatistics.of(texts_df)
    num_shards = max(
        1,
        math.ceil(
            (statistics.text_bytes + BYTES_PER_ROW * statistics.documents) / shard_bytes
        ),
    )
    # Each task writes one file. Give every core the same number of equal-sized files to avoid search stragglers.
    num_cores = min(num_shards, spark.sparkContext.defaultParallelism)
    num_tasks = num_cores * math.ceil(num_shards / (num_cores * SHARDS_PER_TASK))
    num_shards = num_tasks * math.ceil(num_shards / num_tasks)

    # Each task gets its own copy of the encoder and reuses it across its shards.
    encoder = bpe.encoder()

    def index_shard(table: pa.Table) -> pa.Table:
        shard = _sort_and_deduplicate(table)
        doc_ids = shard["doc_id"].to_numpy()
        token_ids, token_counts = encoder.encode(shard["text"])
        token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
        token_counts = token_counts + 1
        # Release memory freed by tokenization, which Arrow would otherwise retain while the index is built.
        pa.default_memory_pool().release_unused()
        index = ShardIndex(shard["text"], statistics)
        return pa.table(
            {
                "doc_id": doc_ids,
                "variant": (
                    np.arange(len(shard)) - np.searchsorted(doc_ids, doc_ids)
                ).astype(np.int32),
                "doc_tokens": token_counts.astype(np.int32),
                "size": (
                    np.diff(from_binary_array(shard["text"])[1]) + BYTES_PER_ROW
                ).astype(np.int32),
                "terms": to_binary_array(index.terms, 4 * offsets(index.lengths)),
                "weights": to_binary_array(index.weights, 4 * offsets(index.lengths)),
                "ids": to_binary_array(
                    token_ids.astype("<u4"), 4 * offsets(token_counts)
                ),
            }
        )

    return (
        texts_df.withColumn("shard", pmod(xxhash64("doc_id"), lit(num_shards)))
        .withColumn("task", pmod("shard", lit(num_tasks)).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "shard")
        .applyInArrow(index_shard, INDEXED_SCHEMA)
    )


def _sort_and_deduplicate(table: pa.Table) -> pa.RecordBatch:
    shard = pa.concat_batches(table.to_batches()).sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
    doc_ids = shard["doc_id"].to_numpy()
    texts = shard["text"]
    is_first_occurrence = np.append(True, doc_ids[1:] != doc_ids[:-1])
    for row in np.flatnonzero(~is_first_occurrence).tolist():
        is_first_occurrence[row] = texts[row] != texts[row - 1]
    return shard if is_first_occurrence.all() else shard.filter(is_first_occurrence)


def iter_placement_tables(
    doc_metadata: pa.Table, pieces: Iterator[Piece]
) -> Iterator[pa.Table]:
    """Yield pieces as Arrow tables of bounded size, buffering in NumPy to use far less memory than Python objects."""
    piece_dtype = np.dtype(
        [
            (name, np.float64 if name == "relevance" else np.int64)
            for name in Piece._fields
        ]
    )
    while len(batch := np.fromiter(islice(pieces, PIECES_PER_WRITE), piece_dtype)):
        yield pa.table(
            {
                "doc_id": doc_metadata["doc_id"].take(batch["row"]),
                "variant": doc_metadata["variant"].take(batch["row"]),
                "start": batch["start"],
                "length": batch["length"],
                "sequence_id": batch["sequence"],
                "offset": batch["offset"],
                "relevance": pa.array(batch["relevance"], from_pandas=True),
            }
        )
