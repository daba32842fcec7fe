"""Exact BM25 search over a corpus: broadcast queries to every partition and merge the top-k results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from tripledger.llm.arrays import Batches, from_binary_array, concat_ranges
from tripledger.llm.bm25 import QueryIndex
from tripledger.llm.staging import Stage, eager_shuffle_cleanup, staged

# Number of per-task rankings combined in one merge, and number of documents scored in one matrix.
FAN_IN = 16
SCORE_BATCH_ROWS = 256

# A table with more than `SMALL_TABLE_ROWS` rows is rewritten once it can shrink by this factor.
SHRINK_FACTOR, SMALL_TABLE_ROWS = 3, 4096

# Each task returns its expected share of the top-k hits plus this many standard deviations.
DEPTH_MARGIN = 5

# Each row holds one `source` task's hits for this many seeds, starting at offset `first`. Any hit
# omitted for a seed ranks below that seed's cutoff in `floors`.
RANKINGS = "first long, source long, hits binary, floors binary"
SEEDS_PER_ROW = 64

# A hit packs the score (high bits) and the inverted document index (low bits), so better hits compare greater.
NUMBER_MASK, NO_HIT = 0xFFFFFFFF, -1

Ranking = tuple[np.ndarray, np.ndarray]


class CorpusIndex:
    """Search index over a materialized table of `doc_id`, `variant`, `terms` and `weights`.

    `variant` numbers the texts that share an id, starting at 0. Documents are indexed in
    (`doc_id`, `variant`) order, and `doc_ids` maps each index to its id. `stage` materializes the
    table again after pruning. The decision to prune uses the document `sizes`, if given, because
    a few long documents can dominate the scan cost.
    """

    def __init__(
        self,
        table: DataFrame,
        doc_ids: np.ndarray,
        stage: Stage = staged,
        sizes: np.ndarray | None = None,
    ):
        self._context = table.sparkSession.sparkContext
        self._stage = stage
        self._doc_ids, self._shared_ids = doc_ids, self._context.broadcast(doc_ids)
        self._sizes = np.ones(len(doc_ids), np.int8) if sizes is None else sizes
        self._size = self._sizes.sum()
        self._search_in(table.select("doc_id", "variant", "terms", "weights"))

    def _search_in(self, table: DataFrame) -> None:
        self._table, self._dealt = table, table.coalesce(
            self._context.defaultParallelism
        )
        partition_sizes = [
            n_rows
            for _, n_rows in self._dealt.groupBy(spark_partition_id()).count().collect()
        ]
        self._rows, self._largest_share = sum(partition_sizes), (
            max(partition_sizes) / sum(partition_sizes) if partition_sizes else 1
        )

    def keep_only(self, keep_mask: np.ndarray) -> None:
        """Allow documents outside `keep_mask` to be pruned. They must not be used as seeds or candidates again."""
        retained_size = self._sizes[keep_mask].sum()
        if (
            self._rows <= SMALL_TABLE_ROWS
            or self._size <= SHRINK_FACTOR * retained_size
        ):
            return
        mask_bc = self._context.broadcast(keep_mask)
        doc_ids_bc = self._shared_ids

        def filter_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            return (
                batch.filter(mask_bc.value[_get_doc_indices(batch, doc_ids_bc.value)])
                for batch in batches
            )

        self._search_in(
            self._stage(self._dealt.mapInArrow(filter_batches, self._table.schema))
        )
        self._size = retained_size
        mask_bc.destroy()

    def neighbours(
        self, seeds: list[int], candidate_mask: np.ndarray, count: int
    ) -> dict[int, Ranking]:
        """Return the indices and scores of each seed's top `count` documents within `candidate_mask`.

        Partial rankings are merged on the executors, so the driver receives one per seed regardless of task count.
        Each task returns only slightly more than its expected share of hits. Seeds that may have missed a top hit
        are retried at full depth, so rankings are exact however the documents are partitioned.
        """
        count = min(count, int(np.count_nonzero(candidate_mask)))
        if not count:
            return dict.fromkeys(
                seeds, (np.empty(0, np.uint32), np.empty(0, np.float32))
            )
        expected_hits = count * self._largest_share
        depth = min(
            count,
            math.ceil(expected_hits + DEPTH_MARGIN * (math.sqrt(expected_hits) + 1)),
        )
        rankings = self._proven(seeds, candidate_mask, count, depth)
        if retry_seeds := [seed for seed in seeds if seed not in rankings]:
            rankings |= self._proven(retry_seeds, candidate_mask, count, count)
        return rankings

    def _proven(
        self, seeds: list[int], candidate_mask: np.ndarray, count: int, depth: int
    ) -> dict[int, Ranking]:
        """Merge the top `depth` hits from each task and return only the rankings guaranteed to be exact."""
        seeds, terms, lengths = self._terms_of(seeds)
        request_bc = self._context.broadcast((terms, lengths, candidate_mask))
        doc_ids_bc = self._shared_ids
        n_seeds = len(seeds)

        def score_batches(
            batches: Batches, min_scores: np.ndarray
        ) -> Iterator[tuple[np.ndarray, ...]]:
            *query_arrays, is_candidate = request_bc.value
            query_index = QueryIndex(*query_arrays)
            for batch in batches:
                doc_indices = _get_doc_indices(batch, doc_ids_bc.value)
                candidate_rows = np.flatnonzero(is_candidate[doc_indices])
                for group in query_index.alike(
                    *_decode_binary_arrays(
                        batch["terms"].take(candidate_rows), np.int32
                    ),
                    SCORE_BATCH_ROWS,
                ):
                    group_rows = candidate_rows[group]
                    doc_terms, term_counts = _decode_binary_arrays(
                        batch["terms"].take(group_rows), np.int32
                    )
                    weights, _ = _decode_binary_arrays(
                        batch["weights"].take(group_rows), np.float32
                    )
                    yield doc_indices[group_rows], *query_index.scores_reaching(
                        doc_terms, weights, term_counts, min_scores
                    )

        def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            min_scores = np.zeros(n_seeds, np.float32)
            top_hits = select_top_hits(
                score_batches(batches, min_scores), n_seeds, depth, min_scores
            )
            source = TaskContext.get().partitionId()
            for first in range(0, n_seeds, SEEDS_PER_ROW):
                page = top_hits[first : first + SEEDS_PER_ROW]
                yield _row(first, source, page, page.min(axis=1))

        def merge_rankings(rows: pa.Table) -> pa.Table:
            first = rows["first"][0].as_py()
            source = rows["source"][0].as_py()
            page_size = min(SEEDS_PER_ROW, n_seeds - first)
            top_hits = np.sort(
                _top_k_per_row(
                    (_matrix(hits, page_size) for hits in rows["hits"]),
                    page_size,
                    count,
                )
            )[:, ::-1]
            floors = _top_k_per_row(
                (_matrix(floors, page_size) for floors in rows["floors"]), page_size, 1
            )
            return pa.table(_row(first, source, top_hits, floors))

        with eager_shuffle_cleanup(self._table.sparkSession):
            n_sources = self._context.defaultParallelism
            rankings_df = self._dealt.mapInArrow(search_partition, RANKINGS)
            while True:
                n_sources = math.ceil(n_sources / FAN_IN)
                grouped = rankings_df.withColumn(
                    "source", col("source") % n_sources
                ).groupBy("first", "source")
                rankings_df = grouped.applyInArrow(merge_rankings, RANKINGS)
                if n_sources == 1:
                    break
            merged = rankings_df.toArrow()
        request_bc.destroy()
        rankings = {}
        for first, page, floors in zip(
            merged["first"].to_pylist(), merged["hits"], merged["floors"]
        ):
            page_seeds = seeds[first : first + SEEDS_PER_ROW]
            for seed, hits, (floor,) in zip(
                page_seeds,
                _matrix(page, len(page_seeds)),
                _matrix(floors, len(page_seeds)),
            ):
                if len(hits) == count and hits[-1] >= floor:
                    hit_fields = hits.view(np.uint32)
                    rankings[seed] = (
                        ~hit_fields[::2],
                        hit_fields[1::2].view(np.float32).copy(),
                    )
        return rankings

    def _terms_of(self, seeds: list[int]) -> tuple[list[int], np.ndarray, np.ndarray]:
        id_list_sql = ", ".join(map(str, self._doc_ids[seeds].tolist()))
        rows = (
            self._table.filter(expr(f"doc_id IN ({id_list_sql})"))
            .drop("weights")
            .toArrow()
        )
        rows = rows.filter(np.isin(_get_doc_indices(rows, self._doc_ids), seeds))
        return _get_doc_indices(rows, self._doc_ids).tolist(), *_decode_binary_arrays(
            rows["terms"].combine_chunks(), np.int32
        )


def _get_doc_indices(
    rows: pa.RecordBatch | pa.Table, doc_ids: np.ndarray
) -> np.ndarray:
    return (
        np.searchsorted(doc_ids, rows["doc_id"].to_numpy()) + rows["variant"].to_numpy()
    )


def _decode_binary_arrays(
    binary_array: pa.Array, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = from_binary_array(binary_array)
    return data.view(kind), np.diff(byte_offsets) // 4


def _row(
    first: int, source: int, hits: np.ndarray, floors: np.ndarray
) -> pa.RecordBatch:
    values = {
        "first": first,
        "source": source,
        "hits": hits.tobytes(),
        "floors": floors.tobytes(),
    }
    return pa.RecordBatch.from_pylist([values])


def _matrix(hits: pa.BinaryScalar, n_rows: int) -> np.ndarray:
    return np.frombuffer(hits.as_py(), "<i8").reshape(n_rows, -1)


def select_top_hits(
    scored_batches: Iterable[tuple[np.ndarray, ...]],
    n_seeds: int,
    count: int,
    min_scores: np.ndarray | None = None,
) -> np.ndarray:
    """Return each seed's top `count` hits, unsorted and padded with `NO_HIT`.

    Each batch holds up to `SCORE_BATCH_ROWS` document indices, a row of scores per document, and the seed
    index of each column (optional if all seeds are present). Scores below the lowest of a seed's current
    top hits are skipped. These thresholds are updated in place in `min_scores` so the batch producer can
    read them; they must start as 32-bit zeros.
    """
    hits = np.full((n_seeds, 2 * count + SCORE_BATCH_ROWS), NO_HIT)
    hit_counts = np.zeros(n_seeds, np.int64)
    all_seeds = np.arange(n_seeds)
    min_scores = np.zeros(n_seeds, np.float32) if min_scores is None else min_scores

    def trim_to_top_k(seeds: np.ndarray) -> np.ndarray:
        top_hits = np.partition(hits[seeds, : max(hit_counts.max(), count)], -count)[
            :, -count:
        ]
        hits[seeds, :count], hits[seeds, count:], hit_counts[seeds] = (
            top_hits,
            NO_HIT,
            count,
        )
        min_scores.view(np.int32)[seeds] = top_hits[:, 0] >> 32
        return top_hits

    def add_hits(
        doc_indices: np.ndarray, scores: np.ndarray, seeds: np.ndarray = all_seeds
    ) -> None:
        columns, rows = np.divmod(
            np.flatnonzero((scores >= min_scores[seeds]).T), len(doc_indices)
        )
        new_hit_counts = np.bincount(columns, minlength=len(seeds))
        score_bits = scores[rows, columns].view(np.int32).astype(np.int64)
        hits[seeds[columns], concat_ranges(hit_counts[seeds], new_hit_counts)] = (
            score_bits << 32 | NUMBER_MASK - doc_indices[rows]
        )
        hit_counts[seeds] += new_hit_counts

    for batch in scored_batches:
        add_hits(*batch)
        trim_to_top_k(np.flatnonzero(hit_counts >= 2 * count))
    return trim_to_top_k(all_seeds)


def _top_k_per_row(
    matrices: Iterable[np.ndarray], n_rows: int, count: int
) -> np.ndarray:
    """Return the `count` largest values in each row across all matrices, unsorted."""
    top_k = np.empty((n_rows, 0), np.int64)
    for matrix in matrices:
        top_k = np.hstack([top_k, matrix])
        if top_k.shape[1] > count:
            top_k.partition(-count)
            top_k = top_k[:, -count:]
    return top_k
