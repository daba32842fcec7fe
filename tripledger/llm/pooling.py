"""Sparse allreduce: sum values by key across all blocks of a corpus and return the sums to each block.

A block is one row holding numpy arrays of bounded size. Keys are shuffled as arrays and responses
are matched by position, which is much cheaper than a join with one row per key. Blocks are
aggregated in groups of bounded size, and the partial sums are aggregated in turn, as in Zhao and
Canny, "Kylix: A Sparse Allreduce for Commodity Clusters" (2014). Each task therefore receives about
one block's worth of keys and a bounded number of values per key, regardless of corpus size or skew.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tripledger.llm.arrays import (
    Batches,
    from_binary_array,
    offsets,
    rehash,
    to_binary_array,
)
from tripledger.llm.staging import Stage, passing_tables, staged

MAX_FAN_OUT = 256
BLOCK_SCHEMA = "block long, data binary"
_RESPONSE_SCHEMA = "block long, shard long, data binary"

Arrays = list[np.ndarray]
KeyValueEmitter = Callable[..., tuple[np.ndarray, np.ndarray]]


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize and compress arrays. Bytes are grouped by significance so small values compress well."""
    byte_planes = [
        np.ascontiguousarray(array).reshape(-1, 1).view(np.uint8).T.copy()
        for array in arrays
    ]
    parts = [
        (array.dtype.str, array.shape, planes)
        for array, planes in zip(arrays, byte_planes)
    ]
    return zstandard.compress(pickle.dumps(parts, pickle.HIGHEST_PROTOCOL), 1)


def unpack(packed: bytes) -> Arrays:
    parts = pickle.loads(zstandard.decompress(packed))
    return [
        np.stack(list(planes), axis=1).view(dtype).reshape(shape)
        for dtype, shape, planes in parts
    ]


def make_block_row(block: int, arrays: Arrays) -> pa.RecordBatch:
    return pa.record_batch({"block": [block], "data": [pack(*arrays)]})


def map_blocks(
    tables: list[DataFrame], func: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Join (`block`, `data`) tables on `block` and call `func` with each block id and its arrays from each table."""
    columns = [f"data{i}" for i in range(len(tables))]
    renamed_dfs = [
        table.toDF("block", column) for table, column in zip(tables, columns)
    ]

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch["block"].to_pylist()):
                yield func(
                    block,
                    *(
                        unpack(batch[column][row_index].as_buffer())
                        for column in columns
                    ),
                )

    if len(renamed_dfs) == 1:
        return renamed_dfs[0].mapInArrow(process_batches, schema)
    # The join already partitions rows by block. Grouping passes them to Python one at a time.
    grouped = reduce(
        lambda left, right: left.join(right, "block"), renamed_dfs
    ).groupBy("block")
    return grouped.applyInArrow(
        lambda group: pa.Table.from_batches(process_batches(group.to_batches())), schema
    )


@dataclass(frozen=True)
class ShardExchange:
    """Round `level` of a butterfly exchange that routes keys through `levels` shuffle rounds.

    Blocks and shards are numbered in base `fan_out`. Each round sends a key from a block to the
    shard whose id differs in one digit, chosen by the key's hash. The shards of one round are the
    blocks of the next, so all values for a key have been summed after the last round.
    """

    fan_out: int
    levels: int
    level: int = 0

    @classmethod
    def of(cls, n_blocks: int) -> ShardExchange:
        """Create an exchange for about `n_blocks` blocks. Block ids must be uniformly distributed hashes."""
        levels = math.ceil(math.log(max(n_blocks, 2), MAX_FAN_OUT))
        return cls(math.ceil(max(n_blocks, 1) ** (1 / levels)), levels)

    def sum(
        self, tables: list[DataFrame], emit: KeyValueEmitter, stage: Stage = staged
    ) -> DataFrame:
        """Sum the emitted values by key. Returns one response per block, to be read with `in_key_order`.

        `emit` takes a block's arrays and returns distinct unsigned 64-bit keys and a matrix of
        counts with one row per key.
        """

        def build_messages(block: int, *arrays: Arrays) -> pa.RecordBatch:
            return self._messages(block, *emit(*arrays))

        by_shard = map_blocks(
            tables, build_messages, "block long, shard long, keys binary, values binary"
        ).groupBy("shard")
        with passing_tables(tables[0].sparkSession) as stage_temp:
            if self.level + 1 == self.levels:
                responses = by_shard.applyInArrow(
                    lambda messages: pa.table(
                        self._answers(*_unpack_messages(messages))
                    ),
                    _RESPONSE_SCHEMA,
                )
            else:
                inboxes = stage_temp(
                    by_shard.applyInArrow(
                        lambda messages: pa.table(
                            make_block_row(*_unpack_messages(messages))
                        ),
                        BLOCK_SCHEMA,
                    )
                )
                totals = self._next.sum(
                    [inboxes], lambda inbox: _merged(inbox)[1:], stage_temp
                )
                responses = map_blocks(
                    [inboxes, totals], self._answers, _RESPONSE_SCHEMA
                )
            return stage(
                responses.groupBy("block").applyInArrow(_merge_responses, BLOCK_SCHEMA)
            )

    def in_key_order(self, response: Arrays, keys: np.ndarray) -> Arrays:
        """Return the global sums and ownership flags for a block, aligned with the `keys` it emitted.

        Each key has one owner, chosen from the blocks that emitted a nonzero value for it.
        """
        positions = np.empty(len(keys), np.int64)
        positions[np.argsort(self._digits(keys), kind="stable")] = np.arange(len(keys))
        return [array.take(positions, 0) for array in response]

    @property
    def _next(self) -> ShardExchange:
        return replace(self, level=self.level + 1)

    def _digits(self, keys: np.ndarray) -> np.ndarray:
        return ((rehash(keys, self.level) >> 32) * self.fan_out >> 32).astype(np.uint16)

    def _messages(
        self, block: int, keys: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        digits = self._digits(keys)
        stride = self.fan_out**self.level
        order = np.argsort(digits, kind="stable")
        bucket_sizes = np.bincount(digits)
        byte_offsets = 8 * offsets(bucket_sizes[bucket_sizes > 0])
        source_shard = block % self.fan_out**self.levels
        return pa.record_batch(
            {
                "block": np.full(len(byte_offsets) - 1, block),
                "shard": source_shard
                + stride
                * (
                    np.flatnonzero(bucket_sizes) - source_shard // stride % self.fan_out
                ),
                "keys": to_binary_array(keys[order], byte_offsets),
                "values": to_binary_array(
                    values.astype(np.int64, copy=False).take(order, 0),
                    values.shape[1] * byte_offsets,
                ),
            }
        )

    def _answers(
        self, shard: int, inbox: Arrays, next_level_response: Arrays | None = None
    ) -> pa.RecordBatch:
        senders, split_indices, _, values = inbox
        key_indices, keys, totals = _merged(inbox)
        nonzero_rows = np.flatnonzero(values.any(axis=1))
        owner_rows = np.full(len(keys), -1)
        np.maximum.at(owner_rows, key_indices[nonzero_rows], nonzero_rows)
        if next_level_response:
            totals, shard_owns_key = self._next.in_key_order(next_level_response, keys)
            owner_rows[~shard_owns_key] = -1
        is_owned = owner_rows[key_indices] == np.arange(len(key_indices))
        responses = map(
            pack,
            np.split(totals.take(key_indices, 0), split_indices),
            np.split(is_owned, split_indices),
        )
        return pa.record_batch(
            {
                "block": senders,
                "shard": np.full(len(senders), shard),
                "data": list(responses),
            }
        )


def _unpack_messages(messages: pa.Table) -> tuple[int, Arrays]:
    """Return a shard's id and inbox: sender ids, message boundaries, and concatenated keys and values."""
    shard = messages["shard"][0].as_py()
    senders = messages["block"].to_numpy()
    # Sort deterministically so retries pick the same owners; seed by shard to balance ownership.
    order = np.argsort(rehash(senders.view(np.uint64), shard))
    key_bytes, byte_offsets = from_binary_array(
        messages["keys"].take(order).combine_chunks()
    )
    value_bytes, _ = from_binary_array(messages["values"].take(order).combine_chunks())
    keys = key_bytes.view(np.uint64)
    return shard, [
        senders[order],
        byte_offsets[1:-1] // 8,
        keys,
        value_bytes.view(np.int64).reshape(len(keys), -1),
    ]


def _merged(inbox: Arrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum values by key. Returns each entry's key index, the distinct keys and their sums."""
    *_, keys, values = inbox
    key_indices, distinct_keys = pd.factorize(keys)
    return (
        key_indices,
        distinct_keys,
        np.stack(
            [np.bincount(key_indices, column) for column in values.T], axis=1
        ).astype(np.int64),
    )


def _merge_responses(answers: pa.Table) -> pa.Table:
    parts = zip(
        *(unpack(response.as_buffer()) for response in answers.sort_by("shard")["data"])
    )
    return pa.table(
        make_block_row(answers["block"][0].as_py(), list(map(np.concatenate, parts)))
    )
