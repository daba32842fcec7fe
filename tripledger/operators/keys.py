"""Key-based DataFrame operators that stay parallel under data skew."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

MAX_PUSHDOWN_VALUES = 2_000
MAX_BROADCAST_HASHES = 2_000_000
MAX_BROADCAST_BYTES = 32 << 20
# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 8


def reorder_key_for_sort(key: Iterable[str]) -> list[str]:
    """Reverse a key declared from coarse to fine so that it sorts faster.

    Spark compares a prefix of the first sort column, and compares full rows only on a tie.
    """
    return list(key)[::-1]


def top_per_key(
    rows: DataFrame, key: Iterable[str], order: Iterable[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows per key, ranked by a 1-based `item_number`.

    For counts up to 1000, Spark also applies the limit before the shuffle, so a hot key shuffles
    at most `count` rows per input task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*reorder_key_for_sort(key)).orderBy(*order)
    )
    return rows.withColumn("item_number", row_number).filter(f"item_number <= {count}")


def first_per_key(
    rows: DataFrame, key: Iterable[str], order: Iterable[Column | str]
) -> DataFrame:
    return top_per_key(rows, key, order, 1).drop("item_number")


def last_per_key(
    rows: DataFrame, key: Iterable[str], order: Iterable[str]
) -> DataFrame:
    return first_per_key(rows, key, [desc(name) for name in order])


def anti_join(rows: DataFrame, stored: DataFrame, key: Iterable[str]) -> DataFrame:
    """Return the rows whose key is not in `stored`."""
    return rows.join(stored, reorder_key_for_sort(key), "left_anti").select(
        *rows.columns
    )


def lookup(
    rows: DataFrame, other: DataFrame, key: Iterable[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to the lookup table `other`, which has one or a few rows per key.

    Spark broadcasts `other` if it is small enough, and otherwise splits partitions that are
    skewed by byte size across tasks. It skips that split when the join shares a shuffle with an
    adjacent aggregate or join on the same key, so this join is forced to use its own shuffle.
    """
    key_exprs = {name: f"element_at(array({name}), 1) AS {name}" for name in key}

    def reproject_key(df: DataFrame, columns: Iterable[str]) -> DataFrame:
        return df.selectExpr(*(key_exprs.get(name, f"`{name}`") for name in columns))

    # If a column exists on both sides, keep the one from `rows`.
    added_columns = [
        name
        for name in other.columns
        if name not in rows.columns and how != "left_semi"
    ]
    joined = rows.join(
        reproject_key(other, [*key_exprs, *added_columns]),
        reorder_key_for_sort(key_exprs),
        how,
    )
    return reproject_key(joined, [*rows.columns, *added_columns])


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame of primitive columns is small enough to broadcast.

    The size is estimated as 16 bytes per value plus the length of string and binary values.
    """
    varlen_columns = [
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in varlen_columns),
        lit(16 * len(rows.columns)),
    )
    return (rows.select(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def adaptive_lookup(
    rows: DataFrame, other: DataFrame, key: Iterable[str], how: str = "left"
) -> DataFrame:
    """Run a `lookup`, broadcasting `other` if it fits to avoid shuffling `rows`.

    Otherwise hot keys are salted, unless `rows` is a stream, whose keys cannot be counted up
    front. `other` is read twice, so it should be a stored or cached table.
    """
    if fits_broadcast(other):
        return lookup(rows, broadcast(other), key, how)
    return (
        lookup(rows, other, key, how)
        if rows.isStreaming
        else salted_lookup(rows, other, key, how)
    )


def salted_lookup(
    rows: DataFrame, other: DataFrame, key: Iterable[str], how: str = "left"
) -> DataFrame:
    """Run a shuffled `lookup` ("left", "inner" or "left_semi"), salting hot keys to reduce skew.

    A first pass over `rows` finds the N most frequent keys, where N is the number of shuffle
    partitions; no other key can exceed the average partition size. Each gets salts in proportion
    to its row count, and only its rows in `other` are replicated. Salts are derived from row
    values, so they are deterministic across task retries.
    """
    key = list(key)
    salt_column = "_" * (1 + max(map(len, [*rows.columns, *other.columns])))
    # Cast to the same types, since equal numbers of different widths hash differently.
    num_salts = _salt_count(
        rows,
        xxhash64(*(col(name).try_cast(rows.schema[name].dataType) for name in key)),
    )
    hash_columns = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if name in key or dtype != "binary" and "<" not in dtype
    ]
    salted = rows.withColumn(
        salt_column, pmod(xxhash64(*hash_columns), num_salts).cast("int")
    )
    replicated = other.withColumn(salt_column, explode(sequence(lit(0), num_salts - 1)))
    return lookup(salted, replicated, [salt_column, *key], how).drop(salt_column)


def _salt_count(rows: DataFrame, key_hash: Column) -> Column:
    """Return each key's salt count. Counts are powers of two, so a row needs only a few set lookups."""
    num_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_counts = dict(
        rows.groupBy(key_hash.alias("hash"))
        .count()
        .orderBy(desc("count"), "hash")
        .take(num_tasks)
    )
    rows_per_salt = math.ceil(sum(top_counts.values()) / (num_tasks * SALTS_PER_TASK))
    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in top_counts.items():
        hashes_by_salt_count[1 << (count // rows_per_salt).bit_length()].append(
            hash_value
        )
    return coalesce(
        *(when(key_hash.isin(hashes), n) for n, hashes in hashes_by_salt_count.items()),
        lit(1),
    )


def flag_present(
    rows: DataFrame,
    other: DataFrame,
    key: Iterable[str],
    flag_column: str,
    measure: bool = False,
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether the row's key exists in `other`.

    Keys must be unique in `other`. With `measure`, their size is estimated first and they are
    broadcast if they fit.
    """
    key = list(key)
    flags = other.selectExpr(*key, f"true AS {flag_column}")
    flagged = lookup(
        rows, broadcast(flags) if measure and fits_broadcast(flags) else flags, key
    )
    return flagged.withColumn(flag_column, expr(f"{flag_column} IS NOT NULL"))


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Cheaply filter out most rows of a large table whose `key` is not in the cached `batch`.

    Matching rows are always kept. The batch's values for the first key column, or their range if
    there are too many, are pushed down to the scan to skip row groups and pages. For a small
    batch, 8-byte key hashes are also broadcast to avoid shuffling the table. A larger batch is
    left to a regular shuffle join.
    """
    leading_column = col(key[0])
    row_count, min_value, max_value = batch.select(
        F.count("*"), F.min(leading_column), F.max(leading_column)
    ).first()
    distinct_values = (
        batch.select(leading_column).distinct().take(MAX_PUSHDOWN_VALUES + 1)
    )
    if len(distinct_values) <= MAX_PUSHDOWN_VALUES:
        stored = stored.filter(leading_column.isin([row[0] for row in distinct_values]))
    else:
        stored = stored.filter(leading_column.between(min_value, max_value))
    if row_count <= MAX_BROADCAST_HASHES:
        key_hashes = broadcast(batch.select(xxhash64(*key).alias("_key_hash")))
        stored = stored.join(
            key_hashes, xxhash64(*key) == col("_key_hash"), "left_semi"
        )
    return stored


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_metrics(
    base: DataFrame, key: Iterable[str], *metric_dfs: DataFrame
) -> DataFrame:
    """Left join per-key counts and sums to `base`, filling missing values with 0."""
    key = list(key)
    metric_columns = [
        name
        for metric_df in metric_dfs
        for name in metric_df.columns
        if name not in key
    ]
    for metric_df in metric_dfs:
        base = base.join(metric_df, key, "left")
    return base.withColumns(
        {name: expr(f"coalesce({name}, 0)") for name in metric_columns}
    )
