"""Ranks, running aggregates and order statistics for groups too large for one task.

A window function processes each group in a single task. These operators instead split a group
into consecutive blocks, compute partial aggregates per block and accumulate them per group.
Each block is then seeded with a carry: the aggregate of all preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    first,
    lit,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from tripledger.execution import checkpoint, materialize
from tripledger.operators.keys import adaptive_lookup, union_all

INTEGER_BLOCK_BITS = 14


@dataclass(frozen=True)
class WindowAggregate:
    """An associative aggregate of `value`, over the preceding rows or over the whole group."""

    combine: Callable[[str], Column]
    value: Column
    whole_group: bool = False
    if_none: int | None = None


def sum_before(value: Column) -> WindowAggregate:
    return WindowAggregate(F.sum, value, if_none=0)


def max_before(value: Column) -> WindowAggregate:
    """Return the maximum over the preceding rows, or null for a group's first row.

    Acts like `lag` when `value` is a struct whose leading fields are the sort columns.
    """
    return WindowAggregate(F.max, value)


def group_sum(value: Column) -> WindowAggregate:
    return WindowAggregate(F.sum, value, whole_group=True)


def group_max(value: Column) -> WindowAggregate:
    return WindowAggregate(F.max, value, whole_group=True)


def integer_blocks(column: Column | str) -> Column:
    """Bucket a sort column that is unique within its group into blocks of 16,384 consecutive values."""
    return shiftright(column, INTEGER_BLOCK_BITS)


def running(
    df: DataFrame,
    group: Iterable[str],
    order: Iterable[Column | str],
    block: Column | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per window aggregate, partitioned by `group` and sorted by `order`.

    `block` must be non-decreasing in the sort order and should bound the rows per block. If it is
    omitted, blocks are range partitions that Spark balances by sampling, which handles any sort
    order and ties. They are checkpointed because recomputation would sample different boundaries.
    """
    group, order = list(group), list(order)
    df = df.withColumns(
        {name: aggregate.value for name, aggregate in aggregates.items()}
    )
    if block is None:
        range_partitioned = df.repartitionByRange(*group, *order)
        df = checkpoint(range_partitioned.withColumn("_block", spark_partition_id()))
    else:
        df = df.withColumn("_block", block)

    # Prepend one extra row to each block to hold its carry.
    carries = _compute_block_carries(df, group, aggregates).withColumn(
        "_is_carry", lit(True)
    )
    preceding_window = (
        Window.partitionBy("_block", *group)
        .orderBy(desc_nulls_last("_is_carry"), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_window_expr(name: str, aggregate: WindowAggregate) -> Column:
        value = (first if aggregate.whole_group else aggregate.combine)(name).over(
            preceding_window
        )
        return coalesce(value, lit(aggregate.if_none))

    return (
        union_all([df, carries])
        .withColumns(
            {
                name: build_window_expr(name, aggregate)
                for name, aggregate in aggregates.items()
            }
        )
        .filter("_is_carry IS NULL")
        .drop("_block", "_is_carry")
    )


def _compute_block_carries(
    df: DataFrame, group: list[str], aggregates: dict[str, WindowAggregate]
) -> DataFrame:
    block_window = Window.partitionBy(*group).orderBy("_block")

    def build_carry_expr(name: str, aggregate: WindowAggregate) -> Column:
        frame_end = Window.unboundedFollowing if aggregate.whole_group else -1
        return aggregate.combine(name).over(
            block_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return (
        df.groupBy(*group, "_block")
        .agg(
            *(
                aggregate.combine(name).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
        .withColumns(
            {
                name: build_carry_expr(name, aggregate)
                for name, aggregate in aggregates.items()
            }
        )
    )


def with_position(
    df: DataFrame,
    group: Iterable[str],
    order: Iterable[Column | str],
    block: Column | None = None,
) -> DataFrame:
    """Add each row's zero-based `position` in its group, and the `group_size`."""
    one = lit(1)
    return running(
        df, group, order, block, position=sum_before(one), group_size=group_sum(one)
    )


def with_position_no_shuffle(
    df: DataFrame, group: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based `position` in its group, without shuffling the input rows.

    Rows are written partitioned by `group` and `order`, so these should have low cardinality. A
    position is the row's index in its file plus the row count of the preceding files. Ties are
    ordered arbitrarily.
    """
    partition_columns = [*group, *order]
    materialized = materialize(df, partition_columns).selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    )
    file_row_counts = materialized.groupBy(*partition_columns, "_file").agg(
        count("*").alias("_size")
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(*order, "_file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_offsets = checkpoint(
        file_row_counts.select(
            "_file", zeroifnull(F.sum("_size").over(preceding_window)).alias("_start")
        )
    )
    return adaptive_lookup(materialized, file_offsets, ["_file"]).select(
        *df.columns, expr("_start + _index AS position")
    )


def compute_probe_positions(
    items: DataFrame,
    probes: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
) -> tuple[DataFrame, DataFrame]:
    """Add a `position` to items and probes: the number of preceding items in their group.

    A probe is a search key with the group and order columns. Its position is its insertion point
    before any equal item, as in `bisect_left`. This resolves any number of range lookups in one
    sort, whereas a join on the group would pair every probe with every item.
    """
    # Order among equal probes is irrelevant, so salt them with a hash to spread hot keys across blocks.
    salted_probes = probes.selectExpr("*", "0 AS _item", "hash(*) AS _scatter")
    combined = union_all([items.selectExpr("*", "1 AS _item"), salted_probes])
    positioned = running(
        combined,
        group,
        [*order, "_item", "_scatter"],
        position=sum_before(col("_item")),
    )
    return (
        positioned.filter("_item = 1").select(*items.columns, "position"),
        positioned.filter("_item = 0").select(*probes.columns, "position"),
    )


def compute_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value_column: str,
    percentiles: Iterable[int],
    block: Column | None = None,
) -> DataFrame:
    """Compute exact percentiles per group, as columns such as `p95`.

    For n values in ascending order, percentile p is the value at zero-based index
    floor(n * p / 100), with no interpolation.
    """
    frequency = col("count")
    histogram = df.groupBy(*group, value_column).count()
    cumulative_counts = running(
        histogram,
        group,
        [value_column],
        block,
        below=sum_before(frequency),
        total=group_sum(frequency),
    )
    return cumulative_counts.groupBy(*group).agg(
        *(
            expr(f"max(if(below <= total * {p} DIV 100, {value_column}, NULL)) AS p{p}")
            for p in percentiles
        )
    )
