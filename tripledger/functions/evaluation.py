"""Optimizer barriers that control where Spark evaluates an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` for `withColumn` so it is evaluated once per row, however often it is referenced.

    Predicate pushdown inlines projected expressions into filters, which can evaluate expensive
    ones many times. Spark cannot inline a generator's output, so `explode` acts as a barrier.
    """
    return explode(array(expr))
