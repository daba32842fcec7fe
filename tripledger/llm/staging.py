"""Staging of corpus-sized intermediate tables in the cluster's shared directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripledger.execution import planned_with, get_shared_dir, new_work_dir
from tripledger.filesystem import Folder

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
WHOLE_FILE_READ_CONF = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
}

Stage = Callable[[DataFrame], DataFrame]


def staged(rows: DataFrame) -> DataFrame:
    """Materialize `rows` once as a compressed Parquet table that survives executor loss."""
    return _materialize_to_parquet(rows, new_work_dir(rows.sparkSession, "corpus"))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `staged` whose temporary tables are deleted when the context exits."""
    with Folder(spark, get_shared_dir(spark)).scratch() as temp_dir:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{temp_dir}/{uuid.uuid4().hex}"
        )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete a query's shuffle files as soon as it finishes, for queries built and run in this context.

    A multi-step job then only needs shuffle space for its largest step, not for all steps combined.
    """
    return planned_with(spark, {SHUFFLE_CLEANUP_KEY: "true"})


def whole_file_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Read each file as a single partition for queries run in this context.

    By default Spark splits files by byte range, so one partition gets an entire row group while
    the adjacent partitions are empty.
    """
    return planned_with(spark, WHOLE_FILE_READ_CONF)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
