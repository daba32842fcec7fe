"""Spark execution helpers: shared work directories, checkpointing, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripledger.errors import InvalidArgument

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# Most output is hex digests. zstd halves their size, while Spark's default codec does not compress them.
COMPRESSION = "zstd"
# Concurrent writers let a task skip the sort when it writes to only a few partition directories.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    It must be configured, except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise InvalidArgument(
                f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        shared_dir = tempfile.mkdtemp(prefix="tripledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tripledger/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to Parquet, partitioned by `partition_cols`, and read them back.

    Unlike `checkpoint`, this gives the planner accurate size statistics, so it can broadcast
    a small result without first shuffling the large side of a join.
    """
    path = new_work_dir(rows.sparkSession, "table")
    write_unsorted(rows, path, partition_cols)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_unsorted(
    rows: DataFrame, path: str, partition_cols: Sequence[str] = (), **options: int
) -> None:
    """Write `rows` to Parquet in input order, partitioned by `partition_cols`.

    Partitioned writes use an isolated session, as changing the shared config would fail writes in other threads.
    """
    if not partition_cols:
        return rows.write.options(**options).parquet(path, compression=COMPRESSION)
    spark = rows.sparkSession
    view = f"unsorted_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **UNSORTED_WRITE_CONF}.items():
        if write_session.conf.isModifiable(name) or not name.startswith("spark."):
            write_session.conf.set(name, value)
    rows.createGlobalTempView(view)
    try:
        view_df = write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
        view_df.write.options(**options).partitionBy(*partition_cols).parquet(
            path, compression=COMPRESSION
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


@contextmanager
def planned_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. Other threads see the overrides, so they must not affect results."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a plain scan to the default parallelism if it would use fewer than half the cores.

    Call before expensive work: a six-partition topic would otherwise use only six cores of the cluster.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
