"""Parquet tables with atomic multi-table commits.

A trip, its outcome and its hourly total must become visible atomically, but Spark has no
multi-table transactions. Each write therefore goes to a new folder, and a small commit file,
written last, lists each table's folders. Output from a job that fails before then is invisible to
readers. Nothing is overwritten or deleted, so earlier versions remain readable.

Each write clusters rows by dataset or run (the table's owner column), so scans that filter on it
can use Parquet statistics to skip nearly all other rows.

A store supports one writer at a time; a commit based on a stale snapshot is rejected.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import desc, rank

from tripledger.errors import Conflict, NotFound
from tripledger.execution import (
    COMPRESSION,
    run_concurrently,
    materialize,
    new_work_dir,
    write_unsorted,
)
from tripledger.filesystem import Folder
from tripledger.model import Table
from tripledger.operators.keys import last_per_key, prefilter_by_batch_keys
from tripledger.sources.tables import empty_table, read_table, table_path

# Up to this size, a full table scan is cheaper than prefiltering by key.
SMALL_TABLE_BYTES = 64 * 1024**2
# Above this folder count, a commit compacts the table's small folders so streams do not slow down.
MAX_FOLDERS = 24
# Maximum rows per Parquet page, the smallest unit a scan can skip.
PAGE_ROWS = 2048


@dataclass(frozen=True)
class Snapshot:
    """All tables in a store as of one commit.

    `folders` maps each table name to its folders and their sizes in bytes. `marks` holds progress
    markers that writers commit with their data, such as the last increment applied. `tables`
    holds the table definitions, so a store can be copied without knowing which job wrote it.
    """

    store: Store
    version: int = 0
    folders: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)
    tables: Mapping[str, Table] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def read(self, table: Table, since: Snapshot | None = None) -> DataFrame:
        """Read the table, optionally limited to rows written after the `since` snapshot."""
        previous_folders = since.folders.get(table.name, {}) if since else {}
        folders = [
            name
            for name in self.folders.get(table.name, {})
            if name not in previous_folders
        ]
        df = self._scan(table, folders)
        if since:
            df = df.filter(f"_version > {since.version}")
        return _get_latest_rows(table, df, folders)

    def read_for(
        self, table: Table, batch: DataFrame, key: Sequence[str] = ()
    ) -> DataFrame:
        """Return a superset of the rows matching `batch` on `key`, which defaults to the table key."""
        folders = self.folders.get(table.name, {})
        key = key or table.key
        df = self._scan(table, folders)
        if sum(folders.values()) > SMALL_TABLE_BYTES:
            df = prefilter_by_batch_keys(
                df, materialize(batch.select(*key).distinct()), key
            )
        return _get_latest_rows(table, df, folders)

    def read_with_repeats(self, table: Table) -> DataFrame:
        """Like `read`, but preserve duplicates within each key's latest version. Used for audits."""
        df = self._scan(table, self.folders.get(table.name, {}))
        if table.revisable:
            version_rank = rank().over(
                Window.partitionBy(*table.key).orderBy(desc("_version"))
            )
            df = df.withColumn("_age", version_rank).filter("_age = 1")
        return df.select(*table.columns)

    def stage(
        self,
        table: Table,
        df: DataFrame,
        partition_expr: Column,
        partition_values: Sequence[str],
        gathered: bool = False,
        in_order: bool = False,
    ) -> StagedWrite:
        """Write `df` once, partitioned by `partition_expr`, for tables in the next commit to share.

        Set `gathered` to skip the shuffle when rows are already partitioned by the owner column.
        Set `in_order` to also skip the sort when each dataset's or run's rows are contiguous.
        """
        name = self._new_folder(table)
        folder = self.store.folder
        output_df = df.withColumn("part", partition_expr).selectExpr(
            *self._stored_columns(table), "part"
        )
        if in_order:
            write_unsorted(
                output_df, folder.path(name), ["part"], **_data_skipping_options(table)
            )
        else:
            _build_writer(table, output_df, "part", gathered=gathered).parquet(
                folder.path(name)
            )
        folders = {value: f"{name}/part={value}" for value in partition_values}
        return StagedWrite(
            self,
            {value: path for value, path in folders.items() if folder.exists(path)},
        )

    def commit(
        self,
        changes: Changes,
        replace: Collection[Table] = (),
        marks: Mapping[str, int] | None = None,
        check: Callable[[], None] | None = None,
        gathered: bool = False,
    ) -> Snapshot:
        """Atomically append rows to multiple tables. Tables in `replace` are overwritten instead.

        `check` runs after the rows are written but before they become visible to readers. Set
        `gathered` to skip the shuffle when rows are already partitioned by the owner column.
        """

        def write_table_changes(table: Table) -> tuple[str, dict[str, int]]:
            folder_sizes = (
                {} if table in replace else dict(self.folders.get(table.name, {}))
            )
            change = changes[table]
            if isinstance(change, StagedWrite):
                folder_sizes |= self._sizes(change.folders.values())
            else:
                folder_sizes |= self._write(
                    table, change.selectExpr(*self._stored_columns(table)), gathered
                )
            if len(folder_sizes) > MAX_FOLDERS:
                folder_sizes |= self._write(
                    table, self._merged(table, _pop_compaction_candidates(folder_sizes))
                )
            return table.name, folder_sizes

        folders = {
            **self.folders,
            **dict(run_concurrently(self.store.spark, write_table_changes, changes)),
        }
        if check:
            check()
        marks = {**self.marks, **(marks or {})}
        tables = {**self.tables, **{table.name: table for table in changes}}
        return self.store.publish(
            Snapshot(self.store, self.version + 1, folders, marks, tables)
        )

    def _stored_columns(self, table: Table) -> list[str]:
        cast_exprs = [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        ]
        return [*cast_exprs, f"{self.version + 1}L AS _version"]

    def _new_folder(self, table: Table) -> str:
        return f"{table.name}/{self.version + 1:010d}-{uuid.uuid4().hex}"

    def _write(
        self, table: Table, df: DataFrame, gathered: bool = False
    ) -> dict[str, int]:
        name = self._new_folder(table)
        _build_writer(table, df, gathered=gathered).parquet(
            self.store.folder.path(name)
        )
        return self._sizes([name])

    def _sizes(self, folders: Collection[str]) -> dict[str, int]:
        return {name: self.store.folder.size_bytes(name) for name in folders}

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            return empty_table(self.store.spark, table).selectExpr(
                "*", "0L AS _version"
            )
        # Managed folders are relative to the store root; external ones (see `Store.adopt`) are URIs.
        paths = [
            name if ":" in name else self.store.folder.path(name) for name in folders
        ]
        return self.store.spark.read.schema(f"{table.schema}, _version bigint").parquet(
            *paths
        )

    def _merged(self, table: Table, folders: Collection[str]) -> DataFrame:
        df = self._scan(table, folders)
        if table.revisable:
            df = last_per_key(df, table.key, ["_version"])
        return (
            df
            if table.owner
            else df.repartitionByRange(*table.key).sortWithinPartitions(*table.key)
        )


@dataclass(frozen=True)
class StagedWrite:
    """Written but uncommitted rows. `folders` maps each partition value to its folder."""

    base: Snapshot
    folders: Mapping[str, str]

    def only(self, partition: str) -> StagedWrite:
        return StagedWrite(
            self.base,
            {name: path for name, path in self.folders.items() if name == partition},
        )

    def read(self, table: Table) -> DataFrame:
        return self.base._scan(table, self.folders.values()).drop("_version")


Changes = Mapping[Table, DataFrame | StagedWrite]


def serialize_table_definitions(tables: Collection[Table]) -> list[dict]:
    """Convert table definitions to JSON-serializable dicts."""
    return [asdict(table) for table in tables]


def described(definitions: list[dict]) -> dict[str, Table]:
    return {
        table["name"]: Table(**{**table, "key": tuple(table["key"])})
        for table in definitions
    }


def _build_writer(
    table: Table, df: DataFrame, *partition_cols: str, gathered: bool = False
) -> DataFrameWriter:
    """Build a writer that clusters rows by the table's owner column, if it has one.

    The rebalance hint co-locates each owner's rows while letting skewed owners span multiple files.
    """
    if not table.owner:
        return df.write.partitionBy(*partition_cols).option("compression", COMPRESSION)
    sorted_df = (
        df if gathered else df.hint("rebalance", table.owner)
    ).sortWithinPartitions(*partition_cols, table.owner)
    return sorted_df.write.partitionBy(*partition_cols).options(
        compression=COMPRESSION, **_data_skipping_options(table)
    )


def _data_skipping_options(table: Table) -> dict[str, int]:
    """Return Parquet write options that enable data skipping on the owner column."""
    options = {"parquet.page.row.count.limit": PAGE_ROWS}
    if table.key[0] != table.owner:
        # Add a Bloom filter because the table is also queried by a key unrelated to its sort order.
        options[f"parquet.bloom.filter.enabled#{table.key[0]}"] = True
        options["parquet.bloom.filter.adaptive.enabled"] = True
    return options


def _pop_compaction_candidates(sizes: dict[str, int]) -> list[str]:
    """Pop the newest folders from `sizes` for compaction.

    Once below `MAX_FOLDERS`, stop at a folder larger than all popped folders combined, so large
    folders are rarely rewritten.
    """
    candidates: dict[str, int] = {}
    while (
        len(sizes) >= MAX_FOLDERS
        or sizes
        and next(reversed(sizes.values())) <= sum(candidates.values())
    ):
        candidates.update([sizes.popitem()])
    return list(candidates)


def _get_latest_rows(
    table: Table, df: DataFrame, folders: Collection[str]
) -> DataFrame:
    if table.revisable and len(folders) > 1:
        df = last_per_key(df, table.key, ["_version"])
    return df.drop("_version")


class Store:
    """The tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def latest(self) -> Snapshot:
        return self.at(
            self.folder.count_numbered(lambda index: _commit_file(index + 1))
        )

    def at(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self)
        if not self.folder.exists(_commit_file(version)):
            raise NotFound(f"{self.folder.root} has no version {version}")
        commit = json.loads(self.folder.read_text(_commit_file(version)))
        return Snapshot(
            self,
            version,
            commit["folders"],
            commit["marks"],
            described(commit.get("tables", [])),
        )

    def adopt(self, data_dir: str, *tables: Table) -> Snapshot:
        """Register the exports in `data_dir` as new tables without copying or modifying the files."""
        snapshot = self.latest()
        folders = dict(snapshot.folders)
        for table in tables:
            if snapshot.has(table):
                raise Conflict(f"{self.folder.root} already has a table {table.name}")
            export = Folder(self.spark, table_path(data_dir, table))
            folders[table.name] = {export.root: export.size_bytes()}
        definitions = {**snapshot.tables, **{table.name: table for table in tables}}
        return self.publish(
            Snapshot(self, snapshot.version + 1, folders, snapshot.marks, definitions)
        )

    def load(self, data_dir: str, *tables: Table) -> Snapshot:
        """Copy missing tables into the store from their exports, in a layout suited to key lookups."""
        snapshot = self.latest()
        return snapshot.commit(
            {
                table: read_table(self.spark, data_dir, table)
                for table in tables
                if not snapshot.has(table)
            }
        )

    def publish(self, snapshot: Snapshot) -> Snapshot:
        """Finalize a commit by writing the commit file that makes the snapshot visible to readers."""
        metadata = {
            "folders": snapshot.folders,
            "marks": snapshot.marks,
            "tables": serialize_table_definitions(snapshot.tables.values()),
        }
        self.folder.publish_text(
            _commit_file(snapshot.version), json.dumps(metadata, indent=1)
        )
        return snapshot


def _commit_file(version: int) -> str:
    return f"_commits/{version:010d}.json"


def open_working_store(
    spark: SparkSession,
    data_dir: str | None = None,
    *tables: Table,
    root: str | None = None,
) -> Store:
    """Open the store at `root`, or create one in the shared folder.

    Missing tables are initialized from their exports in `data_dir`.
    """
    store = Store(spark, root or new_work_dir(spark, "store"))
    snapshot = store.latest()
    if missing_tables := [table for table in tables if not snapshot.has(table)]:
        store.adopt(data_dir, *missing_tables)
    return store
