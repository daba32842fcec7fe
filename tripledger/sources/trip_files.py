"""Read a folder of Parquet trip files, tagging each row with its source file's checksum."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_micros
from pyspark.sql.types import StructField

from tripledger.errors import UnusableSource
from tripledger.execution import materialize, new_work_dir
from tripledger.filesystem import Folder
from tripledger.functions.amounts import floor_div
from tripledger.functions.times import timestamp_to_utc_ntz
from tripledger.model import SOURCE_TRIPS, SOURCE_VALUE_COLUMNS
from tripledger.operators import normalize
from tripledger.operators.keys import (
    anti_join,
    first_per_key,
    adaptive_lookup,
    union_all,
)
from tripledger.sources import checksums
from tripledger.sources.tables import empty_table
from tripledger.sources.task_files import TaskFiles

FILE_PATTERN = "*.parquet"
FILE_CHANGED_MESSAGE = "a source file changed after its checksum was taken: "

# Spark equivalents of primitive Arrow types. `_to_spark_type` also handles decimals and timestamps.
SPARK_TYPES = {
    pa.null(): "void",
    pa.bool_(): "boolean",
    pa.int8(): "tinyint",
    pa.int16(): "smallint",
    pa.int32(): "int",
    pa.int64(): "bigint",
    pa.uint8(): "smallint",
    pa.uint16(): "int",
    pa.uint32(): "bigint",
    pa.uint64(): "decimal(20,0)",
    pa.float32(): "float",
    pa.float64(): "double",
    pa.date32(): "date",
    pa.string(): "string",
    pa.large_string(): "string",
    pa.string_view(): "string",
    pa.binary(): "binary",
}

_MANIFEST_COLUMNS = f"{checksums.CHECKSUM_COLUMNS}, row_count bigint, column_types string, missing_columns string"


@dataclass(frozen=True)
class TripFiles:
    """A snapshot of trip files at ingestion time.

    Each file is copied to the shared folder while it is hashed. Rows are only read from that copy,
    so they always come from the exact bytes the checksum covers.

    `manifest` has one row per file: name, checksum, size, row count, and either the `column_types`
    of the required columns or the `missing_columns` that caused its rejection. A column with an
    unsupported type counts as missing, and an invalid Parquet file has all columns missing.
    """

    copies: str
    manifest: DataFrame

    @classmethod
    def scan(cls, spark: SparkSession, folder: str) -> TripFiles:
        """Ingest every Parquet file in a folder."""
        return cls.take(checksums.list_files(spark, folder, FILE_PATTERN))

    @classmethod
    def take(cls, listing: DataFrame) -> TripFiles:
        """Copy, hash and validate the listed files in parallel."""
        spark = listing.sparkSession
        copies_dir = Folder(spark, new_work_dir(spark, "source-copies"))
        ingest_file = partial(_ingest_file, TaskFiles.of(spark), copies_dir.uri)
        return cls(
            copies_dir.root,
            materialize(
                checksums.for_each_file(listing, ingest_file, _MANIFEST_COLUMNS)
            ),
        )

    def supported(self) -> DataFrame:
        return self.manifest.filter("missing_columns IS NULL")

    def rows(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the supported files, adding `file_name`, `source_sha256` and `source_row_number`.

        Files with the same schema are scanned together. `transform` is applied to each scan,
        with its original column types, before the union.
        """
        spark = self.manifest.sparkSession
        files = self.supported().selectExpr(
            "file_sha256 AS source_sha256", "file_name", "file_size_bytes"
        )

        def read_schema_group(schema: str) -> DataFrame:
            df = spark.read.schema(schema).parquet(
                f"{self.copies}/{_schema_fingerprint(schema)}"
            )
            lineage_exprs = (
                "left(_metadata.file_name, 64) AS source_sha256",
                "_metadata.row_index AS source_row_number",
            )
            return df.select(
                *map(_restore_logical_type, df.schema), *map(expr, lineage_exprs)
            )

        schema_rows = (
            self.supported().select("column_types").distinct().toLocalIterator()
        )
        scans = [read_schema_group(row.column_types) for row in schema_rows] or [
            empty_table(spark, SOURCE_TRIPS)
        ]
        return union_all(
            transform(adaptive_lookup(df, files, ["source_sha256"], "inner"))
            for df in scans
        )

    def distinct(self) -> TripFiles:
        """Deduplicate the supported files by checksum, keeping the first by file name."""
        return replace(
            self,
            manifest=first_per_key(self.supported(), ["file_sha256"], ["file_name"]),
        )

    def only(self, selected_sources: DataFrame) -> TripFiles:
        """Filter to files whose checksum matches a `source_sha256` in `selected_sources`."""
        selected_checksums = selected_sources.selectExpr("source_sha256 AS file_sha256")
        return replace(
            self,
            manifest=self.manifest.join(selected_checksums, "file_sha256", "left_semi"),
        )

    def for_catalog(self) -> DataFrame:
        """Return the deduplicated manifest with the dataset catalog's column names."""
        return self.distinct().manifest.selectExpr(
            "file_sha256 AS source_sha256",
            "file_name AS filename",
            "file_size_bytes AS source_size_bytes",
            "row_count",
        )

    def events(self, zones: DataFrame) -> DataFrame:
        """Return normalized rows from the deduplicated files."""
        return self.distinct().rows(lambda df: normalize.normalize(df, zones))

    def verify_unchanged(self) -> None:
        """Rehash the source files and raise if any was modified or deleted since ingestion."""
        current_checksums = checksums.with_checksums(self.supported())
        if changed_file := anti_join(
            self.supported(), current_checksums, ["file_path", "file_sha256"]
        ).first():
            raise UnusableSource(FILE_CHANGED_MESSAGE + changed_file.file_path)


def _schema_fingerprint(column_types: str) -> str:
    return hashlib.sha256(column_types.encode()).hexdigest()


def _ingest_file(storage: TaskFiles, copies_uri: str, uri: str) -> tuple:
    """Copy, hash and validate one file, returning its manifest values.

    Copies of supported files are named by checksum, so ingesting them is idempotent.
    """
    filesystem, copies_dir = storage.locate(copies_uri)
    temp_path = f"{copies_dir}/_{uuid.uuid4().hex}"
    filesystem.create_dir(copies_dir)
    with filesystem.open_output_stream(temp_path) as temp_file:
        size, checksum = checksums.stream_file(storage, uri, temp_file)
    with filesystem.open_input_file(temp_path) as temp_file:
        row_count, types = _inspect_parquet_file(temp_file)
    if missing := normalize.missing_columns(types):
        return size, checksum, row_count, None, ", ".join(missing)

    column_types = ", ".join(f"{name} {types[name]}" for name in SOURCE_VALUE_COLUMNS)
    schema_dir = f"{copies_dir}/{_schema_fingerprint(column_types)}"
    filesystem.create_dir(schema_dir)
    filesystem.move(temp_path, f"{schema_dir}/{checksum}.parquet")
    return size, checksum, row_count, column_types, None


def _inspect_parquet_file(file: pa.NativeFile) -> tuple[int, dict[str, str]]:
    """Return the file's row count and the Spark type of each fully readable required column."""
    try:
        parquet = pq.ParquetFile(file)
        required = [
            field
            for field in parquet.schema_arrow
            if field.name.lower() in SOURCE_VALUE_COLUMNS
        ]
        row_count = sum(
            map(
                len,
                parquet.iter_batches(
                    columns=[field.name for field in required], use_threads=False
                ),
            )
        )
    except (pa.ArrowException, OSError) as error:
        # Arrow also raises OSError for corrupt pages, but unlike storage errors these have no errno.
        if getattr(error, "errno", None) or isinstance(error, MemoryError):
            raise
        return 0, {}
    # Legacy INT96 timestamps represent instants, although Arrow reports them without a time zone.
    int96_columns = {
        column.path for column in parquet.schema if column.physical_type == "INT96"
    }
    names = [field.name.lower() for field in required]
    types = (
        "timestamp" if field.name in int96_columns else _to_spark_type(field.type)
        for field in required
    )
    return row_count, {
        name: data_type
        for name, data_type in zip(names, types)
        if data_type and names.count(name) == 1
    }


def _to_spark_type(arrow_type: pa.DataType) -> str | None:
    """Map an Arrow type to a Spark DDL type, or return None if it is unsupported.

    Spark only reads nanosecond timestamps as integers, so a column comment records their logical type.
    """
    if pa.types.is_dictionary(arrow_type):
        return _to_spark_type(arrow_type.value_type)
    if pa.types.is_decimal(arrow_type) and arrow_type.precision <= 38:
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    if pa.types.is_timestamp(arrow_type):
        logical_type = "timestamp" if arrow_type.tz else "timestamp_ntz"
        return (
            f"bigint COMMENT '{logical_type}'"
            if arrow_type.unit == "ns"
            else logical_type
        )
    return SPARK_TYPES.get(arrow_type)


def _restore_logical_type(field: StructField) -> Column:
    """Convert a column to the logical type that `_to_spark_type` recorded in its comment, if any."""
    logical_type = field.metadata.get("comment")
    if logical_type is None:
        return col(field.name)
    instant = timestamp_micros(floor_div(col(field.name), 1000))
    return (
        instant if logical_type == "timestamp" else timestamp_to_utc_ntz(instant)
    ).alias(field.name)
