"""Readers for a data directory with one Parquet file or folder per table, named `<table>.parquet`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripledger.model import SOURCE_TRIPS, Table


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source rows with an inferred schema so that missing columns can be detected."""
    return spark.read.parquet(table_path(data_dir, SOURCE_TRIPS))


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table as a stream. All files available at a trigger form one micro-batch."""
    # The file source requires a directory or a glob; a glob also matches a single file.
    return spark.readStream.schema(table.schema).parquet(
        f"{data_dir}/{{{table.name}.parquet}}"
    )


def create_literal_table(
    spark: SparkSession, table: Table, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a small DataFrame from dicts, filling missing columns with null."""
    schema = StructType.fromDDL(table.schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame whose plan lets the optimizer eliminate joins against it."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
