"""Initial ingestion of trip files: inspect them, or load their rows into the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripledger.errors import UnusableSource
from tripledger.model import SOURCE_TRIPS
from tripledger.operators.inspection import build_inspection_report
from tripledger.sources.reports import write_report
from tripledger.sources.tables import table_path
from tripledger.sources.trip_files import TripFiles

# For each source table column type, the file column types that can be safely cast to it.
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_COMPATIBLE_SOURCE_TYPES = {
    "timestamp_ntz": ("timestamp_ntz",),
    "bigint": _INTEGER_TYPES,
    "double": ("float", "double"),
    "string": ("string", "double", "decimal", *_INTEGER_TYPES),
}


def inspect(files: TripFiles, zones: DataFrame) -> DataFrame:
    """Report, per file, how many rows a replay would accept and reject, or which columns are missing."""
    counts = build_inspection_report(files.events(zones))
    manifest = files.manifest.selectExpr(
        "file_name", "file_sha256 AS source_sha256", "missing_columns"
    )
    return manifest.join(counts, "source_sha256", "left").withColumns(
        {
            name: expr(f"if(missing_columns IS NULL, coalesce({name}, 0), NULL)")
            for name in ("total_rows", "accepted_rows", "rejected_rows")
        }
    )


def land_files(files: TripFiles, data_dir: str) -> DataFrame:
    """Write the files' rows to the source table in a new data directory and return them.

    The manifest is written last, and only if no file changed between checksumming and reading.
    """
    source_df = files.rows(_cast_to_table_schema)
    path = table_path(data_dir, SOURCE_TRIPS)
    source_df.write.parquet(path)
    files.verify_unchanged()
    write_report(files.manifest, f"{data_dir}/manifest")
    return source_df.sparkSession.read.schema(source_df.schema).parquet(path)


def _cast_to_table_schema(rows: DataFrame) -> DataFrame:
    source_types = dict(rows.dtypes)
    for name, dtype in SOURCE_TRIPS.columns.items():
        if source_types[name].partition("(")[0] not in _COMPATIBLE_SOURCE_TYPES[dtype]:
            raise UnusableSource(
                f"{name} is {source_types[name]}, not {dtype}; replay these files directly"
            )
    cast_exprs = (
        f"CAST({name} AS {dtype}) AS {name}"
        for name, dtype in SOURCE_TRIPS.columns.items()
    )
    return rows.selectExpr(*cast_exprs, "file_name", "file_size_bytes")
