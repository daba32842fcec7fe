"""The CSV lookup of approved zones, pinned by checksum because it determines which rows are rejected."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from tripledger.errors import UnusableSource
from tripledger.execution import materialize
from tripledger.model import ZONES
from tripledger.sources.checksums import file_checksums

# Maps each required CSV header to its column in the zone table.
HEADER_TO_COLUMN = {
    "LocationID": "location_id",
    "Borough": "borough",
    "Zone": "zone_name",
    "service_zone": "service_zone",
}

_CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "encoding": "UTF-8"}
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class ZoneLookup:
    """A validation result. `status` is OK, CHECKSUM_MISMATCH, MISSING_COLUMNS, INVALID_ID or EMPTY."""

    status: str
    _zones: DataFrame | None = None

    def zones(self) -> DataFrame:
        if self._zones is None:
            raise UnusableSource(f"the zone lookup is refused: {self.status}")
        return self._zones


def load_zone_lookup(
    spark: SparkSession, path: str, pinned_sha256: Collection[str]
) -> ZoneLookup:
    """Load and validate the file. It must match a pinned checksum, e.g. of its CRLF or LF variant."""
    checksum_rows = file_checksums(spark, path).select("file_sha256").take(2)
    if len(checksum_rows) != 1 or checksum_rows[0].file_sha256 not in pinned_sha256:
        return ZoneLookup("CHECKSUM_MISMATCH")

    raw_headers = spark.read.csv(path, **_CSV_OPTIONS).columns
    headers = [name.removeprefix(_BYTE_ORDER_MARK).strip('"') for name in raw_headers]
    if not set(HEADER_TO_COLUMN) <= set(headers):
        return ZoneLookup("MISSING_COLUMNS")

    # Read all columns as strings so that malformed IDs are detected rather than dropped by the reader.
    schema = StructType([StructField(name, StringType()) for name in raw_headers])
    raw_df = spark.read.csv(path, schema, **_CSV_OPTIONS).toDF(
        *(HEADER_TO_COLUMN.get(name, "unused") for name in headers)
    )
    typed_df = raw_df.select(*ZONES.columns).withColumn(
        "location_id", col("location_id").try_cast("bigint")
    )
    # Validate and return a materialized copy so that later file changes cannot affect the result.
    zones = materialize(typed_df)
    row_count, valid_id_count = zones.selectExpr(
        "count(*)", "count(DISTINCT if(location_id >= 1, location_id, NULL))"
    ).first()
    if valid_id_count < row_count:
        return ZoneLookup("INVALID_ID")
    return ZoneLookup("OK", zones) if row_count else ZoneLookup("EMPTY")
