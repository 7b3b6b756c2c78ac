"""Writers: CSV outputs, Parquet tables, time-stamped snapshots, document archives, keyed tables."""

from stratus.sinks.files import (
    csv_overwrite,
    csv_report,
    flat_document_append,
    parquet_overwrite,
    partitioned_overwrite,
    raw_document_append,
    snapshot_csv,
)

__all__ = [
    "csv_overwrite", "csv_report", "flat_document_append", "parquet_overwrite",
    "partitioned_overwrite", "raw_document_append", "snapshot_csv",
]
