"""Readers: Parquet tables, CSV landing folders, order-line records and the HTTP fetch."""

from stratus.sources.files import csv_scan, order_lines_scan, read_csv, read_table

__all__ = ["csv_scan", "order_lines_scan", "read_csv", "read_table"]
