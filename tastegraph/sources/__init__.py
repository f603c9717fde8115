"""Readers and writers: Parquet tables, CSV exports, split datasets and storage reports."""
