"""Readers and writers: Parquet tables, CSV text and export files, report layouts."""
