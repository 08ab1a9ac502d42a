"""Readers and writers for Parquet tables, report and result file trees, and scratch space."""
