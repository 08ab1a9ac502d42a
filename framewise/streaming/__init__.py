"""Structured Streaming jobs that keep Parquet tables up to date and resume after a restart.

Samples, reports and exports can arrive hours or days late and must not be dropped, so no job sets a
watermark. Each job pre-aggregates before the shuffle and keeps one state row per key. State is much
smaller than the input for samples, but nearly as large for report lines, which rarely share a key.
"""
