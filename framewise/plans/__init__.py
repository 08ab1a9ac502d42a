"""Batch jobs that read and write files: extraction, analysis, publishing and archive maintenance."""
