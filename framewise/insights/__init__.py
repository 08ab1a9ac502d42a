"""Single-purpose analytical reports over the archive or the raw samples."""
