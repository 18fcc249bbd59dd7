"""Sources and sinks: file trees, ZIP archives, raw extracts, CSV, Parquet and catalog tables."""
