"""Sources and sinks: fixed-schema Parquet and CSV readers, ranges, writers and collection."""
