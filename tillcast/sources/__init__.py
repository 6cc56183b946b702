"""Sources and sinks: Parquet tables, snapshots and CSV reports."""
