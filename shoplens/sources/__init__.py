"""Sources and sinks: Parquet tables, delimited files and result writers."""
