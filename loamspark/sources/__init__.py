"""Sources and sinks: Parquet tables, CSV folders, grid and feature tables."""
