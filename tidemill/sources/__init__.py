"""Table sources and sinks: Parquet tables, CSV files, landing lines, JSON payloads."""
