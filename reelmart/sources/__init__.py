"""Table sources and sinks: Parquet extracts, stored tables, CSV and databases."""
