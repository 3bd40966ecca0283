"""Sources: Parquet graph tables and landed GraphML extract files."""
