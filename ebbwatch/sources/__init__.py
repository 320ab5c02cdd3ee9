"""I/O for raw JSON Lines files, Parquet tables and the shared working directory."""
