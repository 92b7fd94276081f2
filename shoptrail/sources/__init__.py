"""Data I/O: schema definitions, CSV exports, Parquet tables and the warehouse."""
