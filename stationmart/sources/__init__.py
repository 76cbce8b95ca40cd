"""I/O for Parquet tables, CSV source files and exports, and scratch storage."""
