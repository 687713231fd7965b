"""I/O for Parquet tables, CSV directories, scratch storage and incrementally updated tables."""
