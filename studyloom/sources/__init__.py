"""Data I/O: declared schemas, Parquet and CSV support, and atomic table replacement."""
