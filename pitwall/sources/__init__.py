"""Reading and writing tables: named Parquet tables, CSV ingest and sinks."""
