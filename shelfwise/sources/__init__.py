"""Storage layer: table definitions, Parquet tables, message streams and stored models."""
