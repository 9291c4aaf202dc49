"""Readers and writers for Parquet tables, delimited files, documents and published outputs."""
