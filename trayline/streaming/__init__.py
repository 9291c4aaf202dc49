"""Structured Streaming queries for the audit, meal counts and access sync.

Each ``start_*`` function takes streaming DataFrames and an output directory, and returns the
running query. Each module defines the tables it maintains, which can be read at any time with
``table.read(Snapshot(spark, output))``.

Rows can arrive weeks late and must not be dropped, so no watermarks are used. State is therefore
stored on disk, either in log tables to which each batch appends only its changes, or in RocksDB.
"""
