"""WARC support: record serialization, a Spark data source, and web page archiving."""
