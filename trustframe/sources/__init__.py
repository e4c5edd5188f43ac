"""Readers and writers: warehouse Parquet, control tables, CSV, JDBC and partitioned report sinks."""
