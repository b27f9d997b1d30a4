"""Readers and writers: log tables, landed JSON lines, Parquet folders,
snapshot tables and published (catalog or JDBC) tables."""
