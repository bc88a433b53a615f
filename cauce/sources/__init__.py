"""Readers and writers: parquet tables, JDBC, Kafka and single-file exports."""
