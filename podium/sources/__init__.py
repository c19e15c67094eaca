"""Readers and writers: Parquet tables, CSV landing files, topic logs, JDBC and Kafka."""
