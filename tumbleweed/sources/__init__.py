"""Edges of the jobs: parquet tables, message topics (Kafka or folders) and JDBC."""
