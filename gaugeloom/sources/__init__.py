"""Data sources and sinks: topics, Parquet tables, JSON Lines, SQL databases and saved models."""
