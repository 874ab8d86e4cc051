"""Data sources and sinks: the topic, the archive, Parquet tables and databases."""
