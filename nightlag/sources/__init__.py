"""Readers, writers and persisted tables. Paths can be on any file system Spark is configured to access."""
