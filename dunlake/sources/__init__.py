"""Readers, writers and persisted tables. Paths can be on any file system accessible to Spark."""
