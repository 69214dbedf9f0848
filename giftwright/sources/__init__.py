"""Declared schemas, extract readers and load-file writers."""
