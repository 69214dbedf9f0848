"""Structured Streaming intake of ledger lines and research rows."""
