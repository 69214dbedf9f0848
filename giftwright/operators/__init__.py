"""Reusable DataFrame operators: survivorship, reshaping, ledger grouping, profiling, quality, keys and merge logs."""
