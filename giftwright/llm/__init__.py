"""Preparing text for language-model training: filtering, de-duplication, scoring, extraction and packing."""
