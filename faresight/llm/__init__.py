"""Preparing text for language-model training: filters, deduplication, scoring, formatting and packing."""
