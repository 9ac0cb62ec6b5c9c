"""Corpus preprocessing for LLM training: extraction, filtering, deduplication and packing.

Spark handles partitioning, shuffles and aggregation. Within each task, NumPy and Arrow process text
in batches of about 1 MB. Nothing else in the library depends on this package.
"""
