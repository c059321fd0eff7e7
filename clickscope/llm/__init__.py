"""Operators for preparing text corpora: cleaning, deduplication, counting, mixing."""
