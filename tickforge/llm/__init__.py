"""Operators for preparing text corpora at scale: deduplication, filtering, scanning, encoding."""
