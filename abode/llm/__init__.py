"""Operators for preparing text corpora: counting, encoding, filtering, deduplicating, redacting, packing, sharding."""
