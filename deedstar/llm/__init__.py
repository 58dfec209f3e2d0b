"""Operators for preparing text corpora: quality, language, dedup, privacy, mixing, sharding."""
