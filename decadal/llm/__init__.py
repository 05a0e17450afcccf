"""Operators for preparing text corpora: cleaning, deduplication, scoring, sharding and tokenising."""
