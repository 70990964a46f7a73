"""Reusable DataFrame operators: keys, joins, deduplication, checks, sketches."""
