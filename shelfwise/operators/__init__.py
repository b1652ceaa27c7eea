"""Reusable DataFrame operators: envelope flattening, deduplication, type-2
history, range expansion and incremental loads."""
