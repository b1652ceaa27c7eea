"""Readers for the raw feed listings and the warehouse's own stored tables."""
