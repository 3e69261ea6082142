"""Readers for raw feeds and stored tables."""
