"""Counts, rankings, merges and models over business reviews."""
