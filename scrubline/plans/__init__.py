"""Whole jobs composed from operators: the batch quality load, merges, incremental loads."""
