"""Incremental and streaming upkeep of the entries table and the monthly balance."""
