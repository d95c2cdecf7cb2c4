"""Readers, till-feed validation, store-hours parsing and table sinks."""
