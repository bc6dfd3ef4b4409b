"""Structured Streaming variants: live ledger state, progress counts, new files."""
