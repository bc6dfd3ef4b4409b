"""Readers and writers: declared schemas, catalog listing, storage listing, ledgers."""
