"""Structured Streaming jobs over arriving ledger rows and tags."""
