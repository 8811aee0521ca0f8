"""Typed scans of ledger tables and watchlists."""
