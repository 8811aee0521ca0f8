"""DataFrame operators of the ledger domain."""
