"""Models learned from ledger figures with Spark ML."""
