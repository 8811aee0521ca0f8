"""Follow money through a cryptocurrency ledger with Spark.

Watchlists of labelled addresses are widened to every address under the same
control, and reports list the payments those addresses received and made,
their counterparties, the public tags of the clusters involved and the
lifetime figures of addresses and clusters.
"""

__version__ = "0.1.0"
