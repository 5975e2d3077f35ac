"""Token-ledger analytics on Spark.

Decode ERC-20 Transfer event logs into a typed ledger and compute circulating
supply, daily activity and velocity, wallet balances and tiers, holder
concentration, large-transfer monitoring, report snapshots and data-quality
checks, all as DataFrame functions built from Spark's own operators.
"""

__version__ = "0.1.0"
