"""Intermediate tables in the cluster's shared folder.

A staged table cuts the plan's lineage and survives the loss of any executor. It
is read back as ordinary Parquet, so later joins can still prune columns and
split skewed keys.
"""

from __future__ import annotations

from ledgerlens.session import staged

__all__ = ["staged"]
