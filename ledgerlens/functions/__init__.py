"""Column-level building blocks: hex decoding, keys, tiers and exact ratios."""

from ledgerlens.functions.hexcodec import (
    amount_is_malformed,
    base_units,
    hex_to_long,
    token_amount,
    topic_address,
    utc_date,
    utc_date_of_seconds,
)
from ledgerlens.functions.ledger import (
    display_name,
    label_or_unknown,
    net_direction,
    rounded_ratio,
    safe_ratio,
    size_tier,
    transfer_id,
    transfer_type,
    wallet_tier,
)

__all__ = [
    "amount_is_malformed",
    "base_units",
    "display_name",
    "hex_to_long",
    "label_or_unknown",
    "net_direction",
    "rounded_ratio",
    "safe_ratio",
    "size_tier",
    "token_amount",
    "topic_address",
    "transfer_id",
    "transfer_type",
    "utc_date",
    "utc_date_of_seconds",
    "wallet_tier",
]
