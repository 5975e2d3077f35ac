"""Token and report settings shared by every job.

One frozen object holds what a run needs to know about the token it tracks:
which contract and event to keep, the block window, the decimals, and the
thresholds the marts use. Jobs take it as an argument so another token (or
another window) is a new ``TokenConfig`` rather than a code change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

ZERO_ADDRESS = "0x" + "0" * 40

# Keccak hash of "Transfer(address,address,uint256)": topic 0 of an ERC-20 transfer.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

# Balance tiers of the wallet marts, largest first: (lower bound inclusive, label).
# The last tier takes any positive balance; zero and negative balances are "empty (0)".
WALLET_TIERS = (
    (10_000_000, "mega (>$10M)"),
    (1_000_000, "large ($1M-$10M)"),
    (100_000, "medium ($100K-$1M)"),
    (1_000, "small ($1K-$100K)"),
)
WALLET_TIER_MICRO = "micro (<$1K)"
WALLET_TIER_EMPTY = "empty (0)"

# Size tiers of the large-transfer list, largest first; smaller large transfers are "notable".
SIZE_TIERS = (
    (10_000_000, "mega (>$10M)"),
    (1_000_000, "large ($1M-$10M)"),
)
SIZE_TIER_NOTABLE = "notable ($100K-$1M)"


@dataclass(frozen=True)
class TokenConfig:
    """What to track and how the marts bucket it."""

    contract: str = "0x9c7a17d5e58e33aa251030bd6f22f6af3a63681d"
    transfer_topic: str = TRANSFER_TOPIC
    decimals: int = 6
    zero_address: str = ZERO_ADDRESS
    from_block: int = 23_480_000
    to_block: int = 24_668_000
    window_start: dt.date = dt.date(2025, 10, 1)
    window_end: dt.date = dt.date(2026, 3, 15)
    large_threshold: int = 100_000
    threshold_levels: tuple[int, ...] = (100_000, 1_000_000, 10_000_000)
    trailing_rows: int = 7
    chunk_size: int = 5_000
    split_ceiling: int = 9_000
    split_min_span: int = 100

    def __post_init__(self) -> None:
        if self.decimals > 6:
            raise ValueError(f"amounts keep 6 decimals, the token has {self.decimals}")


DEFAULT = TokenConfig()
