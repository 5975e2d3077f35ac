"""Chains of minted tokens against hand-worked and brute-force answers; the ledgers are made up."""

from __future__ import annotations

import random
from decimal import Decimal

from ledgerlens.config import ZERO_ADDRESS as ZERO
from ledgerlens.operators.provenance import trace_minted_funds


def trace(spark, rows):
    frame = spark.createDataFrame(
        [(a, b, block, Decimal(amount)) for a, b, block, amount in rows],
        "from_address string, to_address string, block_number long, amount decimal(38,6)",
    )
    return {r.wallet_address: (r.hops, r.first_block) for r in trace_minted_funds(frame).collect()}


def brute(rows):
    """Every (address, chain length, block) a chain can end with, lengths up to the number of rows."""
    ends = {(b, 1, block) for a, b, block, amount in rows if a == ZERO and b != ZERO and amount > 0}
    known = set(ends)
    while ends:
        ends = {
            (b, hops + 1, block)
            for at, hops, since in ends
            for a, b, block, amount in rows
            if a == at and b not in (ZERO, None) and amount > 0 and block >= since and hops < len(rows)
        } - known
        known |= ends
    return {w: (min(h for x, h, _ in known if x == w), min(k for x, _, k in known if x == w)) for w in {e[0] for e in known}}


def test_tokens_only_travel_forward(spark):
    rows = [(ZERO, "A", 5, 1), ("A", "B", 4, 1), ("A", "C", 5, 1), ("C", "D", 9, 1), ("C", "E", 9, 0), ("D", ZERO, 9, 1)]
    assert trace(spark, rows) == {"A": (1, 5), "C": (2, 5), "D": (3, 9)}


def test_a_longer_chain_can_arrive_earlier(spark):
    rows = [(ZERO, "A", 1, 1), ("A", "B", 9, 1), ("A", "C", 2, 1), ("C", "B", 3, 1), ("B", "D", 4, 1), (None, "F", 4, 1), ("A", None, 4, 1)]
    assert trace(spark, rows) == {"A": (1, 1), "B": (2, 3), "C": (2, 2), "D": (4, 4)}


def test_matches_brute_force(spark):
    rng = random.Random(5)
    names = [ZERO, *"ABCDEFGHIJ"]
    rows = [(rng.choice(names), rng.choice(names), rng.randint(1, 12), rng.randint(0, 3)) for _ in range(24)]
    assert trace(spark, rows) == brute(rows)


def test_no_mints(spark):
    assert trace(spark, [("A", "B", 1, 1)]) == {}


def test_a_chain_of_many_wallets(spark):
    length = 60
    chain = [(ZERO, "w0", 0, 1), *((f"w{i}", f"w{i + 1}", i + 1, 1) for i in range(length - 1))]
    back = [(f"w{i}", f"w{i // 2}", i + 2, 1) for i in range(0, length, 7)]
    assert trace(spark, chain + back) == {f"w{i}": (i + 1, i) for i in range(length)}
