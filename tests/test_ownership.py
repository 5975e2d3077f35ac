"""Owners of several wallets against a plain union of sets; the ledgers are made up."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from helpers import data_dir

from ledgerlens.config import ZERO_ADDRESS as ZERO
from ledgerlens.operators.ownership import owner_concentration, wallet_owners
from ledgerlens.plans.models import LedgerModels


def brute(transfers, opening):
    """transfers: (from, to, amount); opening: (wallet, balance)."""
    start, received, sent, pairs = {}, {}, {}, {}
    balance = {}

    def add(book, key, amount):
        book[key] = book.get(key, 0) + amount

    for wallet, amount in opening:
        if wallet is not None:
            add(start, wallet, amount or 0)
            add(balance, wallet, amount or 0)
    for a, b, amount in transfers:
        for wallet, sign in ((a, -1), (b, 1)):
            if wallet is not None:
                add(balance, wallet, sign * (amount or 0))
        if a != b and amount is not None:
            add(sent, a, amount)
            add(received, b, amount)
            add(pairs, (a, b), amount)
    group = {w: {w} for w in balance}
    for (a, b), amount in pairs.items():
        funds = start.get(a, 0) + received.get(a, 0)
        if None not in (a, b) and ZERO not in (a, b) and 2 * amount > funds and sent[a] <= funds and group[a] is not group[b]:
            joined = group[a] | group[b]
            for w in joined:
                group[w] = joined
    owners = {min(g): (len(g), sum(balance[w] for w in g)) for g in group.values()}
    held = sorted(((-total, owner, count) for owner, (count, total) in owners.items() if total > 0))
    everything, so_far, out = sum(-h[0] for h in held), 0, []
    for rank, (total, owner, count) in enumerate(held, 1):
        so_far -= total
        out.append((owner, count, -total, rank, pytest.approx(float(-total / everything * 100)), pytest.approx(float(so_far / everything * 100))))
    return out


def found(transfers, opening):
    return sorted(map(tuple, owner_concentration(transfers, opening).collect()), key=lambda r: r[3])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_owners_of_the_whole_ledger(spark, scale):
    models = LedgerModels.from_tables(spark, data_dir(scale))
    transfers = [(r.from_address, r.to_address, r.amount) for r in models.transfers.collect()]
    opening = [tuple(r) for r in models.opening_rows.select("wallet_address", "starting_balance").collect()]
    assert found(models.transfers, models.opening_rows) == brute(transfers, opening)


def test_owners_of_random_ledgers(spark):
    rng = random.Random(3)
    names = [f"w{i:02}" for i in range(40)] + [ZERO, None]
    rows = [(a, b if rng.random() < 0.9 else a, rng.choice([None, *map(Decimal, range(90))])) for a, b in (rng.sample(names, 2) for _ in range(70))]
    opening = [(w, Decimal(rng.randint(0, 50))) for w in names if rng.random() < 0.5]
    ledger = [(a, b, x, None) for a, b, x in rows]
    transfers = spark.createDataFrame(ledger, "from_address string, to_address string, amount decimal(38,6), block_timestamp timestamp")
    assert found(transfers, spark.createDataFrame(opening, "wallet_address string, starting_balance decimal(38,6)")) == brute(rows, opening)


def test_long_chains_loops_and_no_links(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(200)]
    loop = [("x1", "x2"), ("x2", "x3"), ("x3", "x1"), ("y", "x2"), ("z", "y")]
    schema = "wallet_address string, target string"
    owners = {r.wallet_address: r.owner_address for r in wallet_owners(spark.createDataFrame(chain + loop, schema)).collect()}
    assert owners == {f"c{i:03}": "c000" for i in range(201)} | dict.fromkeys(["x1", "x2", "x3", "y", "z"], "x1")
    assert wallet_owners(spark.createDataFrame([], schema)).count() == 0
