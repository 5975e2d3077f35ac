"""Who owns the token when wallets that pass their funds on count with the wallet they feed.

A wallet that sends more than half of its funds to one other wallet belongs with it. It has
at most one such target, so following targets leads each wallet along a single path that ends
at a wallet without a target or in a loop. Paths are followed by doubling: each round reaches
twice as far, so a chain of a million wallets takes some twenty rounds, each one join on
wallets. The rounds are checkpointed in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import ZERO_ADDRESS
from ledgerlens.operators.ranking import global_rank, running_total
from ledgerlens.operators.wallets import opening_by_wallet, wallet_flows

_MONEY = "decimal(38,6)"


def _zero():
    return F.lit(0).cast(_MONEY)


def wallet_funds(transfers: DataFrame, opening: DataFrame) -> DataFrame:
    """Per non-NULL wallet: opening balance, and what it received and sent in all."""
    flows = wallet_flows(transfers).where(F.col("wallet_address").isNotNull())
    return flows.join(opening_by_wallet(opening), "wallet_address", "full").select(
        "wallet_address",
        F.coalesce("opening", _zero()).alias("opening"),
        F.coalesce("total_received_amount", _zero()).alias("received"),
        F.coalesce("total_sent_amount", _zero()).alias("sent"),
    )


def collecting_wallets(transfers: DataFrame, opening: DataFrame, zero_address: str = ZERO_ADDRESS) -> DataFrame:
    """(wallet_address, target): wallets that sent the target over half of their funds, and no more than these in all."""
    others = transfers.where(~F.col("from_address").eqNullSafe(F.col("to_address")) & F.col("amount").isNotNull())
    funds = wallet_funds(others, opening).withColumn("funds", F.col("opening") + F.col("received"))
    pairs = others.groupBy(F.col("from_address").alias("wallet_address"), F.col("to_address").alias("target")).agg(F.sum("amount").alias("passed_on"))
    named = pairs.where((F.col("wallet_address") != zero_address) & (F.col("target") != zero_address))
    return named.join(funds, "wallet_address").where("2 * passed_on > funds and sent <= funds").select("wallet_address", "target")


def wallet_owners(targets: DataFrame) -> DataFrame:
    """(wallet_address, owner_address) of every wallet that ``collecting_wallets`` names on either side.

    Each wallet keeps how far it has looked (``reached``) and the lowest address on the way. Once
    all have run into the end of their path, the lowest address seen from there on is the
    same for all wallets of an owner.
    """
    ends = targets.select(F.col("target").alias("wallet_address")).subtract(targets.select("wallet_address"))
    steps = targets.unionByName(ends.withColumn("target", F.col("wallet_address"))).checkpoint()
    state = steps.select("*", F.col("target").alias("reached"), F.least("wallet_address", "target").alias("lowest"))
    while True:
        further = state.select(F.col("wallet_address").alias("reached"), F.col("reached").alias("next"), F.col("lowest").alias("group"))
        state = (
            state.join(further, "reached")
            .select("wallet_address", "target", F.col("next").alias("reached"), F.least("lowest", "group").alias("lowest"), "group")
            .checkpoint()
        )
        of_target = state.select(F.col("wallet_address").alias("target"), F.col("group").alias("target_group"))
        if state.join(of_target, "target").where("`group` <> target_group").isEmpty():
            break
        state = state.drop("group")
    owners = state.groupBy("group").agg(F.min("wallet_address").alias("owner_address"))
    return state.join(owners, "group").select("wallet_address", "owner_address")


def owner_concentration(transfers: DataFrame, opening: DataFrame, zero_address: str = ZERO_ADDRESS) -> DataFrame:
    """Owners with a positive balance, ranked, with their share and the share down to them.

    An owner is named by the lowest address among its wallets; wallets that belong with no
    other are their own.
    """
    balances = wallet_funds(transfers, opening).select("wallet_address", (F.col("opening") + F.col("received") - F.col("sent")).alias("balance"))
    owners = wallet_owners(collecting_wallets(transfers, opening, zero_address))
    owned = balances.join(owners, "wallet_address", "left").groupBy(F.coalesce("owner_address", "wallet_address").alias("owner_address"))
    held = owned.agg(F.count(F.lit(1)).alias("wallet_count"), F.sum("balance").cast(_MONEY).alias("balance")).where("balance > 0")
    ranked = global_rank(held, [F.col("balance").desc(), F.col("owner_address")], "owner_rank")
    totals = running_total(ranked, "owner_rank", "balance", "_down_to")
    everything = ranked.agg(F.sum("balance").alias("_all"))
    share = {name: F.col(value).cast("double") / F.col("_all").cast("double") * 100 for name, value in (("share_pct", "balance"), ("cumulative_share_pct", "_down_to"))}
    # One row of totals.
    return totals.crossJoin(F.broadcast(everything)).select("owner_address", "wallet_count", "balance", "owner_rank", *(c.alias(n) for n, c in share.items()))
