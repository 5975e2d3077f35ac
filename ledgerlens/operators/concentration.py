"""Who holds the supply: ranked holders, shares, tiers, Gini, HHI and their history.

Gini uses the descending rank that the holder ranking already computes:
``G = (n + 1) / n - 2 * sum(r * x) / (n * T)``, equal to the ascending
formula ``2 * sum(i * x_i) / (n * T) - (n + 1) / n`` and independent of how
ties are ordered, so no second sort is needed. Products and sums stay exact
decimals until the final division.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import display_name, share_pct, wallet_tier
from ledgerlens.operators.ranking import global_rank
from ledgerlens.operators.wallets import holder_filter

_MONEY = "decimal(38,6)"


def _zero():
    return F.lit(0).cast(_MONEY)


def held_supply(holders: DataFrame, balance_col: str = "current_balance") -> DataFrame:
    """One row: the sum of holder balances (0 when there are none)."""
    return holders.agg(F.coalesce(F.sum(balance_col), _zero()).cast(_MONEY).alias("total_supply"))


def holder_order(balance_col: str = "balance") -> list[Column]:
    """Balance descending, then address ascending with NULL last, then activity for a total order."""
    return [
        F.col(balance_col).desc(),
        F.col("wallet_address").asc_nulls_last(),
        F.col("total_tx_count").asc(),
    ]


def wallet_concentration(activity: DataFrame) -> DataFrame:
    """Holders ranked by balance with their share of held supply and tier."""
    holders = holder_filter(activity).select(
        "wallet_address", F.col("current_balance").alias("balance"), "total_tx_count"
    )
    total = held_supply(holders, "balance")
    ranked = global_rank(holders, holder_order(), "balance_rank")
    with_total = ranked.crossJoin(F.broadcast(total))
    return with_total.select(
        "wallet_address",
        F.col("balance").cast(_MONEY),
        F.col("total_tx_count").cast("long"),
        "total_supply",
        F.col("balance_rank").cast("int"),
        share_pct("balance", "total_supply").alias("share_pct"),
        wallet_tier("balance").alias("wallet_tier"),
    )


def top_share(concentration: DataFrame, n: int) -> Column:
    """Aggregate: top-``n`` balance / total * 100, unrounded; 0 when the total is 0."""
    top = F.sum(F.when(F.col("balance_rank") <= n, F.col("balance")))
    total = F.sum("balance")
    return F.when(total > 0, F.coalesce(top, _zero()).cast("double") / total.cast("double") * 100.0).otherwise(
        F.lit(0.0)
    )


def gini_expr(n: Column, total: Column, rank_weighted: Column) -> Column:
    """Gini from the holder count, balance total and ``sum(rank * balance)`` (descending rank)."""
    n_d = n.cast("double")
    return F.when(
        (n > 0) & (total > 0),
        (n_d + 1.0) / n_d - 2.0 * rank_weighted.cast("double") / (n_d * total.cast("double")),
    ).otherwise(F.lit(0.0))


def hhi_expr() -> Column:
    """Aggregate: the sum of squared rounded shares, summed exactly as decimals."""
    share = F.col("share_pct").cast("decimal(12,4)")
    return F.coalesce(F.sum(share * share), F.lit(0)).cast("double")


def concentration_kpis(concentration: DataFrame) -> DataFrame:
    """One row: holder count, held supply, top-10 and top-50 shares, Gini and HHI."""
    weighted = F.col("balance_rank").cast("decimal(20,0)") * F.col("balance")
    agg = concentration.agg(
        F.count(F.lit(1)).alias("holder_count"),
        F.coalesce(F.sum("balance"), _zero()).cast(_MONEY).alias("total_supply"),
        top_share(concentration, 10).alias("top10_share"),
        top_share(concentration, 50).alias("top50_share"),
        F.sum(weighted).alias("_weighted"),
        hhi_expr().alias("hhi"),
    )
    return agg.select(
        F.col("holder_count").cast("long"),
        "total_supply",
        "top10_share",
        "top50_share",
        gini_expr(F.col("holder_count"), F.col("total_supply"), F.col("_weighted")).alias("gini"),
        "hhi",
    )


def tier_distribution(concentration: DataFrame) -> DataFrame:
    """Per tier: holder count and balance, with each tier's share of holders and of balance.

    At most five tiers survive the aggregate, so the all-tier totals are a
    window over five rows.
    """
    everything = Window.partitionBy()
    tiers = concentration.groupBy("wallet_tier").agg(
        F.count(F.lit(1)).cast("long").alias("wallet_count"),
        F.sum("balance").cast(_MONEY).alias("total_balance"),
    )
    return tiers.select(
        "wallet_tier",
        "wallet_count",
        "total_balance",
        (F.col("wallet_count").cast("double") / F.sum("wallet_count").over(everything).cast("double") * 100.0).alias(
            "count_pct"
        ),
        (
            F.col("total_balance").cast("double")
            / F.sum("total_balance").over(everything).cast("double")
            * 100.0
        ).alias("balance_pct"),
    )


def top_holders(concentration: DataFrame, dims: DataFrame, k: int = 20, width: int = 10) -> DataFrame:
    """Holders ranked <= k with their labels and a short display name.

    The k leaders are found first; the wallet dimension is then cut down to
    their addresses with a broadcast semi-join (k rows, a fixed bound) before
    the left join that attaches labels.
    """
    leaders = concentration.where(F.col("balance_rank") <= k).select(
        "balance_rank", "wallet_address", "balance", "share_pct", "wallet_tier"
    )
    leader_keys = leaders.select("wallet_address").where(F.col("wallet_address").isNotNull())
    labels = dims.select("wallet_address", "wallet_label").join(F.broadcast(leader_keys), "wallet_address", "left_semi")
    joined = leaders.join(labels, "wallet_address", "left")
    return joined.select(
        "balance_rank",
        "wallet_address",
        "balance",
        "share_pct",
        "wallet_tier",
        "wallet_label",
        display_name("wallet_label", "wallet_address", width).alias("display_name"),
    )


def ledger_days(transfers: DataFrame) -> DataFrame:
    """Distinct ledger dates with a dense 0-based index (one row per day)."""
    days = transfers.where(F.col("transfer_date").isNotNull()).select("transfer_date").distinct()
    return days.select("transfer_date", (F.row_number().over(Window.orderBy("transfer_date")) - 1).alias("day_idx"))


def balance_intervals(daily_balances: DataFrame, opening_by_wallet: DataFrame, days: DataFrame) -> DataFrame:
    """Each wallet's balance as day-index intervals ``[start_idx, end_idx)`` over the ledger days.

    A wallet holds its end-of-day balance from an active day until its next
    active day, and its opening balance before its first active day (for
    every day if it never transacts). Without an opening balance it has no
    interval before its first active day.
    """
    n_days = days.agg(F.count(F.lit(1)).alias("n_days"))
    active = daily_balances.join(F.broadcast(days), "transfer_date").select(
        "wallet_address", "day_idx", F.col("end_of_day_balance").alias("balance")
    )
    # The opening balance stands from the day before the ledger begins.
    opening = opening_by_wallet.select("wallet_address", F.lit(-1).alias("day_idx"), F.col("opening").alias("balance"))
    next_day = F.lead("day_idx").over(Window.partitionBy("wallet_address").orderBy("day_idx"))
    spans = active.unionByName(opening).crossJoin(F.broadcast(n_days)).select(
        "wallet_address",
        F.greatest("day_idx", F.lit(0)).alias("start_idx"),
        F.coalesce(next_day, F.col("n_days")).alias("end_idx"),
        F.col("balance").cast(_MONEY).alias("balance"),
    )
    return spans.where(F.col("start_idx") < F.col("end_idx"))


def daily_holder_concentration_expanded(
    daily_balances: DataFrame, opening_by_wallet: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Per ledger day: holders, held supply, top-10 share and Gini, by expanding holders onto days.

    Holder intervals are expanded onto the ledger days they cover, then ranked
    within each day by the distributed global rank over ``(day, balance desc,
    address)``. Exact and distributed, but its rows grow with holders x days;
    ``daily_holder_concentration`` computes the same without the expansion.
    """
    days = ledger_days(transfers)
    holding = balance_intervals(daily_balances, opening_by_wallet, days).where(F.col("balance") > 0)
    per_day = holding.select(
        "wallet_address", "balance", F.explode(F.sequence("start_idx", F.col("end_idx") - 1)).alias("day_idx")
    )
    ranked = global_rank(
        per_day,
        [F.col("day_idx").asc(), F.col("balance").desc(), F.col("wallet_address").asc_nulls_last()],
        "_pos",
    )
    day_sizes = per_day.groupBy("day_idx").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("day_idx").rowsBetween(Window.unboundedPreceding, -1)
    offsets = day_sizes.select("day_idx", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_day = ranked.join(F.broadcast(offsets), "day_idx").withColumn("_rank", F.col("_pos") - F.col("_before"))
    stats = in_day.groupBy("day_idx").agg(
        F.count(F.lit(1)).alias("holder_count"),
        F.sum("balance").cast(_MONEY).alias("held_supply"),
        F.sum(F.when(F.col("_rank") <= 10, F.col("balance"))).alias("_top10"),
        F.sum(F.col("_rank").cast("decimal(20,0)") * F.col("balance")).alias("_weighted"),
    )
    joined = days.join(stats, "day_idx", "left")
    held = F.coalesce(F.col("held_supply"), _zero()).cast(_MONEY)
    count = F.coalesce(F.col("holder_count"), F.lit(0)).cast("long")
    return joined.select(
        "transfer_date",
        count.alias("holder_count"),
        held.alias("held_supply"),
        F.when(held > 0, F.col("_top10").cast("double") / held.cast("double") * 100.0)
        .otherwise(F.lit(0.0))
        .alias("top10_share"),
        gini_expr(count, held, F.col("_weighted")).alias("gini"),
    )


_TOP_K = 10
# A balance of up to 38 digits as machine integers: seven groups of six decimal digits, highest first.
_GROUPS, _WIDTH = 7, 6
_DIGITS = [f"d{i}" for i in range(_GROUPS)]


def _digit_groups(balance: str) -> list[Column]:
    """The millionths of a positive decimal(38,6), as one int column per group of digits."""
    digits = F.lpad(F.replace(F.col(balance).cast("string"), F.lit("."), F.lit("")), _GROUPS * _WIDTH, "0")
    return [F.substring(digits, 1 + i * _WIDTH, _WIDTH).cast("int").alias(name) for i, name in enumerate(_DIGITS)]


def _sweep_bucket():
    """Per-bucket sweep over ledger days, exact in integer millionths.

    For the holders of one value bucket alive on day d (ascending values
    x_0..x_{m-1}) it emits the count m, the sum U, the within-bucket pair sum
    S = sum over pairs of min(x_i, x_j) = sum_p x_p * (m - 1 - p), and the
    bucket's ten largest values. Digit groups are summed as 64-bit integers, the
    weights in two halves of 15 bits and more, which holds for 2^28 holders a bucket.
    Only the sums of a day become Python numbers.
    """
    from decimal import Context, Decimal

    import numpy as np
    import pandas as pd

    # The default context would round to 28 digits; balances have up to 38.
    exact = Context(prec=60)

    def to_money(groups) -> Decimal:
        units = 0
        for group in groups:
            units = units * 10**_WIDTH + int(group)
        return Decimal(units).scaleb(-6, exact)

    def run(batches):
        frames = list(batches)
        if not frames:
            return
        part = pd.concat(frames, ignore_index=True)
        if part.empty:
            return
        values = part[_DIGITS].to_numpy(dtype=np.int64)
        order = np.lexsort(values.T[::-1])
        values = values[order]
        start = part["start_idx"].to_numpy(dtype=np.int64)[order]
        end = part["end_idx"].to_numpy(dtype=np.int64)[order]
        bucket = int(part["_bucket"].iloc[0])
        rows = []
        for day in range(int(start.min()), int(end.max())):
            alive = values[(start <= day) & (end > day)]
            m = len(alive)
            if m == 0:
                continue
            weight = np.arange(m - 1, -1, -1, dtype=np.int64)
            high, low = (weight >> 15) @ alive, (weight & 0x7FFF) @ alive
            pairs = [(int(h) << 15) + int(v) for h, v in zip(high, low)]
            top = [to_money(v) for v in alive[-_TOP_K:][::-1]]
            rows.append((bucket, day, m, to_money(alive.sum(axis=0)), to_money(pairs), top))
        if rows:
            yield pd.DataFrame(rows, columns=["_bucket", "day_idx", "m", "u", "s", "top"])

    return run


def daily_holder_concentration(daily_balances: DataFrame, opening_by_wallet: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per ledger day: holders, held supply, top-10 share and Gini of end-of-day balances.

    ``W = sum(rank * balance) = T + sum over holder pairs of min(x_i, x_j)``,
    and the pair sum splits over value-ordered buckets: pairs inside a bucket,
    plus, for every bucket, its sum times the holders in higher buckets. The
    holder intervals are range-partitioned by (balance, address) so each
    partition is one bucket of bounded size; one pandas pass per bucket sweeps
    the days with exact integers and emits one row per (bucket, day). Spark
    adds the cross-bucket terms with windows over at most one row per bucket
    and day; the day's ten largest balances come from the top tens of its highest
    buckets, ten buckets at most, in the same aggregate. Nothing is expanded to
    holders x days, and no task holds a whole day.
    """
    days = ledger_days(transfers)
    holding = balance_intervals(daily_balances, opening_by_wallet, days).where(F.col("balance") > 0)
    buckets = holding.repartitionByRange(F.col("balance"), F.col("wallet_address").asc_nulls_last()).withColumn(
        "_bucket", F.spark_partition_id()
    )
    schema = (
        "_bucket int, day_idx int, m long, u decimal(38,6), s decimal(38,6), top array<decimal(38,6)>"
    )
    per_bucket = buckets.select("_bucket", "start_idx", "end_idx", *_digit_groups("balance")).mapInPandas(
        _sweep_bucket(), schema
    )
    higher = Window.partitionBy("day_idx").orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_above = per_bucket.withColumn("_above", F.coalesce(F.sum("m").over(higher), F.lit(0)))
    stats = with_above.groupBy("day_idx").agg(
        F.sum("m").alias("holder_count"),
        F.sum("u").cast(_MONEY).alias("held_supply"),
        F.sum(F.col("s") + F.col("u") * F.col("_above").cast("decimal(20,0)")).alias("_pairs"),
        F.flatten(F.collect_list(F.when(F.col("_above") < _TOP_K, F.col("top")))).alias("_tops"),
    )
    leaders = F.slice(F.sort_array("_tops", asc=False), 1, _TOP_K)
    stats = stats.withColumn(
        "_top10", F.aggregate(leaders, _zero(), lambda acc, v: (acc + v).cast(_MONEY))
    ).drop("_tops")
    joined = days.join(stats, "day_idx", "left")
    held = F.coalesce(F.col("held_supply"), _zero()).cast(_MONEY)
    count = F.coalesce(F.col("holder_count"), F.lit(0)).cast("long")
    weighted = held + F.coalesce(F.col("_pairs"), _zero())
    return joined.select(
        "transfer_date",
        count.alias("holder_count"),
        held.alias("held_supply"),
        F.when(held > 0, F.col("_top10").cast("double") / held.cast("double") * 100.0)
        .otherwise(F.lit(0.0))
        .alias("top10_share"),
        gini_expr(count, held, weighted).alias("gini"),
    )
