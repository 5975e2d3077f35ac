"""Column expressions of the ledger and its marts: keys, types, tiers, ratios.

All are built-in Spark expressions. Ratios that the marts round are computed
with exact integer arithmetic on the decimal inputs, so "rounded to 4 places,
halves away from zero" holds exactly and never depends on a double's last bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import (
    SIZE_TIER_NOTABLE,
    SIZE_TIERS,
    WALLET_TIER_EMPTY,
    WALLET_TIER_MICRO,
    WALLET_TIERS,
)
from ledgerlens.functions.hexcodec import utc_date


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def transfer_id(tx_hash: Column | str, log_index: Column | str) -> Column:
    """md5 of ``tx_hash-log_index``; NULL when either part is NULL (``concat`` keeps NULLs)."""
    return F.md5(F.concat(_col(tx_hash), F.lit("-"), _col(log_index).cast("string")))


def transfer_type(is_mint: Column | str, is_burn: Column | str) -> Column:
    """``mint``, else ``burn``, else ``transfer``; a zero-to-zero row is a mint."""
    return (
        F.when(_col(is_mint), F.lit("mint"))
        .when(_col(is_burn), F.lit("burn"))
        .otherwise(F.lit("transfer"))
    )


def wallet_tier(balance: Column | str) -> Column:
    """Balance tier label; zero, negative and NULL balances are ``empty (0)``."""
    balance = _col(balance)
    expr = None
    for bound, label in WALLET_TIERS:
        cond = balance >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(balance > 0, F.lit(WALLET_TIER_MICRO)).otherwise(F.lit(WALLET_TIER_EMPTY))


def size_tier(amount: Column | str) -> Column:
    """Size tier of a large transfer."""
    amount = _col(amount)
    expr = None
    for bound, label in SIZE_TIERS:
        cond = amount >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(SIZE_TIER_NOTABLE))


def net_direction(net: Column | str) -> Column:
    """``Positive`` when net >= 0, else ``Negative``."""
    return F.when(_col(net) >= 0, F.lit("Positive")).otherwise(F.lit("Negative"))


def display_name(label: Column | str, address: Column | str, width: int = 10) -> Column:
    """The label, or the first ``width`` characters of the address + ``...`` when unlabelled."""
    label = _col(label)
    short = F.concat(F.substring(_col(address), 1, width), F.lit("..."))
    return F.when(label.isNull() | (label == "Unknown"), short).otherwise(label)


def label_or_unknown(label: Column | str) -> Column:
    return F.coalesce(_col(label), F.lit("Unknown"))


def _base_units(money: Column) -> Column:
    """A decimal(38,6) amount as an exact decimal(38,0) count of millionths."""
    return (money.cast("decimal(38,6)") * F.lit(1_000_000)).cast("decimal(38,0)")


def rounded_ratio(num: Column | str, den: Column | str, factor: int = 1, places: int = 4) -> Column:
    """``num / den * factor`` rounded to ``places`` decimals, halves away from zero, as double.

    Exact: both decimals are scaled to integers and the rounding is an integer
    division, ``(2|n|k + d) div 2d``. NULL unless ``den > 0``.
    """
    num, den = _col(num), _col(den)
    k = factor * 10**places
    n_units = F.abs(_base_units(num))
    d_units = _base_units(den)
    top = (n_units * F.lit(2 * k) + d_units).cast("decimal(38,0)")
    bottom = (d_units * F.lit(2)).cast("decimal(38,0)")
    steps = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    value = F.signum(num.cast("double")) * steps.cast("double") / F.lit(float(10**places))
    return F.when(den > 0, value + F.lit(0.0))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL when den is 0 or NULL (never a division error)."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def avg_transfer_size(volume: Column | str, count: Column | str) -> Column:
    """Volume / count as double; 0 unless the count is positive."""
    volume, count = _col(volume), _col(count)
    return F.when(count > 0, volume.cast("double") / count).otherwise(F.lit(0.0))


def velocity(volume: Column | str, supply: Column | str) -> Column:
    """Volume / circulating supply, 4 places; NULL unless supply > 0."""
    return rounded_ratio(volume, supply)


def growth_pct(now: Column | str, before: Column | str) -> Column:
    """``(now - before) / before * 100``, 4 places; NULL unless ``before > 0``."""
    return rounded_ratio(_col(now) - _col(before), before, factor=100)


def share_pct(balance: Column | str, total: Column | str) -> Column:
    """``balance / total * 100``, 4 places; NULL unless the total is positive."""
    return rounded_ratio(balance, total, factor=100)


def wallet_balance(starting: Column | str, received: Column | str, sent: Column | str) -> Column:
    """Opening + received - sent, missing parts as 0; may be negative."""
    zero = F.lit(0).cast("decimal(38,6)")
    parts = [F.coalesce(_col(c), zero) for c in (starting, received, sent)]
    return (parts[0] + parts[1] - parts[2]).cast("decimal(38,6)")


def activity_span_days(first: Column | str, last: Column | str) -> Column:
    """Days between the UTC dates of first and last activity; NULL if inactive."""
    return F.datediff(utc_date(last), utc_date(first)).cast("int")
