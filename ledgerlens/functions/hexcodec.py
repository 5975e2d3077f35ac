"""Column expressions that read the hex strings of a block-explorer log.

Everything here is a built-in Spark expression, so decoding runs inside
whole-stage codegen with no Python worker. ``conv`` only handles 64 bits, so a
uint256 amount is validated, stripped of leading zeros and split into a 40-bit
high limb and a 64-bit low limb that are recombined as exact decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schemas import MONEY

# Largest amount we decode exactly: 26 hex digits, i.e. below 2^104 base units.
MAX_AMOUNT_DIGITS = 26
_HIGH_DIGITS = MAX_AMOUNT_DIGITS - 16
_TWO_POW_64 = Decimal(2**64)
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_digits(c: Column | str) -> Column:
    """The string without a leading ``0x``/``0X`` (plain string ops, no regex)."""
    c = _col(c)
    return F.when(F.lower(F.substring(c, 1, 2)) == "0x", F.substring(c, 3, 1 << 30)).otherwise(c)


def _significant(digits: Column) -> Column:
    return F.ltrim(digits, F.lit("0"))


def _all_hex(digits: Column) -> Column:
    """True when every character is a hex digit (true for the empty string).

    ``unhex`` gives NULL for any other character and costs a table lookup per byte.
    """
    return F.unhex(digits).isNotNull()


def long_from_parts(c: Column, digits: Column, sig: Column) -> Column:
    """``hex_to_long`` from the value, its digits and its significant digits, computed once upstream."""
    return (
        F.when(c.isNull() | (digits == ""), F.lit(0).cast("long"))
        .when(~_all_hex(digits) | (F.length(sig) > 16), F.lit(None).cast("long"))
        .when(sig == "", F.lit(0).cast("long"))
        .otherwise(F.conv(sig, 16, 10).try_cast("long"))
    )


def hex_to_long(c: Column | str) -> Column:
    """Hex text to a bigint; NULL, empty, ``0x`` and ``0x0`` give 0, non-hex gives NULL."""
    c = _col(c)
    digits = hex_digits(c)
    return long_from_parts(c, digits, _significant(digits))


def malformed_from_parts(data: Column, digits: Column, sig: Column) -> Column:
    return data.isNotNull() & (~_all_hex(digits) | (F.length(sig) > MAX_AMOUNT_DIGITS))


def amount_is_malformed(data: Column | str) -> Column:
    """True when the payload is present but not a hex number below 2^104.

    NULL, empty and bare ``0x`` payloads are not malformed: they decode to 0.
    """
    data = _col(data)
    digits = hex_digits(data)
    return malformed_from_parts(data, digits, _significant(digits))


def units_from_parts(data: Column, digits: Column, sig: Column) -> Column:
    """Exact decimal(38,0) base units from the payload and its (significant) digits.

    Payloads below 2^60 (15 significant digits, every realistic amount) take
    one ``conv`` to a bigint; wider ones are split into two limbs.
    """
    padded = F.lpad(sig, MAX_AMOUNT_DIGITS, "0")
    high = F.conv(F.substring(padded, 1, _HIGH_DIGITS), 16, 10).cast("decimal(38,0)")
    low = F.conv(F.substring(padded, _HIGH_DIGITS + 1, 16), 16, 10).cast("decimal(38,0)")
    wide = (high * F.lit(_TWO_POW_64).cast("decimal(38,0)") + low).cast("decimal(38,0)")
    narrow = F.conv(sig, 16, 10).cast("long").cast("decimal(38,0)")
    return (
        F.when(data.isNull(), F.lit(0).cast("decimal(38,0)"))
        .when(malformed_from_parts(data, digits, sig), F.lit(None).cast("decimal(38,0)"))
        .when(sig == "", F.lit(0).cast("decimal(38,0)"))
        .when(F.length(sig) <= 15, narrow)
        .otherwise(wide)
    )


def base_units(data: Column | str) -> Column:
    """The uint256 payload as an exact decimal(38,0) of base units, NULL when malformed."""
    data = _col(data)
    digits = hex_digits(data)
    return units_from_parts(data, digits, _significant(digits))


def amount_from_parts(data: Column, digits: Column, sig: Column, decimals: int = 6) -> Column:
    scale = F.lit(Decimal(1).scaleb(-decimals))
    return (units_from_parts(data, digits, sig) * scale).cast(MONEY)


def hex_parts(c: str) -> tuple[Column, Column]:
    """Digits and significant digits of a hex column, to compute once in a lower projection."""
    digits = hex_digits(c)
    return digits, _significant(digits)


def token_amount(data: Column | str, decimals: int = 6) -> Column:
    """Payload base units divided by 10^decimals, exact, as decimal(38,6).

    Tokens of more than 6 decimals are refused: the ledger's amounts could not hold their fractions.
    """
    if decimals > 6:
        raise ValueError(f"amounts keep 6 decimals, the token has {decimals}")
    scale = F.lit(Decimal(1).scaleb(-decimals))
    return (base_units(data) * scale).cast(MONEY)


def topic_address(topics: Column | str, index: int) -> Column:
    """``0x`` + the last 40 characters of topic ``index`` (0-based); NULL when missing."""
    topic = F.get(_col(topics), index)
    return F.when(topic.isNotNull(), F.concat(F.lit("0x"), F.substring(topic, -40, 40)))


def utc_date_of_seconds(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return utc_date_of_seconds(F.unix_seconds(_col(ts)))
