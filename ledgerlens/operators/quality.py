"""Data-quality checks over the ledger and its models.

Each ``check_*`` returns the offending rows; zero rows is a pass. The full
report runs every declared check but reads each model once: all NULL and
row-level assertions of a model become ``count_if`` columns of a single
aggregate, and each uniqueness check is one grouped count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlens.config import ZERO_ADDRESS
from ledgerlens.schemas import TRANSFER_COLUMNS

TRANSFER_TYPES = ("mint", "burn", "transfer")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring on more than one row, with ``n_records``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("long").alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_not_null_columns(transfers: DataFrame, columns: Sequence[str] = TRANSFER_COLUMNS) -> DataFrame:
    """One row per (row, column) that is NULL, with the row's id, hash and log index.

    One scan: each row emits the names of its NULL columns and is exploded.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return transfers.select(
        F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name"),
        "transfer_id",
        "tx_hash",
        F.col("log_index").cast("int").alias("log_index"),
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str] = TRANSFER_TYPES) -> DataFrame:
    """Non-NULL values outside ``values`` with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("long").alias("n_records"))
    )


def _negative_amount() -> Column:
    return F.col("amount") < 0


def _bad_mint() -> Column:
    return F.col("is_mint") & F.coalesce(F.col("from_address") != F.lit(ZERO_ADDRESS), F.lit(True))


def _bad_burn() -> Column:
    return F.col("is_burn") & F.coalesce(F.col("to_address") != F.lit(ZERO_ADDRESS), F.lit(True))


def _mint_and_burn() -> Column:
    return F.col("is_mint") & F.col("is_burn")


def bad_address(c: Column | str) -> Column:
    """Length other than 42 or a first two characters other than ``0x``; NULL passes."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.length(c) != 42) | (F.substring(c, 1, 2) != F.lit("0x"))


def bad_tx_hash(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (F.length(c) != 66) | (F.substring(c, 1, 2) != F.lit("0x"))


def check_non_negative(transfers: DataFrame) -> DataFrame:
    return transfers.where(_negative_amount()).select("transfer_id", "tx_hash", "log_index", "amount")


def check_mint_source(transfers: DataFrame) -> DataFrame:
    return transfers.where(_bad_mint()).select("transfer_id", "tx_hash", "from_address", "is_mint")


def check_burn_target(transfers: DataFrame) -> DataFrame:
    return transfers.where(_bad_burn()).select("transfer_id", "tx_hash", "to_address", "is_burn")


def check_not_mint_and_burn(transfers: DataFrame) -> DataFrame:
    return transfers.where(_mint_and_burn()).select(
        "transfer_id", "tx_hash", "from_address", "to_address", "is_mint", "is_burn"
    )


def check_address_format(transfers: DataFrame) -> DataFrame:
    """One row per bad side; both sides are checked in one scan."""
    sides = F.array(
        F.struct(F.lit("from_address").alias("column_name"), F.col("from_address").alias("bad_value")),
        F.struct(F.lit("to_address").alias("column_name"), F.col("to_address").alias("bad_value")),
    )
    return (
        transfers.select("transfer_id", "tx_hash", F.inline(sides))
        .where(F.coalesce(bad_address("bad_value"), F.lit(False)))
        .select("transfer_id", "tx_hash", "column_name", "bad_value")
    )


def check_tx_hash_format(transfers: DataFrame) -> DataFrame:
    return transfers.where(F.coalesce(bad_tx_hash("tx_hash"), F.lit(False))).select(
        "transfer_id", "tx_hash", F.length("tx_hash").cast("int").alias("actual_length")
    )


# Row-level assertions on transfers: (check name, failing-row predicate, rows per failing row).
def _transfer_assertions() -> list[tuple[str, Column]]:
    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("int")

    return [
        ("non_negative_amounts", flag(_negative_amount())),
        ("mint_source", flag(_bad_mint())),
        ("burn_target", flag(_bad_burn())),
        ("not_mint_and_burn", flag(_mint_and_burn())),
        ("address_format", flag(bad_address("from_address")) + flag(bad_address("to_address"))),
        ("tx_hash_format", flag(bad_tx_hash("tx_hash"))),
    ]


# The declared checks per model: unique columns and not-NULL columns.
DECLARED_CHECKS: dict[str, dict[str, tuple[str, ...]]] = {
    "transfers": {"unique": ("transfer_id",), "not_null": TRANSFER_COLUMNS},
    "daily_transfer_summary": {
        "unique": (),
        "not_null": ("transfer_date", "transfer_type", "daily_tx_count", "daily_volume"),
    },
    "supply_changes": {"unique": ("transfer_date",), "not_null": ("transfer_date", "running_total_supply")},
    "daily_supply_metrics": {"unique": ("transfer_date",), "not_null": ("transfer_date", "running_total_supply")},
    "wallet_activity": {"unique": ("wallet_address",), "not_null": ("wallet_address", "total_tx_count")},
    "wallet_concentration": {"unique": ("wallet_address",), "not_null": ("wallet_address", "balance_rank")},
    "dim_wallets": {"unique": ("wallet_address",), "not_null": ("wallet_address", "wallet_label")},
    "daily_transfer_metrics": {"unique": ("transfer_date",), "not_null": ("transfer_date", "total_tx_count")},
    "large_transactions": {"unique": ("transfer_id",), "not_null": ("transfer_id", "amount")},
}


def _row(model: str, check: str, column: str, failures: Column) -> list[Column]:
    return [
        F.lit(model).alias("model"),
        F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"),
        failures.cast("long").alias("failures"),
    ]


def _model_checks(model: str, df: DataFrame) -> list[DataFrame]:
    spec = DECLARED_CHECKS[model]
    measures: list[tuple[str, str, Column]] = []
    for column in spec["not_null"]:
        measures.append(("not_null", column, F.count_if(F.col(column).isNull())))
    if model == "transfers":
        for name, predicate in _transfer_assertions():
            measures.append((name, "", F.sum(predicate)))
    one_pass = df.agg(*[F.coalesce(expr, F.lit(0)).cast("long").alias(f"m{i}") for i, (_, _, expr) in enumerate(measures)])
    stacked = one_pass.select(
        F.inline(
            F.array(
                *[
                    F.struct(*_row(model, check, column, F.col(f"m{i}")))
                    for i, (check, column, _) in enumerate(measures)
                ]
            )
        )
    )
    frames = [stacked]
    for column in spec["unique"]:
        frames.append(check_unique(df, column).agg(*_row(model, "unique", column, F.count(F.lit(1)))))
    if model == "transfers":
        bad_types = check_accepted_values(df, "transfer_type")
        frames.append(bad_types.agg(*_row(model, "accepted_values", "transfer_type", F.count(F.lit(1)))))
    return frames


def quality_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared check: model, check, column, failures and passed."""
    frames: list[DataFrame] = []
    for model in DECLARED_CHECKS:
        frames.extend(_model_checks(model, models[model]))
    report = frames[0]
    for frame in frames[1:]:
        report = report.unionByName(frame)
    return report.select("model", "check_name", "column_name", "failures", (F.col("failures") == 0).alias("passed"))


def write_checked(model: str, df: DataFrame, path: str) -> tuple[int, int]:
    """Write a build of ``model`` to ``path``; return its number of rows and of declared checks that fail on it.

    Rows and NULLs are counted while the build is written. Only uniqueness needs a second look,
    at the key column of the written files.
    """
    spec = DECLARED_CHECKS[model]
    seen = Observation()
    nulls = {f"null_{column}": F.count_if(F.col(column).isNull()) for column in spec["not_null"]}
    df.observe(seen, F.count(F.lit(1)).alias("rows"), *(count.alias(name) for name, count in nulls.items())).write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    repeated = sum(not check_unique(written, column).isEmpty() for column in spec["unique"])
    counts = seen.get
    return counts["rows"], repeated + sum(counts[name] > 0 for name in nulls)
