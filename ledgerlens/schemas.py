"""Declared schemas of every input and of the stored ledger tables.

Nothing is inferred: raw logs, seeds and the decoded table are always read
with these types, so a malformed file fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 6)

RAW_LOG_COLUMNS = (
    "address",
    "topics",
    "data",
    "blockNumber",
    "blockHash",
    "timeStamp",
    "gasPrice",
    "gasUsed",
    "logIndex",
    "transactionHash",
    "transactionIndex",
)

RAW_LOGS = T.StructType(
    [
        T.StructField(name, T.ArrayType(T.StringType()) if name == "topics" else T.StringType())
        for name in RAW_LOG_COLUMNS
    ]
)

WALLET_LABELS = T.StructType(
    [T.StructField("address", T.StringType()), T.StructField("label", T.StringType())]
)

OPENING_BALANCES = T.StructType(
    [T.StructField("address", T.StringType()), T.StructField("balance", MONEY)]
)

DECODED = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("transfer_date", T.DateType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("log_index", T.LongType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("is_mint", T.BooleanType()),
        T.StructField("is_burn", T.BooleanType()),
    ]
)
DECODED_COLUMNS = tuple(f.name for f in DECODED.fields)

TRANSFERS = T.StructType(
    [
        T.StructField("transfer_id", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_timestamp", T.TimestampType()),
        T.StructField("transfer_date", T.DateType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("log_index", T.IntegerType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("is_mint", T.BooleanType()),
        T.StructField("is_burn", T.BooleanType()),
        T.StructField("transfer_type", T.StringType()),
    ]
)
TRANSFER_COLUMNS = tuple(f.name for f in TRANSFERS.fields)
