"""Where minted tokens can have gone: chains of transfers forward in time."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import ZERO_ADDRESS
from ledgerlens.session import run_dir

ARRIVALS = "wallet_address string, first_block long"


def trace_minted_funds(transfers: DataFrame, zero_address: str = ZERO_ADDRESS) -> DataFrame:
    """Per address that minted tokens can have reached: fewest transfers, and the earliest block.

    Round ``k`` finds the addresses that a chain of ``k`` transfers reaches in an earlier block
    than any shorter chain did. Only these are written, and only they pass tokens on in the next
    round, so the search ends when no arrival improves. An address is first reached in the
    round that equals its shortest chain.

    The rounds lie in the cluster's shared folder. Spark knows the size of each before it
    plans the next: while few addresses improve, they go to the transfers, which are not shuffled.
    """
    spark, out = transfers.sparkSession, run_dir(transfers.sparkSession, "minted")
    edges = (
        transfers.where((F.col("amount") > 0) & (F.col("to_address") != zero_address) & F.col("from_address").isNotNull())
        .select("from_address", "to_address", "block_number")
        .where(F.col("block_number").isNotNull())
        .distinct()
    )
    edges.write.parquet(f"{out}/transfers")
    edges = spark.read.schema(edges.schema).parquet(f"{out}/transfers")
    minted, passed_on = edges.where(F.col("from_address") == zero_address), edges.where(F.col("from_address") != zero_address)

    arrivals = minted
    for hops in count(1):
        reached = arrivals.groupBy(F.col("to_address").alias("wallet_address")).agg(F.min("block_number").alias("first_block"))
        if hops > 1:
            new, known = reached.alias("new"), _reached(spark, out).alias("known")
            no_later = (F.col("new.wallet_address") == F.col("known.wallet_address")) & (F.col("known.first_block") <= F.col("new.first_block"))
            reached = new.join(known, no_later, "left_anti")
        reached.write.parquet(f"{out}/reached/hops={hops}")
        front = spark.read.schema(ARRIVALS).parquet(f"{out}/reached/hops={hops}")
        if front.isEmpty():
            break
        onward = (F.col("from_address") == F.col("wallet_address")) & (F.col("block_number") >= F.col("first_block"))
        arrivals = passed_on.join(front, onward).select("to_address", "block_number")
    return _reached(spark, out).groupBy("wallet_address").agg(F.min("hops").alias("hops"), F.min("first_block").alias("first_block"))


def _reached(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(f"{ARRIVALS}, hops int").parquet(f"{out}/reached")
