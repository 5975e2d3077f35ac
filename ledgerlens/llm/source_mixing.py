"""Mixing document sources to target weights by the Sainte-Laguë method.

Each source gets a target number of words from its weight, at most ``most_passes``
times what it has. The mix is then dealt out in blocks of equally many words: the
highest quotients ``votes / (2k + 1)`` win a block each, first among sources, then
among the shards of each source. A shard's documents lie in a seeded random order,
and its blocks are taken from the start of that order, again from the start when
the shard is used up.

A source that holds a third of all rows is spread over shards of about
``SHARD_ROWS`` documents, so no task orders more than that. Only quotas are
computed per block count, never a row per block.

Defined results for odd input: NULL text has no words; NULL is a source of its own,
last in order; rows that repeat an id are separate documents; an empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged
from ledgerlens.llm.text import word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 100
SHARD_ROWS = 10_000
SEED = 17


def sainte_lague(cells: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Add ``quota``: how many of the group's ``seats`` each cell wins by its ``votes``.

    ``by`` names the groups and ``order`` breaks ties inside one. A divisor that deals out
    all seats differs from votes / seats by at most half a seat per cell, so only the seats
    in that margin are ranked; those below it are certain.
    """
    group = Window.partitionBy(*by)
    cells = cells.withColumns({"_votes": F.sum("votes").over(group), "_cells": F.count("*").over(group)})
    share = F.col("votes") / F.when(F.col("_votes") > 0, F.col("_votes")).otherwise(1)
    certain = F.greatest(F.floor(share * (F.col("seats") - F.col("_cells") / 2) - 0.5), F.lit(0)).cast("long")
    possible = F.floor(share * (F.col("seats") + F.col("_cells") / 2) + 1.5).cast("long")
    cells = cells.withColumns({"_certain": certain, "_possible": possible})
    cells = cells.withColumn("_open", F.col("seats") - F.sum("_certain").over(group))
    seats = cells.withColumn("_seat", F.explode(F.sequence("_certain", "_possible")))
    ranked = Window.partitionBy(*by).orderBy(F.desc(F.col("votes") / (2 * F.col("_seat") + 1)), *order, "_seat")
    won = (F.row_number().over(ranked) <= F.col("_open")) & (F.col("votes") > 0)
    kept = [c for c in cells.columns if not c.startswith("_")]
    seats = seats.withColumn("_won", won.cast("long"))
    return seats.groupBy(*kept, "_certain").agg((F.col("_certain") + F.sum("_won")).alias("quota")).drop("_certain")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most_passes: int = MOST_PASSES) -> DataFrame:
    """Add ``target`` to rows of (source, source_size): words by weight, capped, the excess shared again.

    Sources in order of name take the weights in turn. Sorted by how soon they reach their
    cap, the capped ones come first, and the first that stays below sets the level for the rest.
    """
    name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(name) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    rows = sources.withColumns({"_weight": weight, "_cap": most_passes * F.col("source_size"), "_all": F.sum("source_size").over(everything)})
    soonest = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    onwards = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.col("_all") - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    rows = rows.withColumn("_level", left / F.sum("_weight").over(onwards))
    below = F.when(F.col("_level") * F.col("_weight") < F.col("_cap"), F.col("_level"))
    level = F.first(below, ignorenulls=True).over(soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rows = rows.withColumn("_level", level)
    target = F.least(F.col("_cap").cast("double"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap").cast("double")))
    return rows.withColumn("target", target).drop("_weight", "_cap", "_all", "_level")


def _shard(doc_id: str, shards: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.col(shards))


def source_mix(docs: DataFrame, seed: int = SEED, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken (words the mix takes, repeats counted)."""
    sized = staged(docs.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))

    aimed = source_targets(sources).withColumn("votes", F.col("target"))
    all_words = F.sum("target").over(Window.partitionBy())
    seats = F.round(all_words / block_words).cast("long")
    quotas = sainte_lague(aimed.withColumn("seats", seats), [], ["source"]).drop("seats", "votes")
    quotas = staged(quotas, "mix-sources")

    same = sized["source"].eqNullSafe(quotas["source"])
    spread = sized.join(quotas, same).select(sized["*"], "source_size", "target", "quota", _shard("doc_id", "shards", seed).alias("shard"))
    shards = spread.groupBy("source", "shard", "quota").agg(F.sum("size").alias("shard_size"))
    shards = sainte_lague(
        shards.select("source", "shard", "shard_size", F.col("quota").alias("seats"), F.col("shard_size").alias("votes")), ["source"], ["shard"]
    )
    words = F.least(F.col("quota") * block_words, MOST_PASSES * F.col("shard_size"))
    shards = staged(shards.select(F.col("source").alias("of"), F.col("shard").alias("nth"), "shard_size", words.alias("words")), "mix-shards")

    dealt = spread.join(shards, spread["source"].eqNullSafe(shards["of"]) & (spread["shard"] == shards["nth"]))
    shuffled = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), "doc_id", "size")
    start = F.sum("size").over(shuffled.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    whole_passes = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    rest = F.col("words") - whole_passes * F.col("shard_size")
    part = F.greatest(F.least(rest - start, F.col("size")), F.lit(0))
    taken = (whole_passes * F.col("size") + part).cast("long")
    return dealt.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them: a row per pass.

    Documents stay whole: the one in which a shard's quota ends is taken once more if that
    comes nearer the quota than leaving it out.
    """
    copies = F.when(F.col("size") > 0, F.floor((2 * F.col("taken") + F.col("size")) / (2 * F.col("size")))).otherwise(0)
    mix = source_mix(docs.select("doc_id", "source", "text")).select(F.col("doc_id").alias("of"), copies.alias("copies")).where("copies > 0").dropDuplicates(["of"])
    rows = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("document"))
    taken = rows.join(mix, rows["document"]["doc_id"].eqNullSafe(mix["of"]))
    return taken.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*")
