"""Connected components of a large graph by repeated contraction.

In each round every node takes the label of its neighbour with the smallest hash, or
keeps its own if that is smaller; edges between nodes of one label vanish. Hashes
differ by round, so long chains shrink by a constant share each time. The labels of
all rounds are followed at the end. Every step is an aggregate or an equi-join on
tables in the shared folder; nothing but a row count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); component is its smallest node."""
    edges = staged(edges.select("a", "b").where("a <> b").distinct(), "graph-edges")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(rounds))
        ends = [F.struct(F.col(x).alias("node"), F.col(y).alias("near")) for x, y in ("ab", "ba")]
        both = edges.select(F.inline(F.array(*ends)))
        nearest = both.groupBy("node").agg(F.min(F.struct(F.xxhash64(seed, "near").alias("hash"), "near")).alias("least"))
        own = F.struct(F.xxhash64(seed, "node").alias("hash"), F.col("node").alias("near"))
        labels = staged(nearest.select("node", F.least("least", own)["near"].alias("label")), "graph-labels")
        rounds.append(labels)
        left, right = (labels.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")) for end in "ab")
        moved = edges.join(left, "a").join(right, "b").where("a_label <> b_label")
        edges = staged(moved.select(F.least("a_label", "b_label").alias("a"), F.greatest("a_label", "b_label").alias("b")).distinct(), "graph-edges")

    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # A node that no later round lists has reached its component's last label.
    final = rounds[0]
    for labels in rounds[1:]:
        step = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        final = final.join(step, "label", "left").select("node", F.coalesce("next", "label").alias("label"))
    final = staged(final, "graph-members") if len(rounds) > 1 else final
    smallest = staged(final.groupBy("label").agg(F.min("node").alias("component")), "graph-smallest")
    return final.join(smallest, "label").select("node", "component")
