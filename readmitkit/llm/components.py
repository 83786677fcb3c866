"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readmitkit.session import checkpoint_dir


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest one (or to itself)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = (links.join(least, "a").where("b > least")
              .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return others.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its smallest node.

    ``links`` has two columns of the same ordered type.  Links are turned into
    stars around ever smaller centres, in rounds whose number grows with the
    logarithm of the longest path.  Every round is written to the checkpoint
    folder, so that a lost executor costs one round at most.  Links of a node
    to itself are ignored, and a smallest node is returned too.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    now = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
           .where("a <> b").distinct().checkpoint())
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        now = _smaller_to_smallest(_larger_to_smallest(now)).checkpoint()
    members = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(centres)
