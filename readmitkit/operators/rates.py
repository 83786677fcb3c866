"""Rate and share tables.

``rate_table`` is the one operator behind every cohort report: group by some
keys, count rows and positives, and derive the rate.  ``share_table`` counts
rows per key and divides by the total of an enclosing group.  Both are plain
grouped aggregations, planned with a map-side partial step, so a hot key is
reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readmitkit.functions.rounding import pct_half_up


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_table(df: DataFrame, keys: list, hit, total_name: str = "total",
               hits_name: str = "readmit_30", rate_name: str = "readmit_rate",
               extra_aggs: list[Column] | None = None) -> DataFrame:
    """``(keys, total, hits, rate)`` with the rate as a half-up percentage.

    ``hit`` is a 0/1 (or boolean) column; a null hit counts as 0.
    """
    h = _col(hit)
    aggs = [F.count(F.lit(1)).alias(total_name),
            F.sum(F.coalesce(h.cast("long"), F.lit(0))).alias(hits_name)]
    aggs += list(extra_aggs or [])
    out = df.groupBy(*keys).agg(*aggs)
    return out.withColumn(rate_name, pct_half_up(hits_name, total_name))


def share_table(df: DataFrame, keys: list[str], within: list[str], count_name: str = "count",
                share_name: str = "pct") -> DataFrame:
    """Row count per key and its half-up percentage of the ``within`` group.

    The enclosing totals come from a second aggregate over the (already
    small) counts, joined back on the ``within`` keys; adaptive execution
    broadcasts it when its measured size is small.  No window has to hold a
    whole group in one task.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    totals = counts.groupBy(*within).agg(F.sum(count_name).alias("__group_total"))
    return (attach_group_totals(counts, totals, within)
            .withColumn(share_name, pct_half_up(count_name, "__group_total"))
            .drop("__group_total"))


def attach_group_totals(rows: DataFrame, totals: DataFrame, within: list[str]) -> DataFrame:
    """Join per-group totals onto rows by the ``within`` keys (null-safe).

    With no keys the totals are a single row (a global aggregate), which is
    broadcast and joined on a constant key.
    """
    if not within:
        left = rows.withColumn("__all", F.lit(1))
        right = F.broadcast(totals.withColumn("__all", F.lit(1)))
        return left.join(right, on="__all", how="inner").drop("__all")
    renamed = totals
    for k in within:
        renamed = renamed.withColumnRenamed(k, f"__g_{k}")
    cond = [rows[k].eqNullSafe(renamed[f"__g_{k}"]) for k in within]
    joined = rows.join(renamed, on=cond, how="inner")
    return joined.drop(*[f"__g_{k}" for k in within])
