"""Keeping one row per key.

Two rules pick one encounter per patient: the longest stay (cleaning) and
the latest encounter (patient fact).  Both are a grouped aggregation that
keeps the row with the greatest ordering tuple (``max_by``), not a window.
An aggregation runs a partial step inside each task before the shuffle, so
a key that holds a large share of all rows (such as the placeholder patient
number for unidentified registrations) is reduced to one row per task
instead of being sent whole to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_key(*parts) -> Column:
    """An ordering tuple; compare as a struct, field by field."""
    return F.struct(*[_col(p).alias(f"k{i}") for i, p in enumerate(parts)])


def nulls_lowest(c) -> list[Column]:
    """Ordering parts that rank a null below every value of ``c``."""
    col = _col(c)
    return [col.isNotNull(), col]


def keep_one_per_key(df: DataFrame, key: str | list[str], ordering: Column,
                     columns: list[str] | None = None) -> DataFrame:
    """For each key, the row whose ``ordering`` is greatest.

    ``ordering`` must be a total order within a key (end it with a unique
    column) so that the result is deterministic.  Returns the key columns
    followed by ``columns`` (default: all other columns).
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = columns if columns is not None else [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in payload]), ordering).alias("__row")))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in payload])


def keep_winning_rows(df: DataFrame, key: str, ordering: Column, row_id: str,
                      columns: list[str] | None = None, n_rows: str | None = None) -> DataFrame:
    """As ``keep_one_per_key``, for wide rows that ``row_id`` tells apart within a key.

    Winners are picked from the few columns that ``ordering`` needs, and whole
    rows are then looked up by hash, so those that lose are never sorted.  Whole
    rows are shuffled once, by ``row_id``.  ``df`` is read twice and should be a
    stored table or a projection of one.  ``n_rows`` names a column for the number
    of rows of each key.
    """
    payload = columns if columns is not None else [c for c in df.columns if c != key]
    counted = [n_rows] if n_rows else []
    best = df.groupBy(F.col(key).alias("__key")).agg(
        F.max_by(row_id, ordering).alias("__id"), *[F.count("*").alias(name) for name in counted])
    # Keys are compared after the lookup: as a part of it, they would change how rows are dealt.
    same_key = F.coalesce(F.col(key) == F.col("__key"), F.col(key).isNull() & F.col("__key").isNull())
    won = df.join(best.hint("shuffle_hash"), (F.col(row_id) == F.col("__id")) & same_key, "inner")
    # A winning row may have been sent more than once.
    copies = Window.partitionBy(row_id, key).orderBy(row_id)
    return won.withColumn("__copy", F.row_number().over(copies)).where("__copy = 1").select(key, *payload, *counted)
