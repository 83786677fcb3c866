"""Exact ranks and running totals at scale.

Exact ROC areas, ROC curves and exact-size stratified splits all need, for
each row, the total of some value over the rows that sort before it in its
group.  A window partitioned only by the group would put a whole group (for
example all scores of one model, or all rows of one class) into one task.

``running_totals`` avoids that with range buckets:

1. approximate quantiles of the ordering column give range-bucket bounds
   (a bounded-memory sketch; the bounds only affect balance, never the
   result), with more buckets for more rows;
2. per (group, bucket), totals are summed - a table of at most
   groups x buckets rows;
3. a window over that small table turns bucket totals into bucket offsets;
4. inside each (group, bucket) a window adds the running total of the rows
   before, and the offset of the bucket is added.

Each window partition then holds about ``ROWS_PER_BUCKET`` rows.  Rows
that compare equal always land in the same bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readmitkit.session import checkpoint_dir

MIN_BUCKETS = 64
ROWS_PER_BUCKET = 200_000


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Enough buckets that one holds about ``rows_per_bucket`` rows."""
    return max(MIN_BUCKETS, -(-rows // rows_per_bucket))


def range_buckets(df: DataFrame, order_col: str, buckets: int | None = None) -> DataFrame:
    """Add ``__bucket``: the index of the value range (from global quantiles) holding ``order_col``.

    The bounds are ``buckets - 1`` approximate quantiles (a bounded-memory
    sketch, collected as a short list of numbers); a binary search assigns
    each row.  Equal values always get the same bucket.
    """
    if buckets is None:
        buckets = bucket_count(df.count())
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.stat.approxQuantile(order_col, probs, 1.0 / (4 * buckets)) if probs else []
    # Without any value, a bound is still needed.
    splits = [float("-inf"), *sorted({float(b) for b in bounds if b is not None} or {0.0}), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="__x", outputCol="__bucket_d", handleInvalid="keep")
    with_x = df.withColumn("__x", F.col(order_col).cast("double"))
    return (bucketizer.transform(with_x)
            .withColumn("__bucket", F.col("__bucket_d").cast("int"))
            .drop("__x", "__bucket_d"))


def running_totals(df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str],
                   buckets: int | None = None, prefix: str = "before_",
                   tie_breakers: list[str] | None = None) -> DataFrame:
    """Add ``before_<v>``: the total of ``v`` over rows of the same group that
    sort strictly before the row.

    Rows sort by ``order_col`` (numeric, not null).  Without
    ``tie_breakers`` rows with equal ``order_col`` get the same totals; with
    them, rows sort by ``(order_col, *tie_breakers)``, which must then be
    unique within a group, and every row gets its own rank.  The number of
    range buckets grows with the row count unless ``buckets`` is given.
    """
    x = F.col(order_col).cast("double")
    with_bucket = range_buckets(df, order_col, buckets)

    keys = [*group_cols, "__bucket"]
    totals = with_bucket.groupBy(*keys).agg(*[F.sum(v).alias(f"__t_{v}") for v in value_cols])
    by_bucket = Window.partitionBy(*group_cols).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(f"__t_{v}").over(by_bucket), F.lit(0))
                                     .alias(f"__o_{v}") for v in value_cols])

    # Within a bucket: total of the rows that sort strictly before.
    if tie_breakers:
        before = Window.partitionBy(*keys).orderBy(x, *tie_breakers).rowsBetween(
            Window.unboundedPreceding, -1)
        within = [F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"__w_{v}") for v in value_cols]
    else:
        # Both frames share one partitioning and ordering, so they are
        # computed by a single window operator: (up to and including ties) - (ties).
        ordered = Window.partitionBy(*keys).orderBy(x)
        upto = ordered.rangeBetween(Window.unboundedPreceding, 0)
        ties = ordered.rangeBetween(0, 0)
        within = [(F.sum(v).over(upto) - F.sum(v).over(ties)).alias(f"__w_{v}") for v in value_cols]
    out = with_bucket.select("*", *within)
    out = out.join(offsets, on=keys, how="inner")
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"__o_{v}") + F.col(f"__w_{v}")).alias(f"{prefix}{v}") for v in value_cols])


def _stored_counts(counts: DataFrame) -> DataFrame:
    """Checkpoint the per-score counts: ranking reads them three times (row
    count, bucket bounds, totals), and each read would otherwise redo the
    join and aggregation that produced them."""
    checkpoint_dir(counts.sparkSession)
    return counts.checkpoint(eager=True)


def score_counts(scored: DataFrame, group_col: str, score_col: str, label_col: str) -> DataFrame:
    """``(group, score, pos, neg)``: labelled rows counted per distinct score."""
    y = F.col(label_col)
    return (scored.groupBy(group_col, score_col)
            .agg(F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias("pos"),
                 F.sum(F.when(y == 1, 0).otherwise(1)).cast("long").alias("neg")))


def exact_auc(scored: DataFrame, group_col: str = "model", score_col: str = "score",
              label_col: str = "y", buckets: int | None = None) -> DataFrame:
    """``(group, n_pos, n_neg, auc)``: exact area under the ROC curve.

    auc = P(score of a positive > score of a negative), ties counting one
    half, computed as a rank sum over distinct scores; null when a class is
    empty.  The numerator is summed in exact decimal arithmetic.
    """
    counts = _stored_counts(score_counts(scored, group_col, score_col, label_col))
    ranked = running_totals(counts, [group_col], score_col, ["neg"], buckets)
    term = (F.col("pos").cast("decimal(38,0)")
            * (F.lit(2) * F.col("before_neg") + F.col("neg")).cast("decimal(38,0)"))
    agg = ranked.groupBy(group_col).agg(
        F.sum("pos").cast("long").alias("n_pos"), F.sum("neg").cast("long").alias("n_neg"),
        F.sum(term).alias("__num2"))
    den = (F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("__num2").cast("double") / den)
    return agg.select(group_col, "n_pos", "n_neg", auc.alias("auc"))


def roc_points(scored: DataFrame, group_col: str = "model", score_col: str = "score",
               label_col: str = "y", buckets: int | None = None) -> DataFrame:
    """``(group, threshold, fpr, tpr)`` at every distinct score, plus the origin.

    At threshold s, fpr and tpr count the rows with score >= s.
    """
    counts = _stored_counts(score_counts(scored, group_col, score_col, label_col))
    ranked = running_totals(counts, [group_col], score_col, ["pos", "neg"], buckets)
    totals = counts.groupBy(group_col).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    pts = ranked.join(totals, on=group_col, how="inner")

    def rate(k: str, n: str) -> Column:
        return F.when(F.col(n) > 0, (F.col(n) - F.col(k)).cast("double") / F.col(n).cast("double"))

    curve = pts.select(group_col, F.col(score_col).cast("double").alias("threshold"),
                       rate("before_neg", "n_neg").alias("fpr"), rate("before_pos", "n_pos").alias("tpr"))
    origin = totals.select(group_col, F.lit(float("inf")).alias("threshold"),
                           F.when(F.col("n_neg") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("n_pos") > 0, F.lit(0.0)).alias("tpr"))
    return curve.unionByName(origin)
