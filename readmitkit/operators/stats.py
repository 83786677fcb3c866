"""Column statistics over wide tables.

``pairwise_correlation`` computes the Pearson correlation of every pair of
numeric columns over the rows where both are present (pairwise-complete).
Each input row is expanded into one small record per column pair, and the
records are aggregated per pair with the numerically stable co-moment aggregates (``regr_sxx``, ``regr_syy``, ``regr_sxy``).  The partial
aggregation inside each task leaves one record per pair and task, so the
shuffle is tiny however many rows there are; no pair of rows is ever formed.

``null_percentages`` counts nulls of every column in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairwise_correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(col_a, col_b, corr)`` for every ordered pair, diagonal included.

    ``corr`` is null when fewer than two rows have both values or when either
    column is constant on those rows.  Each row's values are put in one array
    and exploded twice, the second time from the first value's place on; the
    lower triangle is the mirror image.
    """
    values = F.array(*[F.col(c).cast("double") for c in columns])
    first = df.select(values.alias("values")).select("values", F.posexplode("values").alias("i", "a"))
    pairs = first.select("i", "a", F.posexplode(F.slice("values", F.col("i") + 1, len(columns))).alias("step", "b"))
    sums = (pairs.groupBy("i", "step")
            .agg(F.regr_count("b", "a").alias("n"), F.regr_sxx("b", "a").alias("sxx"),
                 F.regr_syy("b", "a").alias("syy"), F.regr_sxy("b", "a").alias("sxy")))
    names = F.array(*map(F.lit, columns))
    moments = sums.select(F.get(names, F.col("i")).alias("col_a"), F.get(names, F.col("i") + F.col("step")).alias("col_b"),
                          "n", "sxx", "syy", "sxy")
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    # A column with itself is exactly 1 (the quotient could miss by one ulp).
    corr = (F.when(defined & (F.col("col_a") == F.col("col_b")), F.lit(1.0))
            .when(defined, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    upper = moments.select("col_a", "col_b", corr.alias("corr"))
    lower = (upper.where(F.col("col_a") != F.col("col_b"))
             .select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr"))
    return upper.unionByName(lower)


def null_percentages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, missing_pct)`` = 100 * null cells / rows, for every column."""
    cols = columns if columns is not None else df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"),
                        (F.lit(100.0) * F.col(f"__n{i}") / F.col("__rows")).alias("missing_pct"))
               for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*entries)))
