"""Approximate reports in bounded memory.

* ``approx_distinct_patients``: HyperLogLog++ (``approx_count_distinct``)
  per age band and overall, in one scan with ``rollup``.  A relative
  standard deviation of 1% keeps every estimate well inside 5%.
* ``approx_stay_quantiles``: ``percentile_approx`` per outcome and measure
  (a quantile sketch per group; rank error at most 1/10000 of the group).
* ``approx_top_diagnoses``: heavy hitters with ``approx_top_k``, whose sketch
  tracks a fixed number of codes in each task and merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmitkit.schema import PLACEHOLDER
from readmitkit.sources.tables import distinct_encounters, read_encounters

DISTINCT_RSD = 0.01
QUANTILES = [0.25, 0.5, 0.75, 0.9]
QUANTILE_ACCURACY = 10000
STAY_MEASURES = ["time_in_hospital", "num_lab_procedures"]
HEAVY_HITTER_COUNTERS = 10_000
TOP_CODES = 20


def distinct_patients_by(df: DataFrame, group: str = "age", rsd: float = DISTINCT_RSD) -> DataFrame:
    out = (df.rollup(group)
           .agg(F.approx_count_distinct("patient_nbr", rsd).alias("patients_est"),
                F.grouping(group).alias("__total")))
    return out.select(F.when(F.col("__total") == 1, F.lit("ALL")).otherwise(F.col(group)).alias(group),
                      F.col("patients_est").cast("long").alias("patients_est"))


def group_quantiles(df: DataFrame, group: str, measures: list[str], qs=QUANTILES,
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(group, measure, q, value)`` for every group, measure and q (null when no values)."""
    long = df.select(group, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("int").alias("v")) for m in measures])))
    sketch = long.groupBy(group, "measure").agg(F.percentile_approx("v", qs, accuracy).alias("__qs"))
    return sketch.select(group, "measure", F.inline(F.array(*[
        F.struct(F.lit(q).alias("q"), F.col("__qs").getItem(i).alias("value"))
        for i, q in enumerate(qs)])))


def heavy_hitters(codes: DataFrame, column: str, k: int = HEAVY_HITTER_COUNTERS,
                  top: int = TOP_CODES) -> DataFrame:
    """At most ``top`` codes with estimated counts, largest first; ``k`` codes are tracked at a time."""
    found = codes.agg(F.expr(f"approx_top_k(`{column}`, {top}, {k})").alias("found")).select(F.inline("found"))
    return found.toDF("code", "count_est").orderBy(F.desc("count_est"), "code")


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    # Distinct counts ignore repeated rows, so no deduplication is needed.
    return distinct_patients_by(read_encounters(spark, data_dir).select("age", "patient_nbr"))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = distinct_encounters(read_encounters(spark, data_dir), ["readmitted", *STAY_MEASURES])
    return group_quantiles(enc, "readmitted", STAY_MEASURES)


def approx_top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = distinct_encounters(read_encounters(spark, data_dir), ["diag_1"])
    codes = enc.where(F.col("diag_1").isNotNull() & (F.col("diag_1") != PLACEHOLDER))
    return heavy_hitters(codes, "diag_1")
