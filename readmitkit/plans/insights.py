"""Intervention flags and dashboard tables over the encounter fact.

``dashboard_slices`` computes count and rate for eight dimensions in one
pass: every fact row becomes eight ``(dimension, value)`` records inside its
task and a single grouped aggregation (with map-side partial aggregation)
sums them, so the fact is scanned once and the shuffle holds only one record
per (dimension, value) and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmitkit.functions.codes import flag, med_band
from readmitkit.operators.rates import rate_table
from readmitkit.plans.features import HIGH_UTILIZER_VISITS
from readmitkit.plans.warehouse import fact_rows
from readmitkit.sources.tables import distinct_encounters, read_encounters

POLYPHARMACY_MEDICATIONS = 15

# Fact columns the dashboard slices read.
SLICE_COLUMNS = ["diag_1_category", "age", "medical_specialty", "discharge_group", "total_visits_prior",
                 "time_in_hospital", "a1c_tested", "med_change_flag", "readmit_30"]


def dashboard_dimensions() -> list[tuple[str, F.Column]]:
    """Dashboard dimensions and the fact column (or expression) giving their value."""
    return [
        ("diagnosis", F.col("diag_1_category")),
        ("age", F.col("age")),
        ("specialty", F.col("medical_specialty")),
        ("discharge", F.col("discharge_group")),
        ("high_utilizer", flag(F.col("total_visits_prior") >= HIGH_UTILIZER_VISITS).cast("string")),
        ("stay_days", F.col("time_in_hospital").cast("string")),
        ("a1c_tested", F.col("a1c_tested").cast("string")),
        ("med_change", F.col("med_change_flag")),
    ]


def flags_for(enc: DataFrame) -> DataFrame:
    prior = flag(F.col("number_inpatient") >= 1)
    poly = flag(F.col("num_medications") >= POLYPHARMACY_MEDICATIONS)
    return enc.select("encounter_id", prior.alias("prior_inpatient_flag"),
                      poly.alias("polypharmacy_flag"),
                      flag((prior == 1) | (poly == 1)).alias("any_flag"))


def risk_matrix(fact: DataFrame) -> DataFrame:
    keyed = fact.select("utilization_tier", med_band("num_medications").alias("med_band"), "readmit_30")
    return rate_table(keyed, ["utilization_tier", "med_band"], "readmit_30")


def slices(fact: DataFrame, dimensions=None) -> DataFrame:
    dimensions = dimensions if dimensions is not None else dashboard_dimensions()
    records = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value"))
                        for name, value in dimensions])
    long = fact.select(F.inline(records), "readmit_30")
    return rate_table(long, ["dimension", "value"], "readmit_30")


def intervention_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = distinct_encounters(read_encounters(spark, data_dir), ["number_inpatient", "num_medications"])
    return flags_for(enc)


def dashboard_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_matrix(fact_rows(spark, data_dir, ["utilization_tier", "num_medications", "readmit_30"]))


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return slices(fact_rows(spark, data_dir, SLICE_COLUMNS))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

def _fact_sql() -> str:
    from readmitkit.plans.warehouse import STAGING_SQL_CTE
    return STAGING_SQL_CTE


_RATE = "CAST(((20000 * SUM(readmit_30) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DOUBLE)"

INTERVENTION_FLAGS_SQL = """
WITH e AS (SELECT DISTINCT encounter_id, number_inpatient, num_medications FROM encounters)
SELECT encounter_id,
  CASE WHEN number_inpatient >= 1 THEN 1 ELSE 0 END AS prior_inpatient_flag,
  CASE WHEN num_medications >= 15 THEN 1 ELSE 0 END AS polypharmacy_flag,
  CASE WHEN number_inpatient >= 1 OR num_medications >= 15 THEN 1 ELSE 0 END AS any_flag
FROM e"""

DASHBOARD_RISK_MATRIX_SQL = f"""WITH {_fact_sql()}
SELECT utilization_tier,
  CASE WHEN num_medications IS NULL THEN 'Unknown' WHEN num_medications >= 15 THEN '15+' ELSE '<15' END AS med_band,
  COUNT(*) AS total, CAST(SUM(readmit_30) AS BIGINT) AS readmit_30, {_RATE} AS readmit_rate
FROM stg GROUP BY 1, 2"""
