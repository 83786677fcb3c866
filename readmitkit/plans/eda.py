"""Exploratory tables over the preprocessed and featured patient tables.

These are the numbers behind the exploratory charts: class counts, missing
percentages, the correlation matrix, risk by prior inpatient visits and a
generic readmission rate by one grouping column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmitkit.operators.stats import null_percentages, pairwise_correlation
from readmitkit.plans.cleaning import patient_rows
from readmitkit.plans.features import FEATURE_COLUMNS, add_features, prepared
from readmitkit.session import checkpoint_dir
from readmitkit.sources.tables import read_encounters

# The 20 numeric columns of the featured table.
NUMERIC_FEATURED = [
    "admission_type_id", "discharge_disposition_id", "admission_source_id", "time_in_hospital",
    "num_lab_procedures", "num_procedures", "num_medications", "number_outpatient",
    "number_emergency", "number_inpatient", "number_diagnoses", "readmit_30", *FEATURE_COLUMNS,
]

SMALLEST_VISIT_COUNTS = 6


def readmission_rate_by_group(df: DataFrame, group_col: str, target_col: str = "readmit_30") -> DataFrame:
    """``(group, readmit_rate, count, readmits)``; the rate is an unrounded fraction.

    Rows with a null group are dropped; sorted by group value.
    """
    return (df.where(F.col(group_col).isNotNull())
            .groupBy(group_col)
            .agg(F.sum(target_col).cast("long").alias("readmits"), F.count(F.lit(1)).alias("count"))
            .select(group_col, (F.col("readmits").cast("double") / F.col("count")).alias("readmit_rate"),
                    "count", "readmits")
            .orderBy(group_col))


def class_counts_of(df: DataFrame, target_col: str = "readmit_30") -> DataFrame:
    return df.groupBy(target_col).agg(F.count(F.lit(1)).alias("count")).orderBy(target_col)


def _featured(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir, "featured").drop("encounter_id")


def _preprocessed(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir, "preprocessed").drop("encounter_id")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_counts_of(_preprocessed(spark, data_dir))


def missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_percentages(_featured(spark, data_dir)).where(F.col("missing_pct") > 0)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of the numeric columns, which are stored first: each is used in many expressions.

    The collapse of rare specialties, which needs a pass of its own, changes none of these columns.
    """
    checkpoint_dir(spark)
    stored = add_features(patient_rows(read_encounters(spark, data_dir))).select(*NUMERIC_FEATURED).checkpoint()
    # A few small partitions would leave cores idle while each row becomes hundreds of pairs.
    tasks = max(stored.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    return pairwise_correlation(stored.repartition(tasks), NUMERIC_FEATURED)


def risk_by_inpatient_visits(spark: SparkSession, data_dir: str,
                             n: int = SMALLEST_VISIT_COUNTS) -> DataFrame:
    rates = readmission_rate_by_group(_featured(spark, data_dir), "number_inpatient")
    return rates.orderBy("number_inpatient").limit(n)


def rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return readmission_rate_by_group(_preprocessed(spark, data_dir), "medical_specialty")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

def _feat() -> str:
    from readmitkit.plans.features import FEATURED_SQL_CTE
    return FEATURED_SQL_CTE


def _pre() -> str:
    from readmitkit.plans.cleaning import PREPROCESSED_SQL_CTE
    return PREPROCESSED_SQL_CTE


CLASS_COUNTS_SQL = f"""WITH {_pre()}
SELECT readmit_30, COUNT(*) AS count FROM pre GROUP BY readmit_30 ORDER BY readmit_30"""


def _missing_percent_sql() -> str:
    from readmitkit.plans.cleaning import PREPROCESSED_COLUMNS
    cols = PREPROCESSED_COLUMNS + FEATURE_COLUMNS
    parts = [f"SELECT '{c}' AS column_name, CAST(100 AS DOUBLE) * COUNT(*) FILTER (WHERE {c} IS NULL) "
             f"/ COUNT(*) AS missing_pct FROM feat" for c in cols]
    return f"WITH {_feat()}, m AS (" + "\nUNION ALL ".join(parts) + ")\nSELECT * FROM m WHERE missing_pct > 0"


MISSING_PERCENT_SQL = _missing_percent_sql()

CORRELATION_MATRIX_SQL = f"WITH {_feat()}\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + (f"CASE WHEN COUNT(DISTINCT {a}) > 1 THEN 1.0::DOUBLE END" if a == b else
       f"CASE WHEN MIN({a}) FILTER ({b} IS NOT NULL) < MAX({a}) FILTER ({b} IS NOT NULL) AND "
       f"MIN({b}) FILTER ({a} IS NOT NULL) < MAX({b}) FILTER ({a} IS NOT NULL) "
       f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END") + " AS corr FROM feat"
    for a in NUMERIC_FEATURED for b in NUMERIC_FEATURED)

RISK_BY_INPATIENT_VISITS_SQL = f"""WITH {_feat()}
SELECT number_inpatient, CAST(SUM(readmit_30) AS DOUBLE) / COUNT(*) AS readmit_rate, COUNT(*) AS count,
  CAST(SUM(readmit_30) AS BIGINT) AS readmits
FROM feat WHERE number_inpatient IS NOT NULL GROUP BY number_inpatient ORDER BY number_inpatient LIMIT 6"""

RATE_BY_GROUP_SQL = f"""WITH {_pre()}
SELECT medical_specialty, CAST(SUM(readmit_30) AS DOUBLE) / COUNT(*) AS readmit_rate, COUNT(*) AS count,
  CAST(SUM(readmit_30) AS BIGINT) AS readmits
FROM pre WHERE medical_specialty IS NOT NULL GROUP BY medical_specialty ORDER BY medical_specialty"""
