"""Data-quality checks of the preprocessed table.

Each check reports ``(check, observed, expected, passed)`` or the counts it
is about, so a pipeline can store and alert on them.  They read the
preprocessed rows lazily; counts are single aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmitkit.operators.rates import share_table
from readmitkit.plans.cleaning import preprocessed_rows as published_rows
from readmitkit.schema import PLACEHOLDER
from readmitkit.sources.tables import read_encounters

PLACEHOLDER_COLUMNS = ["race", "medical_specialty", "diag_1_cat", "diag_2_cat", "diag_3_cat"]

# Columns that must be absent from, and present in, the preprocessed table.
EXPECTED_ABSENT = ["encounter_id", "patient_nbr", "weight", "payer_code", "citoglipton", "examide"]
EXPECTED_PRESENT = ["diag_1_cat", "diag_2_cat", "diag_3_cat", "readmit_30"]

CRITICAL_COLUMNS = [("race", "race_nulls"), ("gender", "gender_nulls"),
                    ("medical_specialty", "specialty_nulls"), ("diag_1_cat", "diag1_nulls"),
                    ("readmit_30", "target_nulls")]


def no_placeholders(pre: DataFrame) -> DataFrame:
    cond = None
    for c in PLACEHOLDER_COLUMNS:
        term = F.col(c) == PLACEHOLDER
        cond = term if cond is None else (cond | term)
    return pre.agg(F.count_if(cond).alias("observed")).select(
        F.lit("no_placeholders").alias("check"), "observed", F.lit(0).cast("long").alias("expected"),
        (F.col("observed") == 0).alias("passed"))


def dedup_counts(pre: DataFrame, raw: DataFrame) -> DataFrame:
    rows = pre.agg(F.count(F.lit(1)).alias("rows"))
    ref = raw.agg(F.count_distinct("encounter_id").alias("encounters"),
                  F.count_distinct("patient_nbr").alias("patients"))
    both = rows.withColumn("__k", F.lit(1)).join(F.broadcast(ref.withColumn("__k", F.lit(1))), "__k")
    return both.select(F.inline(F.array(
        F.struct(F.lit("fewer_rows_than_raw").alias("check"), F.col("rows").alias("observed"),
                 F.col("encounters").alias("expected"), (F.col("rows") < F.col("encounters")).alias("passed")),
        F.struct(F.lit("at_most_one_per_patient").alias("check"), F.col("rows").alias("observed"),
                 F.col("patients").alias("expected"), (F.col("rows") <= F.col("patients")).alias("passed")),
    )))


def schema_contract(spark: SparkSession, columns: list[str]) -> DataFrame:
    present = set(columns)
    rows = [(c, False, c in present, (c in present) is False) for c in EXPECTED_ABSENT]
    rows += [(c, True, c in present, (c in present) is True) for c in EXPECTED_PRESENT]
    return spark.createDataFrame(rows, "column_name string, expected_present boolean, "
                                       "present boolean, passed boolean")


def critical_nulls(pre: DataFrame) -> DataFrame:
    return pre.agg(*[F.count_if(F.col(c).isNull()).alias(a) for c, a in CRITICAL_COLUMNS])


def target_balance(pre: DataFrame) -> DataFrame:
    return share_table(pre, ["readmit_30"], [], "cnt", "pct").orderBy("readmit_30")


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def preprocessed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preprocessed table of the current input, as published."""
    return published_rows(spark, data_dir)


def check_no_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return no_placeholders(preprocessed_rows(spark, data_dir))


def check_dedup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_counts(preprocessed_rows(spark, data_dir), read_encounters(spark, data_dir))


def check_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only the output schema is inspected: nothing is computed.
    return schema_contract(spark, preprocessed_rows(spark, data_dir).columns)


def check_critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return critical_nulls(preprocessed_rows(spark, data_dir))


def check_target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_balance(preprocessed_rows(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

def _pre() -> str:
    from readmitkit.plans.cleaning import PREPROCESSED_SQL_CTE
    return PREPROCESSED_SQL_CTE


CHECK_NO_PLACEHOLDERS_SQL = f"""WITH {_pre()},
o AS (SELECT COUNT(*) FILTER (WHERE race = '?' OR medical_specialty = '?' OR diag_1_cat = '?'
        OR diag_2_cat = '?' OR diag_3_cat = '?') AS observed FROM pre)
SELECT 'no_placeholders' AS "check", observed, CAST(0 AS BIGINT) AS expected, observed = 0 AS passed FROM o"""

CHECK_DEDUP_COUNT_SQL = f"""WITH {_pre()},
r AS (SELECT COUNT(*) AS n FROM pre),
s AS (SELECT COUNT(DISTINCT encounter_id) AS enc, COUNT(DISTINCT patient_nbr) AS pat FROM encounters)
SELECT 'fewer_rows_than_raw' AS "check", n AS observed, enc AS expected, n < enc AS passed FROM r, s
UNION ALL SELECT 'at_most_one_per_patient', n, pat, n <= pat FROM r, s"""

CHECK_SCHEMA_CONTRACT_SQL = """
SELECT * FROM (VALUES
  ('encounter_id', false, false, true), ('patient_nbr', false, false, true),
  ('weight', false, false, true), ('payer_code', false, false, true),
  ('citoglipton', false, false, true), ('examide', false, false, true),
  ('diag_1_cat', true, true, true), ('diag_2_cat', true, true, true),
  ('diag_3_cat', true, true, true), ('readmit_30', true, true, true))
  AS t(column_name, expected_present, present, passed)"""

CHECK_CRITICAL_NULLS_SQL = f"""WITH {_pre()}
SELECT COUNT(*) FILTER (WHERE race IS NULL) AS race_nulls,
  COUNT(*) FILTER (WHERE gender IS NULL) AS gender_nulls,
  COUNT(*) FILTER (WHERE medical_specialty IS NULL) AS specialty_nulls,
  COUNT(*) FILTER (WHERE diag_1_cat IS NULL) AS diag1_nulls,
  COUNT(*) FILTER (WHERE readmit_30 IS NULL) AS target_nulls
FROM pre"""

CHECK_TARGET_BALANCE_SQL = f"""WITH {_pre()},
c AS (SELECT readmit_30, COUNT(*) AS cnt FROM pre GROUP BY readmit_30)
SELECT readmit_30, cnt, CAST(((20000 * cnt + SUM(cnt) OVER ()) // (2 * SUM(cnt) OVER ())) / 100.0 AS DOUBLE) AS pct
FROM c ORDER BY readmit_30"""
