"""Engineered features and the all-numeric model-ready table.

``add_features`` appends eight columns to the preprocessed table (52
columns in all); ``encoding_pipeline`` turns the featured table into numbers:
drugs as ordinals (No 0, Steady 1, Up 2, Down 3), three yes/no columns as
0/1, and eleven categorical columns one-hot encoded with the first level
(text order) dropped.  The one-hot levels are fitted in one aggregation and
kept in a ``PipelineModel`` so that new rows are encoded with the levels
seen in training (unseen levels give zeros).

``prepare_tables`` runs cleaning, features and encoding end to end and
stores the three tables; the cleaned layer is stored once and every later
table is derived from the stored copy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmitkit.functions.codes import flag
from readmitkit.functions.rounding import safe_fraction
from readmitkit.operators.encoders import FirstDroppedOneHot
from readmitkit.plans.cleaning import build_preprocessed, preprocessed_rows
from readmitkit.schema import FEATURE_DRUGS
from readmitkit.session import checkpoint_dir, path_in, workspace_dir
from readmitkit.sources.sinks import read_stored, replace_table
from readmitkit.sources.tables import read_encounters

FEATURE_COLUMNS = ["total_visits_prior", "med_change_count", "high_utilizer", "discharged_home",
                   "meds_per_day", "a1c_tested", "any_diabetes_diag", "complexity_score"]

ONE_HOT_COLUMNS = ["race", "age", "admission_type_id", "discharge_disposition_id",
                   "admission_source_id", "max_glu_serum", "a1cresult", "medical_specialty",
                   "diag_1_cat", "diag_2_cat", "diag_3_cat"]

# Ordinal codes of a drug status; anything else is 0.
DRUG_ORDINALS = {"No": 0, "Steady": 1, "Up": 2, "Down": 3}

# Yes/no columns and the value that means 1.
BINARY_COLUMNS = {"change": "Ch", "diabetesmed": "Yes", "gender": "Male"}

HIGH_UTILIZER_VISITS = 3


def total_visits_prior() -> F.Column:
    """Outpatient + inpatient + emergency visits of the prior year; null if any is null."""
    return F.col("number_outpatient") + F.col("number_inpatient") + F.col("number_emergency")


def med_change_count(drugs=FEATURE_DRUGS) -> F.Column:
    """How many drug columns are not exactly 'No' (a null counts)."""
    changed = F.lit(0)
    for d in drugs:
        changed = changed + flag(~F.col(d).eqNullSafe("No"))
    return changed.cast("int")


def high_utilizer() -> F.Column:
    return flag(total_visits_prior() >= HIGH_UTILIZER_VISITS)


def discharged_home() -> F.Column:
    return flag(F.col("discharge_disposition_id") == 1)


def meds_per_day() -> F.Column:
    """Medications per day of stay, unrounded; null for a zero or missing stay."""
    stay = F.col("time_in_hospital")
    return F.when(stay != 0, safe_fraction("num_medications", stay))


def a1c_tested() -> F.Column:
    return flag(F.col("a1cresult").isNotNull())


def any_diabetes_diag() -> F.Column:
    return flag((F.col("diag_1_cat") == "Diabetes") | (F.col("diag_2_cat") == "Diabetes")
                | (F.col("diag_3_cat") == "Diabetes"))


def complexity_score() -> F.Column:
    return F.col("number_diagnoses") * F.col("num_medications")


def add_features(df: DataFrame, drugs=FEATURE_DRUGS) -> DataFrame:
    """Append the eight engineered features."""
    return df.withColumns({
        "total_visits_prior": total_visits_prior(),
        "med_change_count": med_change_count(drugs),
        "high_utilizer": high_utilizer(),
        "discharged_home": discharged_home(),
        "meds_per_day": meds_per_day(),
        "a1c_tested": a1c_tested(),
        "any_diabetes_diag": any_diabetes_diag(),
        "complexity_score": complexity_score(),
    })


class DrugOrdinalEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Drug status text -> ordinal code in place (No 0, Steady 1, Up 2, Down 3, else 0)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = {}
        for d in FEATURE_DRUGS:
            if d not in dataset.columns:
                continue
            e = None
            for label, code in DRUG_ORDINALS.items():
                e = (F.when(F.col(d) == label, F.lit(code)) if e is None
                     else e.when(F.col(d) == label, F.lit(code)))
            exprs[d] = e.otherwise(F.lit(0))
        return dataset.withColumns(exprs)


class BinaryFlagEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """change, diabetesmed and gender -> 1 for Ch / Yes / Male, else 0, in place."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({c: flag(F.col(c) == v) for c, v in BINARY_COLUMNS.items()
                                    if c in dataset.columns})


def encoding_pipeline(columns=ONE_HOT_COLUMNS) -> Pipeline:
    return Pipeline(stages=[DrugOrdinalEncoder(), BinaryFlagEncoder(),
                            FirstDroppedOneHot(inputCols=list(columns))])


def fit_encoding(featured: DataFrame) -> PipelineModel:
    return encoding_pipeline().fit(featured)


def _folder(spark: SparkSession, data_dir: str) -> str:
    return path_in(workspace_dir(spark, data_dir), "prepared")


def prepare_tables(spark: SparkSession, raw: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Clean, derive and encode; store the three tables and the encoder.

    The stored tables carry the kept ``encounter_id`` as their first column
    so that later steps (split, scoring) can refer to rows; it is never a
    feature.  Returns the three stored tables.
    """
    pre = build_preprocessed(spark, raw, folder, keep_key=True)
    replace_table(add_features(pre), folder, "featured")
    featured = read_stored(spark, folder, "featured")
    encoder = fit_encoding(featured.drop("encounter_id"))
    encoder.write().overwrite().save(path_in(folder, "encoder"))
    replace_table(encoder.transform(featured), folder, "model_ready")
    return {"preprocessed": pre, "featured": featured,
            "model_ready": read_stored(spark, folder, "model_ready")}


def prepared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A preparation table of the current input of ``data_dir``.

    The preprocessed and the featured table are derived from the encounters
    at each use.  The model-ready table needs a fitted encoder, so all three
    tables are rebuilt and stored for it.
    """
    if name == "model_ready":
        return prepare_tables(spark, read_encounters(spark, data_dir), _folder(spark, data_dir))[name]
    rows = preprocessed_rows(spark, data_dir, keep_key=True)
    return rows if name == "preprocessed" else add_features(rows)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def featured_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the featured table (52 columns), with the tables before and after it.

    Returns it without the key.
    """
    tables = prepare_tables(spark, read_encounters(spark, data_dir), _folder(spark, data_dir))
    return tables["featured"].drop("encounter_id")


def model_ready_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the model-ready table; return it without the key."""
    tables = prepare_tables(spark, read_encounters(spark, data_dir), _folder(spark, data_dir))
    return tables["model_ready"].drop("encounter_id")


def one_hot_long(rows: DataFrame, columns: list[str], key: str = "encounter_id", keep_first: bool = False) -> DataFrame:
    """One-hot encoding as ``(key, feature, value)``, with a row for each cell that is 1.

    However many levels a column has, none reaches the driver.  Unless
    ``keep_first``, a column's first level (in text order) has no feature.
    """
    cells = rows.select(key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in columns])))
    cells = cells.where("level is not null")
    if not keep_first:
        # One row per column.
        first = cells.groupBy("column").agg(F.min("level").alias("first"))
        cells = cells.join(F.broadcast(first), "column").where("level <> first")
    return cells.select(key, F.concat("column", F.lit("_"), "level").alias("feature"), F.lit(1).alias("value"))


def encode_one_hot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot columns of the model-ready table in long form."""
    checkpoint_dir(spark)
    rows = prepared(spark, data_dir, "featured").select("encounter_id", *ONE_HOT_COLUMNS)
    return one_hot_long(rows.checkpoint(), ONE_HOT_COLUMNS)


def prepare_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_encounters(spark, data_dir)
    folder = _folder(spark, data_dir)
    tables = prepare_tables(spark, raw, folder)
    funnel = read_stored(spark, folder, "cleaning_funnel").where(F.col("stage") != "final")
    sizes = None
    for name in ("preprocessed", "featured", "model_ready"):
        part = tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("stage"), "row_count")
        sizes = part if sizes is None else sizes.unionByName(part)
    return funnel.select("stage", "row_count").unionByName(sizes)


__all__ = ["add_features", "encoding_pipeline", "fit_encoding", "prepare_tables", "prepared"]


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# --------------------------------------------------------------------------

def _featured_sql_cte() -> str:
    from readmitkit.plans.cleaning import PREPROCESSED_SQL_CTE

    changed = " + ".join(f"(CASE WHEN {d} IS DISTINCT FROM 'No' THEN 1 ELSE 0 END)"
                         for d in FEATURE_DRUGS)
    visits = "(number_outpatient + number_inpatient + number_emergency)"
    return PREPROCESSED_SQL_CTE + f""",
feat AS (SELECT pre.*, {visits} AS total_visits_prior,
  CAST({changed} AS INTEGER) AS med_change_count,
  CASE WHEN {visits} >= 3 THEN 1 ELSE 0 END AS high_utilizer,
  CASE WHEN discharge_disposition_id = 1 THEN 1 ELSE 0 END AS discharged_home,
  CASE WHEN time_in_hospital = 0 THEN NULL
       ELSE CAST(num_medications AS DOUBLE) / CAST(time_in_hospital AS DOUBLE) END AS meds_per_day,
  CASE WHEN a1cresult IS NOT NULL THEN 1 ELSE 0 END AS a1c_tested,
  CASE WHEN diag_1_cat = 'Diabetes' OR diag_2_cat = 'Diabetes' OR diag_3_cat = 'Diabetes'
       THEN 1 ELSE 0 END AS any_diabetes_diag,
  number_diagnoses * num_medications AS complexity_score
FROM pre)"""


FEATURED_SQL_CTE = _featured_sql_cte()

FEATURED_TABLE_BUILD_SQL = f"WITH {FEATURED_SQL_CTE}\nSELECT * EXCLUDE (encounter_id) FROM feat"

ENCODE_ONE_HOT_LONG_SQL = f"""WITH {FEATURED_SQL_CTE},
cells AS (""" + "\nUNION ALL ".join(
    f"SELECT encounter_id, '{c}' AS col, CAST({c} AS VARCHAR) AS level FROM feat WHERE {c} IS NOT NULL"
    for c in ONE_HOT_COLUMNS) + """)
SELECT encounter_id, col || '_' || level AS feature, 1 AS value
FROM (SELECT *, MIN(level) OVER (PARTITION BY col) AS first FROM cells) WHERE level <> first"""

PREPARE_ALL_TABLES_SQL = f"""WITH {FEATURED_SQL_CTE}
SELECT 'loaded' AS stage, COUNT(DISTINCT encounter_id) AS row_count FROM encounters
UNION ALL SELECT 'after_dedup', COUNT(*) FROM k
UNION ALL SELECT 'after_gender_filter', COUNT(*) FROM f
UNION ALL SELECT 'preprocessed', COUNT(*) FROM pre
UNION ALL SELECT 'featured', COUNT(*) FROM feat
UNION ALL SELECT 'model_ready', COUNT(*) FROM feat"""
