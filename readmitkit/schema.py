"""Declared schemas and column lists for the encounter data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw encounter extract: 50 columns, in the order the source systems send them.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("encounter_id", T.LongType()),
    ("patient_nbr", T.LongType()),
    ("race", T.StringType()),
    ("gender", T.StringType()),
    ("age", T.StringType()),
    ("weight", T.StringType()),
    ("admission_type_id", T.IntegerType()),
    ("discharge_disposition_id", T.IntegerType()),
    ("admission_source_id", T.IntegerType()),
    ("time_in_hospital", T.IntegerType()),
    ("payer_code", T.StringType()),
    ("medical_specialty", T.StringType()),
    ("num_lab_procedures", T.IntegerType()),
    ("num_procedures", T.IntegerType()),
    ("num_medications", T.IntegerType()),
    ("number_outpatient", T.IntegerType()),
    ("number_emergency", T.IntegerType()),
    ("number_inpatient", T.IntegerType()),
    ("diag_1", T.StringType()),
    ("diag_2", T.StringType()),
    ("diag_3", T.StringType()),
    ("number_diagnoses", T.IntegerType()),
    ("max_glu_serum", T.StringType()),
    ("a1cresult", T.StringType()),
    ("metformin", T.StringType()),
    ("repaglinide", T.StringType()),
    ("nateglinide", T.StringType()),
    ("chlorpropamide", T.StringType()),
    ("glimepiride", T.StringType()),
    ("acetohexamide", T.StringType()),
    ("glipizide", T.StringType()),
    ("glyburide", T.StringType()),
    ("tolbutamide", T.StringType()),
    ("pioglitazone", T.StringType()),
    ("rosiglitazone", T.StringType()),
    ("acarbose", T.StringType()),
    ("miglitol", T.StringType()),
    ("troglitazone", T.StringType()),
    ("tolazamide", T.StringType()),
    ("examide", T.StringType()),
    ("citoglipton", T.StringType()),
    ("insulin", T.StringType()),
    ("glyburide_metformin", T.StringType()),
    ("glipizide_metformin", T.StringType()),
    ("glimepiride_pioglitazone", T.StringType()),
    ("metformin_rosiglitazone", T.StringType()),
    ("metformin_pioglitazone", T.StringType()),
    ("change", T.StringType()),
    ("diabetesmed", T.StringType()),
    ("readmitted", T.StringType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES = [n for n, _ in RAW_COLUMNS]
RAW_TYPES = dict(RAW_COLUMNS)

INTEGER_COLUMNS = [n for n, t in RAW_COLUMNS if isinstance(t, (T.IntegerType, T.LongType))]
TEXT_COLUMNS = [n for n, t in RAW_COLUMNS if isinstance(t, T.StringType)]

# The 23 diabetes drug columns, in extract order.
ALL_DRUGS = RAW_NAMES[RAW_NAMES.index("metformin"): RAW_NAMES.index("metformin_pioglitazone") + 1]

# Drugs that are always 'No' and carry no information; dropped by cleaning.
CONSTANT_DRUGS = ["examide", "citoglipton"]

# The 21 drugs used as features.
FEATURE_DRUGS = [d for d in ALL_DRUGS if d not in CONSTANT_DRUGS]

# The eight drugs kept by the warehouse staging table, in staging column order.
STAGED_DRUGS = [
    "repaglinide", "metformin", "glimepiride", "glipizide",
    "glyburide", "pioglitazone", "rosiglitazone", "insulin",
]

# The same eight drugs in the order the cohort report lists them.
KEY_DRUGS = [
    "metformin", "repaglinide", "glimepiride", "glipizide",
    "glyburide", "pioglitazone", "rosiglitazone", "insulin",
]

DIAG_COLUMNS = ["diag_1", "diag_2", "diag_3"]
VISIT_COLUMNS = ["number_outpatient", "number_emergency", "number_inpatient"]

READMIT_30_VALUE = "<30"
PLACEHOLDER = "?"
NOT_TESTED = "None"
UNKNOWN = "Unknown"
INVALID_GENDER = "Unknown/Invalid"


def type_name(dt: T.DataType) -> str:
    """SQL name of a column type, as reported by column profiles."""
    return dt.simpleString()
