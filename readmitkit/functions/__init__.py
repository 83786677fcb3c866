"""Column expressions shared by the jobs.  All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from readmitkit.functions.codes import (
    admission_type_group,
    diagnosis_count_group,
    discharge_group,
    med_band,
    prior_inpatient_group,
    utilization_tier,
)
from readmitkit.functions.icd9 import ICD9_VARIANTS, icd9_group
from readmitkit.functions.missing import is_missing, null_if_placeholder, null_if_any
from readmitkit.functions.rounding import mean_half_up, pct_half_up, safe_fraction

__all__ = [
    "ICD9_VARIANTS", "icd9_group",
    "admission_type_group", "diagnosis_count_group", "discharge_group", "med_band",
    "prior_inpatient_group", "utilization_tier",
    "is_missing", "null_if_placeholder", "null_if_any",
    "mean_half_up", "pct_half_up", "safe_fraction",
]
