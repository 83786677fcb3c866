"""Code groups and bands used by the reports.

Each helper turns an integer column into a label.  Following SQL CASE
semantics, null and out-of-range values fall through to the last label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(c, groups: list[tuple[str, list[int]]], default: str) -> Column:
    col = _col(c)
    expr = None
    for label, ids in groups:
        cond = col.isin(*ids)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


# Discharge disposition ids grouped by where the patient went.
DISCHARGE_GROUPS = [
    ("Home", [1, 6, 8]),
    ("Transfer/Facility", [2, 3, 4, 5, 15, 22, 23, 24, 30]),
    ("Expired/Hospice", [11, 13, 14, 19, 20, 21]),
    ("Still Inpatient", [9, 12]),
]
DISCHARGE_OTHER = "Other/Unknown"

# Admission type ids with a named group.
ADMISSION_TYPE_GROUPS = [
    ("Emergency", [1]),
    ("Urgent", [2]),
    ("Elective", [3]),
    ("Newborn", [4]),
    ("Trauma", [7]),
]
ADMISSION_TYPE_OTHER = "Other/Unknown"

# Prior-utilization tiers over the total of prior visits, highest first.
UTILIZATION_TIERS = ["High Utilization", "Medium Utilization", "Low Utilization", "No Prior Visits"]


def discharge_group(c) -> Column:
    return _lookup(c, DISCHARGE_GROUPS, DISCHARGE_OTHER)


def admission_type_group(c) -> Column:
    return _lookup(c, ADMISSION_TYPE_GROUPS, ADMISSION_TYPE_OTHER)


def utilization_tier(total_visits) -> Column:
    """0 'No Prior Visits', 1-3 'Low', 4-7 'Medium', anything else (null too) 'High'."""
    t = _col(total_visits)
    return (F.when(t == 0, F.lit("No Prior Visits"))
            .when(t.between(1, 3), F.lit("Low Utilization"))
            .when(t.between(4, 7), F.lit("Medium Utilization"))
            .otherwise(F.lit("High Utilization")))


def utilization_tier_rank(tier) -> Column:
    """Sort position of a tier: High 1, Medium 2, Low 3, No Prior Visits 4."""
    t = _col(tier)
    expr = None
    for i, label in enumerate(UTILIZATION_TIERS, start=1):
        expr = F.when(t == label, F.lit(i)) if expr is None else expr.when(t == label, F.lit(i))
    return expr.otherwise(F.lit(len(UTILIZATION_TIERS) + 1))


def prior_inpatient_group(number_inpatient) -> Column:
    """'0', '1', '2-3', else '4+' (null included)."""
    n = _col(number_inpatient)
    return (F.when(n == 0, F.lit("0"))
            .when(n == 1, F.lit("1"))
            .when(n.between(2, 3), F.lit("2-3"))
            .otherwise(F.lit("4+")))


def diagnosis_count_group(number_diagnoses) -> Column:
    """'1-3', '4-6', '7-9', else '9+' (0, above 9 and null)."""
    n = _col(number_diagnoses)
    return (F.when(n.between(1, 3), F.lit("1-3"))
            .when(n.between(4, 6), F.lit("4-6"))
            .when(n.between(7, 9), F.lit("7-9"))
            .otherwise(F.lit("9+")))


def med_band(num_medications, cut: int = 15) -> Column:
    """'15+' at or above the cut, '<15' below it, 'Unknown' when null."""
    n = _col(num_medications)
    return (F.when(n.isNull(), F.lit("Unknown"))
            .when(n >= cut, F.lit(f"{cut}+"))
            .otherwise(F.lit(f"<{cut}")))


def flag(cond: Column) -> Column:
    """1 when the condition is true, 0 when false or null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
