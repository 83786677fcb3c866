"""ICD-9 diagnosis grouping.

One range classifier serves the four groupings the project uses.  A grouping
is data: a list of ``(label, low, high, high_inclusive)`` ranges, a rule for
the symptom codes 785-788 and labels for missing codes.  The classifier parses
a code once (digits with an optional decimal part; anything else, such as
``V57``, ``E888``, `` 414`` or ``428d``, is not numeric and falls to
``Other``) and turns the ranges into one ``CASE WHEN`` chain.

The four groupings differ on purpose, because different reports were
defined with different rules:

* ``A`` - cleaning for modelling: exact symptom codes, Diabetes is
  [250, 251), a missing code or the text ``Unknown`` gives ``Unknown``.
* ``B`` - warehouse facts: a whole symptom band such as [785, 786) joins its
  group, Diabetes is 250-250.99, a missing code gives ``Unknown``.
* ``C`` - diagnosis report: as ``B`` with exact symptom codes; a missing
  code gives null.
* ``D`` - coarse age-by-diagnosis report: only Circulatory (with 785),
  Respiratory (with 786) and Diabetes 250-250.99; a missing code gives null.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from readmitkit.schema import PLACEHOLDER, UNKNOWN

OTHER = "Other"

# Clinical groups shared by every grouping: closed ranges of numeric codes.
SHARED_RANGES = [
    ("Circulatory", 390.0, 459.0),
    ("Respiratory", 460.0, 519.0),
    ("Digestive", 520.0, 579.0),
    ("Genitourinary", 580.0, 629.0),
    ("Musculoskeletal", 710.0, 739.0),
    ("Injury", 800.0, 999.0),
    ("Neoplasms", 140.0, 239.0),
]

# Symptom codes that join a group: 785 Circulatory, 786 Respiratory,
# 787 Digestive, 788 Genitourinary.
SYMPTOM_CODES = [
    ("Circulatory", 785.0),
    ("Respiratory", 786.0),
    ("Digestive", 787.0),
    ("Genitourinary", 788.0),
]

NUMERIC_CODE = r"^[0-9]+([.][0-9]+)?\z"


@dataclass(frozen=True)
class Icd9Grouping:
    """A grouping: ranges ``(label, low, high, high_inclusive)`` in test order."""

    ranges: list[tuple[str, float, float, bool]]
    missing_label: str | None
    missing_texts: tuple[str, ...] = field(default=())


def _grouping(groups: list[str], symptom_band: bool, diabetes: tuple[float, float, bool],
              missing_label: str | None, missing_texts: tuple[str, ...] = (),
              symptom_groups: int = 4) -> Icd9Grouping:
    ranges: list[tuple[str, float, float, bool]] = []
    ranges.append(("Diabetes", diabetes[0], diabetes[1], diabetes[2]))
    for label, low, high in SHARED_RANGES:
        if label in groups:
            ranges.append((label, low, high, True))
    for label, code in SYMPTOM_CODES[:symptom_groups]:
        if symptom_band:
            ranges.append((label, code, code + 1.0, False))
        else:
            ranges.append((label, code, code, True))
    return Icd9Grouping(ranges=ranges, missing_label=missing_label, missing_texts=missing_texts)


_ALL_GROUPS = [g for g, _, _ in SHARED_RANGES]

ICD9_VARIANTS: dict[str, Icd9Grouping] = {
    "A": _grouping(_ALL_GROUPS, symptom_band=False, diabetes=(250.0, 251.0, False),
                   missing_label=UNKNOWN, missing_texts=(UNKNOWN,)),
    "B": _grouping(_ALL_GROUPS, symptom_band=True, diabetes=(250.0, 250.99, True),
                   missing_label=UNKNOWN),
    "C": _grouping(_ALL_GROUPS, symptom_band=False, diabetes=(250.0, 250.99, True),
                   missing_label=None),
    "D": _grouping(["Circulatory", "Respiratory"], symptom_band=False,
                   diabetes=(250.0, 250.99, True), missing_label=None, symptom_groups=2),
}


def icd9_numeric(code) -> Column:
    """The code as a double when it is plain digits with an optional decimal part."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c.rlike(NUMERIC_CODE), c.try_cast("double"))


def icd9_group(code, variant: str = "A", placeholder: str | None = PLACEHOLDER) -> Column:
    """Clinical group of an ICD-9 code column under one grouping."""
    grouping = ICD9_VARIANTS[variant] if isinstance(variant, str) else variant
    c = F.col(code) if isinstance(code, str) else code
    if placeholder is not None:
        c = F.nullif(c, F.lit(placeholder))
    missing = c.isNull()
    if grouping.missing_texts:
        missing = missing | c.isin(*grouping.missing_texts)

    def group_of(x: Column) -> Column:
        expr = F
        for label, low, high, inclusive in grouping.ranges:
            expr = expr.when((x >= low) & ((x <= high) if inclusive else (x < high)), F.lit(label))
        return expr.otherwise(F.lit(OTHER))

    # As an argument of a function, the code is parsed once, not again for each range.
    return F.when(missing, F.lit(grouping.missing_label).cast("string")).otherwise(
        F.transform(F.array(icd9_numeric(c)), group_of)[0])
