"""Missing-value handling.

Encounter extracts mark missing cells three ways: SQL null, the placeholder
``?`` and, for lab results, the text ``None`` (not tested).  Which of them
counts as missing depends on the report, so each helper names its tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from readmitkit.schema import NOT_TESTED, PLACEHOLDER


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_placeholder(c, placeholder: str = PLACEHOLDER) -> Column:
    """The cell, or null when it is exactly the placeholder."""
    return F.nullif(_col(c), F.lit(placeholder))


def null_if_any(c, tokens=(PLACEHOLDER, NOT_TESTED)) -> Column:
    """The cell, or null when it equals one of ``tokens`` exactly."""
    col = _col(c)
    if not tokens:
        return col
    return F.when(col.isin(*tokens), F.lit(None)).otherwise(col)


def is_missing(c, tokens=(PLACEHOLDER, NOT_TESTED)) -> Column:
    """True when the cell is null or exactly one of ``tokens``; never null."""
    col = _col(c)
    if not tokens:
        return col.isNull()
    return col.isNull() | col.isin(*tokens)
