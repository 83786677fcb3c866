"""Exact rounding of rates and means.

Rates and means are reported with two decimals, rounded half up.  Rounding a
floating-point quotient gives different answers on different engines for
ties, so the quotient is rounded in integer arithmetic first:

    round_half_up(100 * hits / n, 2) = ((20000 * hits + n) div (2 * n)) / 100

which is exact for non-negative integer inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_half_up(hits, n) -> Column:
    """100 * hits / n rounded half up to two decimals; null when n is 0 or null."""
    return _half_up(_col(hits).cast("long") * F.lit(100), _col(n).cast("long"))


def mean_half_up(total, n) -> Column:
    """total / n rounded half up to two decimals (integer inputs); null when n is 0."""
    return _half_up(_col(total).cast("long"), _col(n).cast("long"))


def _half_up(num: Column, den: Column) -> Column:
    # q = floor((200 * num + den) / (2 * den)) computed exactly in longs:
    # the remainder is taken out first, so the division has no fraction left.
    a = F.lit(200) * num + den
    b = F.lit(2) * den
    q = (a - F.pmod(a, b)) / b
    return F.when(den > 0, q / F.lit(100.0))


def safe_fraction(num, den) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
