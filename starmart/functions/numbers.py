"""Division and rounding with the exact semantics the dashboards promise.

Two rounding rules are in use:

* Query results round half away from zero the way SQL engines do on doubles:
  scale, round to an integer, scale back (``sql_round``).
* Stored KPI rates use Python's ``round(x, 2)``: the exact binary value is
  rounded, exact ties go to even (``python_round``).  ``format_number`` formats
  the exact binary value with HALF_EVEN, which is the same rule.

Ratios never raise on a zero denominator; they are NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sql_round(value: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals (SQL ``ROUND`` on a double)."""
    scale = float(10 ** places)
    return F.round(value.cast("double") * F.lit(scale), 0) / F.lit(scale)


def pct(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator * 100 / denominator rounded by ``sql_round``; NULL on a zero denominator."""
    return sql_round(ratio(numerator.cast("double") * F.lit(100.0), denominator), places)


def python_round(value: Column, places: int = 2) -> Column:
    """Python's ``round(value, places)``: exact binary value, exact ties to even."""
    return F.translate(F.format_number(value.cast("double"), places), ",", "").cast("double")


def guarded_rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100 when the denominator is positive, else 0.

    Rounded like Python to 2 places and stored as a 32-bit float.
    """
    raw = F.when(denominator > 0,
                 numerator.cast("double") / denominator.cast("double") * F.lit(100.0)
                 ).otherwise(F.lit(0.0))
    return python_round(raw, 2).cast("float")
