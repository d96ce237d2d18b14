"""Exact money arithmetic.

Amounts arrive as doubles. Summing doubles gives results that change with
partitioning, so every amount is first rounded to cents as decimal(18,2)
(half away from zero), summed exactly in decimal, and only the final sum is
returned as double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def cents(amount: Column | str) -> Column:
    """The amount rounded to cents; NULL when it is NULL, NaN or out of range."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.when(~F.isnan(c), c.try_cast(CENTS))


def exact_sum(amount: Column | str) -> Column:
    """Exact cent sum of an amount column as double; NULL if every value is NULL."""
    return F.sum(cents(amount)).cast("double")
