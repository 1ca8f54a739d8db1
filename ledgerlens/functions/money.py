"""Exact money expressions.

Money stays decimal end to end.  Means are computed from whole cents with a
remainder and rounded once, half away from zero: a decimal quotient keeps only
some places, and rounding it would round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
PRICE = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(22, 2)


def mean_money(c: str | Column, out: T.DecimalType = MONEY) -> Column:
    """Aggregate: exact mean of a decimal column, rounded half up to 2 places.

    NULL when the group has no non-NULL values.
    """
    c = F.col(c) if isinstance(c, str) else c
    return rounded_quotient(F.sum(c), F.count(c)).cast(out)


def rounded_quotient(total: Column, count: Column) -> Column:
    """``total / count`` to 2 places, exactly rounded half away from zero; NULL when the count is 0."""
    whole = T.DecimalType(38, 0)
    twice = F.nullif(2 * count, F.lit(0)).cast(T.DecimalType(20, 0))
    raised = (F.abs(total) * 200).cast(whole) + count
    cents = ((raised - raised % twice) / twice).cast(whole)
    return F.sign(total).cast("int") * cents * F.lit("0.01").cast("decimal(2,2)")


def line_amount(quantity: str | Column, unit_price: str | Column) -> Column:
    """Exact ``quantity * unit_price`` as a stored subtotal, NULL when it overflows."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q.cast(T.DecimalType(20, 0)) * p).try_cast(MONEY)
