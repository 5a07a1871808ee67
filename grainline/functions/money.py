"""Exact decimal money.

Quantity times a ``decimal(10,2)`` price is exact in Spark (``decimal(21,2)``),
and sums of decimals stay exact; results are declared ``decimal(38,2)``, the
widest Spark type, so totals never overflow into rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(38, 2)


def money(c: Column) -> Column:
    return c.cast(MONEY)


def line_amount(quantity: str | Column = "quantity", price: str | Column = "unit_price") -> Column:
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def money_sum(c: Column) -> Column:
    """Exact sum; null when every input is null or there is no input."""
    return money(F.sum(c))


def rounded_money_sum(c: Column) -> Column:
    """Exact sum rounded half away from zero to two places."""
    return money(F.round(F.sum(c), 2))
